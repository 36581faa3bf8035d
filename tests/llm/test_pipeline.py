"""The corpus pipeline on rows whose ids are repeated or null."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from stopcast.llm import toxicity


def test_rows_with_repeated_and_null_ids(spark, monkeypatch):
    # Made-up texts and credentials; the word that counts as toxic is invented too.
    monkeypatch.setattr(toxicity, "train_on_labels", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, _: docs.select("doc_id", F.col("text").contains("nastyword").cast("double").alias("score")))
    secret = "the first note says password=hunter2hunter2 and goes on about trains"
    other = "another note about buses and delays has token=abcdefgh12345678 in it"
    near = " ".join(f"word{k}" for k in range(300))
    rows = [(1, secret)] * 3 + [(None, other)] * 2 + [(None, "a nastyword here"), (2, "one more nastyword"), (None, near), (5, near + " end"), (4, near + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    masked = Counter(map(tuple, corpus_pipeline.mask_secrets(spark, docs, "").collect()))
    hidden = {1: secret.replace("password=hunter2hunter2", "[REDACTED]"), None: other.replace("token=abcdefgh12345678", "[REDACTED]")}
    assert sum(masked.values()) == len(rows) and masked[1, hidden[1]] == 3 and masked[None, hidden[None]] == 2

    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(1, hidden[1]), (None, hidden[None]), (5, near + " end")], key=str)
