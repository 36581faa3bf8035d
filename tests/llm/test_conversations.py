"""The prefix trie against brute force on made-up conversations."""

from __future__ import annotations

import random

import pytest
from plain_trie import plain_trie

from stopcast.llm.conversation_trie import conversation_turns, prefix_trie


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_prefix_trie(spark, shards):
    """In any number of shards, so that equal conversations and shared beginnings lie in several."""
    rng = random.Random(shards)
    # Made-up turns; few different ones, so that conversations share beginnings.
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["hé", "", "yes", "no"])) for _ in range(rng.randint(1, 5))] for c in range(150)}
    talks |= {c: [("user", "same"), ("bot", "again")] for c in range(200, 320)}
    talks[400] = [("user", str(k)) for k in range(120)]
    talks[401] = talks[400][:60]
    rows = [(c, k or None, role or None, text or None, 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 1)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_trie(conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == plain_trie(talks)


def test_odd_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(conversation_turns(empty)).count() == 0
    turnless = spark.createDataFrame([(3, []), (2, [])], conversation_turns(empty).schema)
    assert [tuple(r) for r in prefix_trie(turnless).collect()] == plain_trie({3: [], 2: []})
    repeated = spark.createDataFrame([(1, 0, "user", "hi")] * 3, empty.schema)
    assert sorted(map(tuple, prefix_trie(conversation_turns(repeated)).collect()), key=repr) == plain_trie({1: [("user", "hi")] * 3})
