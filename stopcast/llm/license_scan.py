"""License notices in documents, exact phrases and slightly changed notices.

Three phrases are found wherever their words follow one another. Longer notices may have
a few wrong, missing or extra characters: a notice is cut into one more part than the
errors it may have, so one part must occur unchanged. Those exact parts locate the
candidates, and the regex library's bounded-error matching verifies each and gives its span.
A word that names the license is matched more strictly than the wording around it, as
a few errors would turn one short name into another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents

#: Phrases found only where their words stand unchanged, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices found with errors, with their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "licensed under the mit license": "mit",
    "licensed under the bsd license": "bsd",
    "licensed under the gpl license": "gpl",
    "licensed under the lgpl license": "lgpl",
    "licensed under the isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 10
#: Words that tell one license from another, with the errors each may have.
NAMES = {"apache": 1, "mit": 0, "bsd": 0, "gpl": 0, "lgpl": 0, "isc": 0, "cc": 0, "by": 0}
#: ASCII characters other than letters and digits part words; letters become lower case.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def notice_pattern(text: str, errors: int) -> bytes:
    """Pattern of a notice whose wording may have ``errors`` errors and whose names only their own.

    A name must stand as a word, but the blank between it and the wording may be missing.
    """
    parts = re.split(r"\b(%s)\b" % "|".join(NAMES), text)
    pattern = ""
    for i, part in enumerate(parts):
        if i % 2 == 0:
            pattern += "(?:%s){e<=%d}" % (regex.escape(part, literal_spaces=True), errors) if part.strip() else part
            continue
        before, after = parts[i - 1].split(), parts[i + 1].split()
        starts = "|".join([r"(?<=\s)", *(rf"(?<=\s{w})" for w in before[-1:])])
        ends = "|".join([r"(?=\s)", *(rf"(?={w}\s)" for w in after[:1])])
        name = "(?:%s){e<=%d}" % (part, NAMES[part]) if NAMES[part] else part
        pattern += f"(?:{starts}){name}(?:{ends})"
    return pattern.encode()


@dataclass
class Notice:
    label: str
    text: bytes
    errors: int

    def __post_init__(self) -> None:
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)" + notice_pattern(self.text.decode(), self.errors))

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """``(start, end, errors)`` of the matches in ``words``, in order, without overlaps."""
        starts = set()
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = words.find(seed, at + 1)
        done = 0
        for start in sorted(starts):
            if start + len(self.text) <= done:
                continue
            region = max(done, start - self.errors), min(len(words), start + len(self.text) + self.errors)
            match = self.pattern.search(words, *region)
            if match and sum(match.fuzzy_counts) <= self.errors:
                done = match.end()
                yield match.start(), match.end(), sum(match.fuzzy_counts)


def scan_text(text: bytes, notices: list[Notice]) -> dict:
    """Places of the phrases and notices in a UTF-8 text, counted in words from 0."""
    words = text.translate(_WORDS).split()
    joined = b" %s " % b" ".join(words)
    blanks = None
    places, base = [], set()

    def word_at(position: int) -> int:
        """Number of the word that a position lies in or behind."""
        nonlocal blanks
        if blanks is None:
            blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        return int(np.searchsorted(blanks, position, side="right")) - 1

    for phrase, label in PHRASES.items():
        wanted = b" %s " % phrase.encode()
        at = joined.find(wanted)
        while at >= 0:
            places.append(word_at(at))
            base.add(label)
            at = joined.find(wanted, at + 1)
    spans = []
    for notice in notices:
        for start, end, errors in notice.find(joined):
            first = word_at(start)
            last = max(first, word_at(end - 2))
            spans.append({"label": notice.label, "first_word": first, "last_word": last, "likeness": 1 - errors / len(notice.text)})
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": sorted(base),
        "spans": sorted(spans, key=lambda s: (s["first_word"], s["label"])),
    }


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, counts and places of the phrases, and ``spans`` of the notices.

    A null text counts as empty. The time a text takes grows with its length, however many notices
    it holds. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    wanted = NOTICES if notices is None else notices
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("likeness", pa.float64())])
    fields = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()), "spans": pa.list_(span),
    }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(label, text.encode(), len(text) // CHARACTERS_PER_ERROR) for text, label in wanted.items()]
        for batch in batches:
            found = [scan_text(text.as_py() or b"", known) for text in batch["text"]]
            columns = [pa.array([f[name] for f in found], kind) for name, kind in fields.items()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *fields])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return typed.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "spans array<struct<label:string,first_word:long,last_word:long,likeness:double>>",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document; the score is the likeness of the best match."""
    exact = F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)
    return scan_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.col("spans.label"))), ",").alias("labels"),
        F.greatest(exact, F.coalesce(F.array_max("spans.likeness"), F.lit(0.0))).alias("score"),
    )
