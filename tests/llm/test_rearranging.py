"""Window packing and fill-in-the-middle against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stopcast.llm import fill_in_middle, window_packing
from stopcast.llm.common import tokenizer_file


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    odd = ["a", "bc", " ", "  ", "\n", "\t", "é", "日本", "🎉", "<", ">", "<P", "M>", "<S>", "'s", "12", ".", " ", "½", "ß", "_"]
    texts = ["".join(rng.choices(odd, k=rng.randint(1, 40))) for _ in range(300)]
    texts += ["", None, "   ", "word " * 30_000, "x" * 50_000, "tail  ", " head", "a   b", "a \n b", "one <|endoftext|> two", "It's we'll DON'T", "日" * 9000]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "no id here"), (5, texts[5]), (7, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those of the results must not disturb them.
    return spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, start long, form string").repartition(5)


def test_window_packing(docs):
    path, size = tokenizer_file("byte_bpe_50k.json"), 64
    library = Tokenizer.from_file(path)
    pieces = window_packing.pack_stream(docs, path, size).cache()
    rows = pieces.collect()
    by_sequence = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_sequence[r.sequence_id].append(r)
    lengths = []
    for _, own in sorted(by_sequence.items()):
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        lengths.append(sum(r.length for r in own))
    assert set(lengths[:-1]) == {size} and 0 < lengths[-1] <= size

    expected = sorted(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t in ROWS)
    found, current = [], b""
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.start * 4 == len(current)
        current += r.ids
        if len(current) == 4 * r.doc_tokens:
            found.append(current)
            current = b""
    assert sorted(found) == expected

    whole = {r.sequence_id: r for r in window_packing.training_sequences(pieces).collect()}
    assert {s: b"".join(r.ids for r in own) for s, own in by_sequence.items()} == {s: bytes(r.ids) for s, r in whole.items()}
    assert all(r.ends[-1] * 4 == len(r.ids) for r in whole.values())


def plain_middle(doc_id: int | None, text: str) -> tuple:
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("slice_bytes", "block_bytes"), [(50, 7), (1 << 22, 1 << 20)])
def test_fill_in_middle(docs, monkeypatch, slice_bytes, block_bytes):
    """Also with texts that are worked on in many slices and blocks."""
    monkeypatch.setattr(fill_in_middle, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block_bytes)
    rows = ROWS if slice_bytes > 50 else [r for r in ROWS if len(r[1] or "") < 1000]
    short = docs if slice_bytes > 50 else docs.where("coalesce(length(text), 0) < 1000")
    restored = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(short))
    expected = sorted(((i, *plain_middle(i, t or ""), t or "") for i, t in rows), key=repr)
    assert sorted(map(tuple, restored.collect()), key=repr) == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(empty)).count() == 0
    assert window_packing.pack_stream(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0
