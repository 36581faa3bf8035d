"""Byte-level BPE encoding and decoding with a segment tree per piece of text.

A text is split by a pattern, and each piece is merged on its own: the neighbouring
tokens whose union has the lowest rank join first, the leftmost of equals. A segment tree
over the byte positions keeps the lowest (rank, position) of the live pairs at its root;
a merge changes three positions and updates the paths above them. Many pieces are merged
side by side, one step of each at a time. Pieces seen before are remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, tokenizer_file

#: How the vocabulary splits a text: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a task remembers, and tree nodes worked on side by side.
REMEMBERED_PIECES = 500_000
TREE_NODES = 1 << 21
#: Characters of text split before their new pieces are merged together.
GROUP_CHARACTERS = 2_000_000
_NONE = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Ranks by token bytes, and every pair of tokens that joins to another one."""

    ranks: dict[bytes, int]
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        found = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        pairs = np.array(sorted(found), np.int64)
        return cls(ranks, pairs, np.array([found[p] for p in pairs.tolist()], np.int64))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or ``_NONE``; a token below 0 joins with nothing."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0) & (left >= 0), self.joined[at], _NONE)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each piece as little-endian unsigned 32-bit integers."""
    out: list[bytes] = [b""] * len(pieces)
    by_width: dict[int, list[int]] = {}
    for at, piece in enumerate(pieces):
        if piece in vocabulary.ranks:
            out[at] = vocabulary.ranks[piece].to_bytes(4, "little")
        elif piece:
            by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(at)
    singles = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], np.int64)
    for width, members in by_width.items():
        step = max(1, TREE_NODES // width)
        for start in range(0, len(members), step):
            block = members[start : start + step]
            for at, tokens in zip(block, _merge_block([pieces[i] for i in block], width, singles, vocabulary)):
                out[at] = tokens
    return out


def _merge_block(pieces: list[bytes], width: int, singles: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    count = len(pieces)
    # Two more columns, for what lies before the first and behind the last position.
    tokens = np.full((count, width + 2), -1, np.int64)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
    inside = np.arange(width) < np.fromiter(map(len, pieces), np.int64, count)[:, None]
    tokens[:, 1:-1] = np.where(inside, singles[raw], -1)
    after, before = (np.tile(np.arange(width + 2) + d, (count, 1)) for d in (1, -1))

    def keys(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
        return np.where(rank == _NONE, _NONE, rank * width + position)

    tree = np.full((count, 2 * width), _NONE, np.int64)
    tree[:, width:] = keys(vocabulary.pair_ranks(tokens[:, 1:-1], tokens[:, 2:]), np.arange(width))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    live = np.flatnonzero(tree[:, 1] != _NONE)
    while len(live):
        best = tree[live, 1]
        left = best % width + 1
        right = after[live, left]
        behind, ahead = after[live, right], before[live, left]
        tokens[live, left], tokens[live, right] = best // width, -1
        after[live, left], before[live, np.minimum(behind, width + 1)] = behind, left
        joined = tokens[live, left]
        changed = [
            (right, np.full(len(live), _NONE)),
            (left, keys(vocabulary.pair_ranks(joined, tokens[live, behind]), left - 1)),
            (ahead, keys(vocabulary.pair_ranks(tokens[live, ahead], joined), ahead - 1)),
        ]
        for position, key in changed:
            # Nothing stands before the first position; its key goes to the unused node 0.
            node = np.where(position > 0, position - 1 + width, 0)
            tree[live, node] = key
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
        live = live[tree[live, 1] != _NONE]
    kept = tokens >= 0
    ids, ends = tokens[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def encode_texts(texts: list[str], vocabulary: Vocabulary, known: dict[str, bytes]) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers; ``known`` remembers pieces."""
    split = regex.compile(PATTERN).findall
    pieces = [split(text) for text in texts]
    if len(known) > REMEMBERED_PIECES:
        known.clear()
    new = list(set().union(*pieces).difference(known))
    known.update(zip(new, merge_pieces([p.encode() for p in new], vocabulary)))
    return [b"".join(map(known.__getitem__, own)) for own in pieces]


def decode_ids(ids: bytes, by_rank: list[bytes]) -> bytes:
    return b"".join(map(by_rank.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` per document: ids as little-endian unsigned 32-bit integers, and the bytes they stand for.

    A null text counts as empty and has no ids. Other columns of ``docs`` are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary.read(vocabulary_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = Vocabulary(**sent.value), {}
        by_rank = [b""] * (max(vocabulary.ranks.values()) + 1)
        for token, rank in vocabulary.ranks.items():
            by_rank[rank] = token
        for batch in batches:
            group, size, start = [], 0, 0
            for row, text in enumerate(batch["text"]):
                group.append(text.as_py() or "")
                size += len(group[-1])
                if size >= GROUP_CHARACTERS or row == batch.num_rows - 1:
                    encoded = encode_texts(group, vocabulary, known)
                    decoded = [decode_ids(ids, by_rank) for ids in encoded]
                    columns = [batch["doc_id"].slice(start, len(group)), pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                    group, size, start = [], 0, row + 1

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded text."""
    encoded = encode_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
