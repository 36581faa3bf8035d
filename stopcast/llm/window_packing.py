"""Token sequences cut from the corpus as one long stream.

All documents are laid end to end and the stream is cut every ``size`` tokens, so
only the last sequence can be short. A document's place in the stream is a prefix sum in
two passes: each task numbers the tokens of its own documents while it tokenizes them,
then the totals of the tasks add up to where each task begins. Cutting needs no shuffle.
Every piece is a boundary record: it says where in which sequence a stretch of
which document lies, so that training can keep documents apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, tokenizer_file, written

SEQUENCE_TOKENS = 2048
END_ID = 1
#: How the vocabulary splits a text: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 600_000
#: Bytes of token ids after which a task hands on its rows.
ROWS_BYTES = 1 << 25


class ByteLevelIds(dict):
    """Token ids of words, each with the space or line end before it, as little-endian unsigned 32-bit integers.

    The vocabulary never joins a word to what stands before its space, so the ids of a text are
    those of its words in order. Texts that hold longer runs of white space, which do
    join, are split by the pattern; texts with special tokens go to the tokenizer whole.
    """

    JOINED_SPACE = re.compile(r"\s\s(?:\s|$)| \n")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.split = regex.compile(PATTERN).findall
        # The vocabulary writes bytes as characters: printable ones stand for themselves, the others for those from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: 256 + n for n, b in enumerate(others)}
        self.space = chr(self.letters[ord(" ")])
        # Marks, digits and line ends, which are few, and words at the start of a line.
        self.marks = lru_cache(REMEMBERED_WORDS // 4)(self.merged)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.merged(" " + word)
        else:
            ids = self.pieces(word if word.startswith("\n") else " " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def pieces(self, text: str) -> bytes:
        """Ids of any text, piece by piece; words behind a space may be known already."""
        return b"".join([self[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self.marks(piece) for piece in self.split(text)])

    def merged(self, piece: str) -> bytes:
        letters = piece.replace(" ", self.space) if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.written[token.id] for token in self.merges.tokenize(letters)])

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return b"".join([self.written[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        if self.JOINED_SPACE.search(text):
            return self.pieces(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self.pieces(first) + b"".join(map(self.__getitem__, words))


def token_stream(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, part, before, ids)``: a document's ids and an end id, and the tokens before it in its part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = ByteLevelIds(tokenizer), END_ID.to_bytes(4, "little")
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, held = [], 0
            for at, text in enumerate(batch["text"], 1):
                ids = words.encode(text.as_py() or "") + end
                rows.append((part, before, ids))
                before, held = before + len(ids) // 4, held + len(ids)
                if held >= ROWS_BYTES or at == batch.num_rows:
                    columns = [batch["doc_id"].slice(at - len(rows), len(rows)), *map(pa.array, zip(*rows))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "ids"])
                    rows, held = [], 0

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(encode, "doc_id long, part long, before long, ids binary")


def cut_stream(stream: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents of a written ``token_stream`` where the sequences end.

    ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``: the piece holds ``length``
    tokens from token ``start`` of its document and lies at ``offset`` of its sequence.
    """
    totals = stream.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total")).orderBy("part").collect()
    # One row per task that tokenized, however large the corpus.
    begins = accumulate((row["total"] for row in totals), initial=0)
    parts = stream.sparkSession.createDataFrame([(row["part"], begin) for row, begin in zip(totals, begins)], "part long, begin long")
    placed = stream.join(F.broadcast(parts), "part").select(
        "doc_id", "ids", (F.col("begin") + F.col("before")).alias("first"), (F.octet_length("ids") / 4).cast("long").alias("doc_tokens")
    )

    def piece(sequence_id):
        start = F.greatest(sequence_id * size - F.col("first"), F.lit(0))
        end = F.least((sequence_id + 1) * size - F.col("first"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (F.col("first") + start - sequence_id * size).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("ids"),
        )

    sequences = F.sequence(F.floor(F.col("first") / size), F.floor((F.col("first") + F.col("doc_tokens") - 1) / size))
    return placed.select("doc_id", F.inline(F.transform(sequences, piece)))


def pack_stream(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces, with their ids and their places in sequences of ``size`` tokens; see ``cut_stream``.

    A null or empty text is the end id alone. Repeated rows are documents of their own, and
    a null ``doc_id`` stays null. Texts of any length are cut. Other columns of ``docs`` are
    ignored; an empty table gives an empty result.
    """
    return cut_stream(written(token_stream(docs, tokenizer), "stream", "zstd"), size)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids, ends)``: the tokens of each sequence, and where in it each piece ends."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    ends = F.transform("pieces", lambda piece: piece["offset"] + piece["length"])
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select("sequence_id", joined.alias("ids"), ends.alias("ends"))


def window_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_stream(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
