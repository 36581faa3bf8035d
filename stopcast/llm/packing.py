"""Token sequences packed from whole documents by bin completion.

Documents are tokenized once; only texts longer than a sequence are cut. Packing needs
only how many pieces have each length, a table with as many rows as a sequence has
tokens however large the corpus. On it a branch-and-bound search completes sequences: the largest
piece left opens one, fillings of the rest that no other filling dominates are tried
with the least waste first, and branches whose waste cannot beat the best plan found
so far are pruned. The first plan is the best-fit one. A filling is first applied as often
as the counts allow, so the plan stays small, and the pieces then find their places by
their rank among those of the same length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopcast.llm.common import documents, tokenizer_file, written

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Greedy fillings compared for a sequence of the first plan, and steps in search of a better one.
GREEDY_FILLINGS = 12
MORE_STEPS = 2_000
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 800_000
#: Pieces of one length are ranked in this many parts.
RANK_PARTS = 64


class WordIds(dict):
    """Token ids of words between white space, as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins across it, so the ids of a text are
    those of its words in order. Plain words, letters of western European languages with
    ASCII marks behind them, go straight to the vocabulary's merges; all others take the
    tokenizer's full path.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        written = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: written.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            letters, marks = word.lower(), ""
        else:
            plain = self.PLAIN.fullmatch(word)
            letters, marks = (plain[1].lower(), plain[2]) if plain else (None, None)
        if letters is None:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif letters != word:
            ids = self[letters] + (self[marks] if marks else b"")
        else:
            ids = self.merged(letters if letters.isascii() else letters.translate(self.letters))
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def merged(self, part: str) -> bytes:
        return b"".join([self.written[token.id] for token in self.merges.tokenize(part)])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end id, cut only if longer than ``size``."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan made without going back: each sequence gets the fullest of a few greedy fillings."""
    plan, left = [], counts.copy()
    while left.any():
        lengths = np.flatnonzero(left)
        largest = int(lengths[-1])
        left[largest] -= 1
        best: list[int] = []
        for first in lengths[: np.searchsorted(lengths, size - largest, side="right")][::-1][:GREEDY_FILLINGS].tolist():
            chosen, room, rest = [], size - largest, left.copy()
            while first is not None:
                taken = min(int(rest[first]), room // first)
                chosen += [first] * taken
                room -= first * taken
                rest[first] -= taken
                fitting = lengths[: np.searchsorted(lengths, room, side="right")]
                fitting = fitting[rest[fitting] > 0]
                first = int(fitting[-1]) if len(fitting) else None
            if sum(chosen) > sum(best):
                best = chosen
            if room == 0:
                break
        left[largest] += 1
        used, need = np.unique((largest, *best), return_counts=True)
        times = int((left[used] // need).min())
        left[used] -= need * times
        plan.append(((largest, *best), times))
    return plan


def fillings(counts: np.ndarray, space: int, most_waste: int) -> Iterator[tuple[int, ...]]:
    """Every way to fill ``space`` with pieces that ``counts`` has, the least waste first.

    Each length is tried in every multiplicity. Left out are fillings that waste more than
    ``most_waste``, and dominated ones: those beside which another piece fits, and all
    others where one piece fills the space alone.
    """
    if space and counts[space]:
        yield (space,)
        return
    lengths = np.flatnonzero(counts[: space + 1])[::-1].tolist()
    have = [min(int(counts[length]), space // length) for length in lengths]
    # Bit s of sums[i]: pieces of lengths[i:] can add up to s.
    within, sums = (1 << space + 1) - 1, [1]
    for length, most in zip(lengths[::-1], have[::-1]):
        reached, step = sums[-1], 1
        while most > 0:
            taken = min(step, most)
            reached |= reached << taken * length & within
            most, step = most - taken, 2 * step
        sums.append(reached)
    sums.reverse()

    def adding_up(total: int, at: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
            return
        while sums[at] >> total & 1:
            length = lengths[at]
            for taken in range(min(have[at], total // length), 0, -1):
                if sums[at + 1] >> total - taken * length & 1:
                    for others in adding_up(total - taken * length, at + 1):
                        yield (length,) * taken + others
            at += 1

    for waste in range(min(most_waste, space) + 1):
        if sums[0] >> space - waste & 1:
            small = [length for length in lengths if length <= waste]
            for chosen in adding_up(space - waste, 0):
                if all(chosen.count(length) == counts[length] for length in small):
                    yield chosen


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, how many such sequences)`` for ``counts[length]`` pieces.

    ``counts`` has ``size + 1`` entries. The search branches on every filling, applied as
    often as the counts allow or once. It ends with a plan that wastes less than one
    sequence, which is optimal, when nothing is left to try, or after ``MORE_STEPS`` steps
    and two for each length; the best plan so far then stands.
    """
    total = int((counts * np.arange(size + 1)).sum())
    best = best_fit_plan(counts, size)
    best_used = sum(times for _, times in best)
    left, used, waste, branch = counts.copy(), 0, 0, 0
    # The steps to the present state, each with the number of the branch it took there.
    path: list[tuple[tuple[int, ...], int, int]] = []
    for _ in range(MORE_STEPS + 2 * np.count_nonzero(counts)):
        if best_used * size - total < size:
            break
        step = None
        if not left.any():
            best, best_used = [(chosen, times) for chosen, times, _ in path], used
        elif (spare := (best_used - 1) * size - total - waste) >= 0:
            largest = int(np.flatnonzero(left)[-1])
            left[largest] -= 1
            chosen = next(islice(fillings(left, size - largest, spare), branch // 2, None), None)
            left[largest] += 1
            if chosen is not None:
                step = (largest, *chosen)
        if step is None:
            if not path:
                break
            step, times, branch = path.pop()
            sign, branch = -1, branch + 1
        else:
            lengths, need = np.unique(step, return_counts=True)
            lost = size - sum(step)
            times = 1 if branch % 2 else int(min((left[lengths] // need).min(), spare // lost if lost else total))
            path.append((step, times, branch))
            sign, branch = 1, 0
        lengths, need = np.unique(step, return_counts=True)
        left[lengths] -= sign * need * times
        used, waste = used + sign * times, waste + sign * times * (size - sum(step))
    return best


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first rank, last rank, per sequence, first sequence, offset)`` of every run of equal places."""
    runs, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length, need in zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))):
            first = taken.get(length, 0)
            taken[length] = first + need * times
            runs.append((length, first, taken[length] - 1, need, sequence, offset))
            offset += length * need
        sequence += times
    return runs


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of a written table with a ``length`` from 1 to ``size``.

    Pieces of one sequence follow each other without gaps. Which of equally long
    pieces goes where follows their order by ``doc_id`` and ``piece`` within parts. Pieces
    as long as a sequence, of which long documents have most, each get one of their own,
    numbered below 0.
    """
    spark, columns = pieces.sparkSession, pieces.columns
    whole = pieces.where(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    parted = pieces.where(F.col("length") < size).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    sizes = parted.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counts = np.bincount(sizes["length"], sizes["count"], size + 1).astype(np.int64)
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    runs = places(plan_sequences(counts, size))
    runs_at = {}
    for run in runs:
        runs_at.setdefault(run[0], []).append(run)
    sent = spark.sparkContext.broadcast({length: np.array(found).T for length, found in runs_at.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                _, first, _, need, start, begin = sent.value[length]
                run = np.searchsorted(first, ranks[at], side="right") - 1
                nth = ranks[at] - first[run]
                sequence[at], offset[at] = start[run] + nth // need[run], begin[run] + nth % need[run] * length
            kept = [batch[name] for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    before = spark.createDataFrame(sizes[["length", "part", "before"]].astype("int64"), "length long, part int, before long")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        parted.join(F.broadcast(before), ["length", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(order) - 1)
        .select(*columns, F.col("rank").cast("long"))
    )
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` tokens.

    A null or empty text is one piece that holds the end id alone. A special token's name in a text
    becomes that token, as the tokenizer has it. Other columns
    of ``docs`` are ignored; an empty table gives an empty result.
    """
    return pack(written(token_pieces(docs, tokenizer, size), "pieces"), size)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
