"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut in three at token borders drawn from a hash of its id, and the middle moves to the end
behind markers. Texts are not handled one by one: a batch is one array of bytes, and moving a
stretch means adding the same displacement to the place of each of its bytes. The displacements
are entered as differences where stretches begin; their running sum gives every byte its new
place, to which the bytes are scattered. Restoring reads the cuts off the markers and gathers
the bytes from the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER_BYTES = 3
#: Of 100 documents, those that stay as they are; of 100 others, those whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
#: Bytes of text worked on together, and bytes moved at a time.
SLICE_BYTES, BLOCK_BYTES = 1 << 22, 1 << 20


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, ends)`` of runs of rows with few bytes together, or one long row."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        yield row, until, data[ends[row] : ends[until]], ends[row : until + 1] - ends[row]
        row = until


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _token_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where tokens start: a run of ASCII letters is one token, every other character is one of its own."""
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[begins[begins < len(data)]] = True
    return np.flatnonzero(starts)


def _places(begins: np.ndarray, targets: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """New places of all ``size`` bytes, block by block.

    ``begins`` lists in rising order where stretches begin, ``targets`` where their first bytes go.
    """
    displaced = np.diff(targets - begins, prepend=0)
    shift = 0
    for low in range(0, size, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, size)
        first, last = np.searchsorted(begins, [low, high])
        difference = np.zeros(high - low, np.int64)
        # Empty stretches begin where the next one does, so their differences add up.
        np.add.at(difference, begins[first:last] - low, displaced[first:last])
        difference[0] += shift
        shifts = np.cumsum(difference)
        shift = int(shifts[-1])
        yield slice(low, high), shifts + np.arange(low, high)


def _layout(
    ends: np.ndarray, first: np.ndarray, second: np.ndarray, moved: np.ndarray, suffix_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where stretches begin and go, where outputs end, and where each moved text's three markers go.

    ``first`` and ``second`` are the cuts of each text, in bytes of the whole batch.
    """
    begin, end = ends[:-1], ends[1:]
    output_ends = np.concatenate([[0], np.cumsum(end - begin + 3 * MARKER_BYTES * moved)])
    out = output_ends[:-1]
    prefix, middle, suffix = first - begin, second - first, end - second
    # Prefix and suffix lie in either order behind a marker each; the middle comes last.
    prefix_at = out + MARKER_BYTES + np.where(suffix_first, suffix + MARKER_BYTES, 0)
    suffix_at = out + MARKER_BYTES + np.where(suffix_first, 0, prefix + MARKER_BYTES)
    middle_at = out + prefix + suffix + 3 * MARKER_BYTES
    begins = np.stack([begin, first, second], axis=1)
    targets = np.stack([prefix_at, middle_at, suffix_at], axis=1)
    plain = ~moved
    targets[plain] = begins[plain] + (out - begin)[plain, None]
    return begins.ravel(), targets.ravel(), output_ends, (np.stack([prefix_at, suffix_at, middle_at], axis=1) - MARKER_BYTES)[moved]


def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``(doc_id, text, form, first, second)``, where the last two are random numbers, to those of ``fill_in_middle``."""
    for batch in batches:
        for low, high, data, ends in _slices(batch["text"]):
            rows = batch.slice(low, high - low)
            begin, end = ends[:-1], ends[1:]
            starts = np.append(_token_starts(data, begin), len(data))
            before = np.searchsorted(starts, begin)
            tokens = np.searchsorted(starts, end) - before
            drawn = np.stack([rows[c].to_numpy() for c in ("first", "second")]) % (tokens + 1)
            cuts = starts[before + np.sort(drawn, axis=0)]
            form = np.array(rows["form"].to_pylist(), object)
            moved = form != "plain"
            begins, targets, output_ends, markers = _layout(ends, cuts[0], cuts[1], moved, form == "spm")
            output = np.empty(output_ends[-1], np.uint8)
            for name, at in zip((PREFIX, SUFFIX, MIDDLE), markers.T):
                for i, byte in enumerate(name):
                    output[at + i] = byte
            for block, places in _places(begins, targets, len(data)):
                output[places] = data[block]
            leading = (data & 0xC0) != 0x80
            # Characters of prefix and middle; a text that stays has neither.
            chars = [
                pa.array([int(np.count_nonzero(leading[a:b])) if m else None for a, b, m in zip(x.tolist(), y.tolist(), moved.tolist())], pa.int64())
                for x, y in ((begin, cuts[0]), (cuts[0], cuts[1]))
            ]
            columns = [rows["doc_id"], pa.array(tokens), rows["form"], *chars, _strings(output, output_ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with ``form`` and ``output`` with the original ``text`` added."""
    for batch in batches:
        for low, high, output, output_ends in _slices(batch["output"]):
            rows = batch.slice(low, high - low)
            form = np.array(rows["form"].to_pylist(), object)
            moved, suffix_first = form != "plain", form == "spm"
            sizes = np.diff(output_ends) - 3 * MARKER_BYTES * moved
            ends = np.concatenate([[0], np.cumsum(sizes)])
            marks = _markers(output, output_ends, moved)
            first, second = ends[:-1].copy(), ends[:-1].copy()
            # Between the first two markers lies the prefix or the suffix, whichever comes first.
            leading = marks[:, 1] - marks[:, 0] - MARKER_BYTES
            following = marks[:, 2] - marks[:, 1] - MARKER_BYTES
            prefix, suffix = np.where(suffix_first[moved], [following, leading], [leading, following])
            first[moved] += prefix
            second[moved] = ends[1:][moved] - suffix
            begins, targets, _, _ = _layout(ends, first, second, moved, suffix_first)
            text = np.empty(ends[-1], np.uint8)
            for block, places in _places(begins, targets, len(text)):
                text[block] = output[places]
            yield pa.RecordBatch.from_arrays([*rows.columns, _strings(text, ends)], [*rows.schema.names, "text"])


def _markers(output: np.ndarray, ends: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Where the three markers of each moved text begin, in rising order."""
    if len(output) < MARKER_BYTES:
        return np.empty((0, 3), np.int64)
    found = (output[:-2] == ord("<")) & (output[2:] == ord(">")) & np.isin(output[1:-1], [name[1] for name in (PREFIX, SUFFIX, MIDDLE)])
    at = np.flatnonzero(found)
    row = np.searchsorted(ends, at, side="right") - 1
    return at[moved[row] & (at + MARKER_BYTES <= ends[row + 1])].reshape(-1, 3)


def _drawn(number: int, seed: int) -> Column:
    """The ``number``-th 32-bit number of the hash of a document's id; a null id is hashed as nothing."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` per document, ``n`` being its tokens.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``. Empty and null texts
    and those that hold a marker stay plain, as does a fixed share of the others. Repeated rows
    are cut alike. Memory grows with the longest text, not with their number.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    text = text_or_empty()
    marked = F.lit(False)
    for name in (PREFIX, SUFFIX, MIDDLE):
        marked |= text.contains(name.decode())
    form = (
        F.when((text == "") | marked | (_drawn(3, seed) % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(_drawn(4, seed) % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drawn = typed.select("doc_id", "text", form.alias("form"), _drawn(1, seed).alias("first"), _drawn(2, seed).alias("second"))
    return drawn.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original ``text``, read off ``form`` and ``output`` alone."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rearranged.dtypes)
    return rearranged.mapInArrow(restore, f"{schema}, text string")


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the rearranged and of the restored text."""
    restored = restore_texts(fill_in_middle(documents(spark, folder)))
    return restored.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
