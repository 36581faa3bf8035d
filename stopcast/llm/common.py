"""Helpers shared by the document operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.storage import location, remove_own


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


#: Folders that ``written`` made in this session.
_MADE: list[str] = []


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Later steps start from the files: nothing upstream runs twice, and a lost
    executor costs only the tasks it was running.
    """
    path = location(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    _MADE.append(path)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the result of ``build`` and remove the tables that were written on the way to it."""
    first = len(_MADE)
    result = written(build(), name)
    kept = _MADE.pop()
    for path in _MADE[first:]:
        remove_own(spark, path)
    _MADE[first:] = [kept]
    return result


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fold(column: str, folds: int) -> Column:
    """Fold number of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
