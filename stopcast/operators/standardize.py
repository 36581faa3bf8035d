"""Schema-driven cleaning of raw text tables.

One ``select`` per table: each known column is cleaned and cast according to a
name -> type map, unknown columns pass through unchanged and missing optional
columns are skipped. Columns that already hold their clean type are left as
they are, so cleaning a cleaned table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopcast.functions.clean import clean_text, clean_to
from stopcast.schema import PING_TYPES, STOP_TYPES


def clean_column(df: DataFrame, name: str, dtype: T.DataType, on_error: str = "null") -> DataFrame:
    """Clean one column in place; a no-op when the column is absent."""
    if name not in df.columns:
        return df
    return standardize(df, {name: dtype}, on_error=on_error)


def _clean_expr(df: DataFrame, name: str, dtype: T.DataType, on_error: str):
    current = df.schema[name].dataType
    if isinstance(current, T.StringType):
        return clean_to(F.col(name), dtype, on_error).alias(name)
    if current == dtype:
        return F.col(name)
    # A typed input column of another type: clean its text form.
    return clean_to(F.col(name).cast("string"), dtype, on_error).alias(name)


def standardize(
    df: DataFrame,
    types: dict[str, T.DataType],
    required: tuple[str, ...] = (),
    on_error: str = "null",
) -> DataFrame:
    """Clean every column named in ``types``; keep other columns and the column order."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {missing}")
    exprs = [
        _clean_expr(df, c, types[c], on_error) if c in types else F.col(c) for c in df.columns
    ]
    return df.select(*exprs)


def standardize_pings(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Clean raw vehicle reports: ids and keys to int, positions to double,
    epoch seconds to timestamp, text trimmed. ``vehicle_timestamp`` is required."""
    return standardize(df, PING_TYPES, required=("vehicle_timestamp",), on_error=on_error)


def standardize_stops(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Clean a raw route stop list: keys and sequence to int, coordinates to double."""
    return standardize(df, STOP_TYPES, on_error=on_error)


__all__ = ["clean_column", "standardize", "standardize_pings", "standardize_stops", "clean_text"]
