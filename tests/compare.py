"""Row-set comparison of a Spark DataFrame with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("vehicle_positions", "route_stops", "position_updates")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, round(v, digits))
    if isinstance(v, (int,)):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if hasattr(v, "as_integer_ratio"):
        return (1, round(float(v), digits))
    return (4, str(v))


def normalized(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str, digits: int = 6) -> str | None:
    """None when equal; else a short description of the first differences."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = normalized(srows, digits), normalized(drows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark={len(a)} duckdb={len(b)}; only spark {only_s}; only duckdb {only_d}"


def rows_close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    """Two sorted row lists equal, floats within tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not (math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) or (math.isnan(x) and math.isnan(y))):
                    return False
            elif x != y:
                return False
    return True
