"""Mergeable link statistics for incremental maintenance.

Statistics are kept as sufficient statistics per link key: count, mean, the sum
of squared deviations (M2), min and max. Two partial states combine exactly
(Chan et al.'s parallel update), so merging days in any order or grouping gives
the statistics of all links together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcast.schema import LINK_KEY

STATE_COLUMNS = ["n", "mean", "m2", "min_travel_time", "max_travel_time"]


def link_state(links: DataFrame, keys: list[str] = LINK_KEY) -> DataFrame:
    """Sufficient statistics of ``link_travel_time`` per key."""
    t = F.col("link_travel_time")
    return links.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(t).alias("mean"),
        (F.var_pop(t) * F.count(t)).alias("m2"),
        F.min(t).alias("min_travel_time"),
        F.max(t).alias("max_travel_time"),
    )


def merge_link_state(a: DataFrame, b: DataFrame, keys: list[str] = LINK_KEY) -> DataFrame:
    """Combine two states key by key (full outer join; a key on one side keeps its state)."""
    x = a.select(*keys, *[F.col(c).alias(f"a_{c}") for c in STATE_COLUMNS])
    y = b.select(*keys, *[F.col(c).alias(f"b_{c}") for c in STATE_COLUMNS])
    j = x.join(y, [x[k].eqNullSafe(y[k]) for k in keys], "full_outer").select(
        *[F.coalesce(x[k], y[k]).alias(k) for k in keys],
        *[F.col(f"a_{c}") for c in STATE_COLUMNS], *[F.col(f"b_{c}") for c in STATE_COLUMNS],
    )
    na = F.coalesce(F.col("a_n"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("b_n"), F.lit(0)).cast("double")
    n = na + nb
    delta = F.col("b_mean") - F.col("a_mean")
    both = F.col("a_n").isNotNull() & F.col("b_n").isNotNull()
    mean = F.when(both, F.col("a_mean") + delta * nb / n).otherwise(F.coalesce("a_mean", "b_mean"))
    m2 = F.when(both, F.col("a_m2") + F.col("b_m2") + delta * delta * na * nb / n).otherwise(
        F.coalesce("a_m2", "b_m2")
    )
    return j.select(
        *keys,
        (F.coalesce(F.col("a_n"), F.lit(0)) + F.coalesce(F.col("b_n"), F.lit(0))).cast("bigint").alias("n"),
        mean.alias("mean"),
        m2.alias("m2"),
        F.least("a_min_travel_time", "b_min_travel_time").alias("min_travel_time"),
        F.greatest("a_max_travel_time", "b_max_travel_time").alias("max_travel_time"),
    )


def combine_link_states(states: DataFrame, keys: list[str] = LINK_KEY) -> DataFrame:
    """One state per key from any number of partial ones, in one aggregation."""
    n, total = F.sum("n"), F.sum(F.col("n") * F.col("mean"))
    between = F.sum(F.col("n") * F.col("mean") * F.col("mean")) - total * total / n
    return states.groupBy(*keys).agg(
        n.alias("n"),
        (total / n).alias("mean"),
        (F.sum("m2") + F.greatest(between, F.lit(0.0))).alias("m2"),
        F.min("min_travel_time").alias("min_travel_time"),
        F.max("max_travel_time").alias("max_travel_time"),
    )


def state_to_history(state: DataFrame, keys: list[str] = LINK_KEY) -> DataFrame:
    """Link-history columns from a state: sample deviation is NULL for one sample."""
    std = F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1)))
    return state.select(
        *keys,
        F.col("mean").alias("avg_travel_time"),
        std.alias("std_travel_time"),
        "min_travel_time", "max_travel_time",
        F.col("n").cast("bigint").alias("sample_count"),
    )
