"""Model features of each observed link: calendar fields and link history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopcast.functions.hashing import is_train_trip
from stopcast.functions.localtime import FEED_UTC_OFFSET_SECONDS, local_hour, local_weekday
from stopcast.operators.trips import link_history, link_stats
from stopcast.schema import FEATURE_COLUMNS, HISTORY_STATS, LINK_KEY


def temporal_features(links: DataFrame, offset_seconds: int = FEED_UTC_OFFSET_SECONDS) -> DataFrame:
    """Add ``hour`` (0-23), ``weekday`` (1 = Sunday ... 7 = Saturday) and
    ``is_weekend`` (0 when the time is NULL) of the from-stop arrival, local time."""
    ts = F.col("arrival_time")
    weekday = local_weekday(ts, offset_seconds)
    return links.select(
        *links.columns,
        local_hour(ts, offset_seconds).alias("hour"),
        weekday.alias("weekday"),
        F.when(weekday.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    )


def join_history(links: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the five statistics of each link's key; all NULL for an unseen key.

    History holds one row per link key of the route network, so its size is
    bounded by the network, not by the number of reports; it is broadcast after
    a size check and the link rows are never shuffled for this join.
    """
    stats = history.select(*LINK_KEY, *HISTORY_STATS)
    return links.join(stats, LINK_KEY, "left").select(
        *links.columns, *HISTORY_STATS
    )


def fill_missing_std(df: DataFrame) -> DataFrame:
    """NULL or NaN ``std_travel_time`` becomes 0; no other column is filled."""
    s = F.col("std_travel_time")
    return df.withColumn("std_travel_time", F.when(s.isNull() | F.isnan(s), F.lit(0.0)).otherwise(s))


def select_features(df: DataFrame) -> DataFrame:
    """``trip_id``, the twelve predictors and the label, in model order."""
    return df.select(*FEATURE_COLUMNS)


def feature_table(links: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Calendar fields plus link history for every link (history over all links
    by default, which includes each link's own label)."""
    if history is None:
        history = link_history(links)
    return select_features(fill_missing_std(join_history(temporal_features(links), history)))


def feature_table_train_scope(links: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Feature table whose history comes from training trips only; see ``scoped_feature_table``."""
    return scoped_feature_table(links, is_train_trip(F.col("trip_id"), fraction, seed))


def scoped_feature_table(links: DataFrame, is_train: Column) -> DataFrame:
    """Feature table whose history comes from the links for which ``is_train`` holds.

    A link key with training history takes it. Otherwise the link gets the
    statistics of all training links of its route, failing that of all training
    links, with ``sample_count`` 0. A test link's label therefore never enters
    its own statistics. Adds ``is_train``.
    """
    tagged = links.withColumn("is_train", F.coalesce(is_train, F.lit(False)))
    train = tagged.where("is_train")
    by_key = link_stats(train, LINK_KEY)
    by_route = link_stats(train, ["route_id"]).select(
        "route_id", *[F.col(c).alias(f"r_{c}") for c in HISTORY_STATS]
    )
    overall = link_stats(train.withColumn("_all", F.lit(1)), ["_all"]).select(
        "_all", *[F.col(c).alias(f"g_{c}") for c in HISTORY_STATS]
    )
    j = (
        temporal_features(tagged)
        .join(by_key, LINK_KEY, "left")
        .join(by_route, "route_id", "left")
        .withColumn("_all", F.lit(1))
        .join(F.broadcast(overall), "_all", "left")
    )
    has_key = F.col("sample_count").isNotNull()
    has_route = F.col("r_sample_count").isNotNull()

    def pick(name: str):
        return F.when(has_key, F.col(name)).when(has_route, F.col(f"r_{name}")).otherwise(F.col(f"g_{name}"))

    stats = [pick(c).alias(c) for c in HISTORY_STATS if c != "sample_count"]
    count = F.when(has_key, F.col("sample_count")).otherwise(F.lit(0)).cast("bigint").alias("sample_count")
    out = j.select(*[c for c in tagged.columns if c not in ("is_train",)], "hour", "weekday", "is_weekend",
                   *stats, count, "is_train")
    return fill_missing_std(out).select(*FEATURE_COLUMNS, "is_train")


__all__ = [
    "temporal_features", "join_history", "fill_missing_std", "select_features",
    "feature_table", "feature_table_train_scope", "scoped_feature_table",
]
