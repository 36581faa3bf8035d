"""Batch jobs that write tables: ingest, arrivals, history, features, training,
scoring, merges and incremental refreshes.

Each job reads raw inputs with all-text schemas, writes its outputs under the
dataset's folder in the shared location (``stopcast.storage``) and returns the
written table read back, so downstream steps start from a short lineage.
Rerunning a job on the same input rewrites the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.functions.localtime import local_date
from stopcast.operators import features as feat
from stopcast.operators import ingest
from stopcast.operators import model as mdl
from stopcast.operators.filters import filter_schedule
from stopcast.operators.incremental import combine_link_states, link_state, state_to_history
from stopcast.operators.quality_report import feature_quality_report
from stopcast.operators.snapping import snap_to_stops
from stopcast.operators.standardize import standardize_pings, standardize_stops
from stopcast.operators.trips import ARRIVAL_RADIUS_M, extract_arrivals, link_history, link_travel_times
from stopcast.plans import chain, modeling
from stopcast.plans.inputs import PINGS, STOPS, UPDATES, clean_pings, clean_stops, raw_pings, raw_stops
from stopcast.schema import ARRIVAL_COLUMNS, CLEAN_PING_SCHEMA, FEATURE_COLUMNS, LABEL, LINK_KEY, PING_COLUMNS
from stopcast.plans.renewal import FILE, changed_groups, recorded, report_files
from stopcast.sources.readers import read_pings, table_path


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return storage.dataset_location(spark, folder, *parts)


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    storage.write_table(df, path, partition_by)
    return spark.read.parquet(path)


# Arrival chain jobs -------------------------------------------------------------------

def link_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports and stop lists -> per-link statistics, written as a table.

    Reports are cleaned and kept when their trip kind is SCHEDULED or ADDED;
    no other filter or dedup. The table is replaced on every run.
    """
    pings = filter_schedule(standardize_pings(raw_pings(spark, folder)))
    stops = standardize_stops(raw_stops(spark, folder))
    near = snap_to_stops(pings, stops, max_distance_m=ARRIVAL_RADIUS_M)
    history = link_history(link_travel_times(extract_arrivals(near)))
    return _written(spark, history, _out(spark, folder, "tables", "link_history"))


def arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop arrivals with the exploration filters, partitioned by local arrival date.

    The table is replaced only once the new one is complete, so a failed run leaves it as it was.
    """
    a = chain.arrivals(spark, folder, exploration_filters=True)
    dated = a.withColumn("arrival_date", local_date(F.col("arrival_time")))
    out = _written(spark, dated, _out(spark, folder, "tables", "arrivals"), ["arrival_date"])
    return out.select(*ARRIVAL_COLUMNS)


def snap_diagnostics_job(spark: SparkSession, folder: str, preview_rows: int = 10) -> DataFrame:
    """Counts of snapped rows, routes and duplicate (trip, time) keys after the
    exploration filters, plus a written preview of the first snapped rows.

    Snapped rows are written once and every count reads that table, instead of
    re-running the snap for each action.
    """
    snapped = _written(spark, chain.snapped(spark, folder, exploration_filters=True),
                       _out(spark, folder, "tables", "snapped"))
    preview = snapped.orderBy("trip_id", "vehicle_timestamp").limit(preview_rows)
    storage.write_table(preview, _out(spark, folder, "tables", "snapped_preview"))
    dup_groups = snapped.groupBy("trip_id", "vehicle_timestamp").count().where("count > 1")
    counts = snapped.agg(
        F.count(F.lit(1)).alias("snapped_rows"), F.count_distinct("route_id").alias("distinct_routes")
    )
    dups = dup_groups.agg(F.count(F.lit(1)).alias("duplicate_key_groups"))
    return storage.one_row_join(counts, dups).select(
        F.col("snapped_rows").cast("bigint"), F.col("distinct_routes").cast("bigint"),
        F.col("duplicate_key_groups").cast("bigint"),
    )


# Features, training and scoring -------------------------------------------------------------

def _feature_outputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the history and the feature table built from it; return both read back."""
    links = _written(spark, chain.links(spark, folder), _out(spark, folder, "tables", "links"))
    history = _written(spark, link_history(links), _out(spark, folder, "tables", "feature_history"))
    features = _written(spark, feat.feature_table(links, history), _out(spark, folder, "tables", "features"))
    return features, history


def feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table, its quality report and the history used, all written."""
    features, _ = _feature_outputs(spark, folder)
    storage.write_table(feature_quality_report(features), _out(spark, folder, "tables", "feature_quality_report"))
    return features.select(*FEATURE_COLUMNS)


def travel_time_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Features -> quality report -> trip split -> forest -> test predictions -> metrics.

    History is built from all links, as the exploratory model does, so hold-out
    accuracy is optimistic; see ``travel_time_training_train_scope``.
    """
    features, _ = _feature_outputs(spark, folder)
    storage.write_table(feature_quality_report(features), _out(spark, folder, "tables", "feature_quality_report"))
    rows = mdl.prepare_train_test(features)
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    model = modeling.fitted_forest(spark, folder, "all", train=train)
    predictions = _written(spark, mdl.predict_travel_time(model, test), _out(spark, folder, "tables", "test_predictions"))
    metrics = mdl.regression_metrics(predictions).select(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("n").alias("test_rows"), "rmse", "mae", "r2",
    )
    return _written(spark, metrics, _out(spark, folder, "tables", "training_metrics"))


def travel_time_training_train_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Model job with history from training trips only: honest hold-out accuracy,
    with the history-mean baseline RMSE on the same test rows."""
    links = _written(spark, chain.links(spark, folder), _out(spark, folder, "tables", "links"))
    scoped = _written(spark, feat.feature_table_train_scope(links), _out(spark, folder, "tables", "features_train_scope"))
    rows = mdl.prepare_train_test(scoped.drop("is_train"))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    model = modeling.fitted_forest(spark, folder, "train", train=train)
    predictions = _written(spark, mdl.predict_travel_time(model, test),
                           _out(spark, folder, "tables", "test_predictions_train_scope"))
    forest = mdl.regression_metrics(predictions)
    baseline = mdl.regression_metrics(predictions, prediction="avg_travel_time").select(
        F.col("rmse").alias("baseline_rmse")
    )
    metrics = storage.one_row_join(forest, baseline).select(
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("n").alias("test_rows"), "rmse", "mae", "r2", "baseline_rmse",
    )
    return _written(spark, metrics, _out(spark, folder, "tables", "training_metrics_train_scope"))


def model_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with the saved forest and write the predictions."""
    features, _ = _feature_outputs(spark, folder)
    model = modeling.saved_forest(spark, folder, "all", features)
    scored = mdl.predict_travel_time(model, features).select(
        "trip_id", "route_id", "from_sequence", "to_sequence", LABEL, "prediction"
    )
    return _written(spark, scored, _out(spark, folder, "tables", "link_predictions"))


# Ingest ---------------------------------------------------------------------------------------

def ping_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report files -> distinct valid clean reports, partitioned by service day;
    invalid rows go to a quarantine table with raw values and the failed rule.

    Both tables are overwritten per partition at commit, so rerunning after a
    stop never duplicates rows.
    """
    triaged = ingest.triage_pings(raw_pings(spark, folder))
    storage.write_table(ingest.quarantined_pings(triaged), _out(spark, folder, "tables", "ping_quarantine"))
    path = _out(spark, folder, "tables", "clean_pings")
    storage.write_table(ingest.valid_pings(triaged), path, ["start_date"])
    return spark.read.schema(CLEAN_PING_SCHEMA).parquet(path).select(*PING_COLUMNS)


def stop_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop list -> one clean row per (route, sequence); bad or conflicting rows quarantined."""
    keep, bad = ingest.stop_ingest(clean_stops(spark, folder))
    storage.write_table(bad, _out(spark, folder, "tables", "stop_quarantine"))
    return _written(spark, keep, _out(spark, folder, "tables", "clean_stops"))


# Late deliveries: upsert and incremental refresh -------------------------------------------------

def report_table(spark: SparkSession, folder: str, name: str = "reports") -> str:
    """Location of the clean report table: one row per id, partitioned by service day.

    Built from the report files on the first run. Later runs go on from the table as earlier
    deliveries left it and merge the reports of files that are new or have changed.
    """
    path, record = _out(spark, folder, "tables", name), _out(spark, folder, "state", f"{name}_files")
    files = storage.checkpointed(report_files(spark, table_path(folder, PINGS)))
    fresh = [row["file"] for row in files.join(recorded(spark, record), FILE, "left_anti").select("file").collect()]
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        reports = clean_pings(spark, folder)
        storage.write_table(ingest.latest_by_id(reports, reports.limit(0)), path, ["start_date"])
    elif fresh:
        staged = _staging(spark, folder, "new-files")
        delivered = standardize_pings(read_pings(spark, *fresh))
        merge_changes(spark, path, _written(spark, changed_reports(read_reports(spark, path), delivered), staged), _staging(spark, folder, "merge"))
        storage.remove_own(spark, staged)
    if fresh:
        storage.write_table(files, record)
    return path


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_PING_SCHEMA).parquet(path).select(*PING_COLUMNS)


def _staging(spark: SparkSession, folder: str, name: str) -> str:
    return _out(spark, folder, "staging", f"{name}-{uuid.uuid4().hex}")


def changed_reports(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of a delivery that an id-keyed report table lacks and should hold.

    ``known`` says whether the table has another version of the report, whose trip and
    service day are then ``old_trip_id`` and ``old_start_date``.
    """
    delivered = updates.select(*PING_COLUMNS).where(F.col("id").isNotNull())
    # At most as large as the delivery, and kept because it is needed three times.
    present = storage.checkpointed(reports.join(delivered.select("id").distinct(), "id", "left_semi").select(*PING_COLUMNS))
    changed = ingest.latest_by_id(present, delivered).select(*PING_COLUMNS).subtract(present)
    old = present.select("id", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in ("trip_id", "start_date")])
    return changed.join(old, "id", "left").fillna(False, ["known"])


def merge_changes(spark: SparkSession, path: str, changed: DataFrame, staged: str) -> None:
    """Put ``changed`` reports into the id-keyed table at ``path``, rewriting only the service days they touch.

    ``changed`` must not read the table. ``staged`` is a new folder for the days' content.
    """
    reports = read_reports(spark, path)
    days = changed.select("start_date").union(changed.where("known").select("old_start_date")).distinct()
    days = _written(spark, days, f"{staged}/days")
    if not days.isEmpty():
        named = days.withColumnRenamed("start_date", "_day")
        kept = reports.join(named, F.col("start_date").eqNullSafe(F.col("_day")), "left_semi").join(changed.select("id"), "id", "left_anti")
        fresh = _written(spark, kept.select(*PING_COLUMNS).unionByName(changed.select(*PING_COLUMNS)), f"{staged}/reports")
        storage.replace_partitions(path, days, fresh, "start_date")
    storage.remove_own(spark, staged)


def position_updates_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the late delivery into the clean report table and record merge counts.

    The same delivery merged again finds nothing to change and rewrites no partition.
    """
    path = report_table(spark, folder)
    updates = clean_pings(spark, folder, UPDATES)
    staged = _staging(spark, folder, "changes")
    changed = _written(spark, changed_reports(read_reports(spark, path), updates), staged)
    delivered = updates.agg(F.count_distinct("id").alias("ids"))
    counts = storage.one_row_join(changed.agg(F.count_if(~F.col("known")).alias("inserted"), F.count_if("known").alias("updated")), delivered)
    counts.select(
        "inserted", "updated", (F.col("ids") - F.col("inserted") - F.col("updated")).alias("unchanged"), F.current_timestamp().alias("merged_at")
    ).write.mode("append").parquet(_out(spark, folder, "tables", "merge_log"))
    merge_changes(spark, path, changed, _staging(spark, folder, "merge"))
    storage.remove_own(spark, staged)
    return read_reports(spark, path)


def arrivals_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the arrivals table up to date with a late delivery, recomputing only the trips it changes.

    Arrivals are partitioned by local date, and only dates on which those trips arrive are
    rewritten. The reports are merged last: a run that stops before that is simply done again.
    """
    reports_path = report_table(spark, folder, "arrival_reports")
    stops = clean_stops(spark, folder)
    version = storage.input_version(spark, table_path(folder, PINGS), table_path(folder, STOPS))
    path = _out(spark, folder, "tables", f"arrivals_by_date-{version}")

    def arrivals_of(reports: DataFrame) -> DataFrame:
        # Ids do not repeat here, so no other column can decide between two reports.
        slim = reports.select("id", *chain.ARRIVAL_INPUT)
        found = extract_arrivals(snap_to_stops(slim, stops, max_distance_m=ARRIVAL_RADIUS_M))
        return found.withColumn("arrival_date", local_date(F.col("arrival_time")))

    reports = read_reports(spark, reports_path)
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        storage.write_table(arrivals_of(reports), path, ["arrival_date"])
    staged = _staging(spark, folder, "refresh")
    changed = _written(spark, changed_reports(reports, clean_pings(spark, folder, UPDATES)), f"{staged}/changed")
    trips = changed.select("trip_id").union(changed.where("known").select("old_trip_id")).where("trip_id is not null").distinct()
    trips = _written(spark, trips, f"{staged}/trips")
    if not trips.isEmpty():
        kept = reports.join(trips, "trip_id", "left_semi").join(changed.select("id"), "id", "left_anti")
        fresh = _written(spark, arrivals_of(kept.select(*PING_COLUMNS).unionByName(changed.select(*PING_COLUMNS))), f"{staged}/fresh")
        current = spark.read.schema(fresh.schema).parquet(path)
        dates = current.join(trips, "trip_id", "left_semi").select("arrival_date").union(fresh.select("arrival_date")).distinct()
        dates = _written(spark, dates, f"{staged}/dates")
        others = current.join(dates, "arrival_date", "left_semi").join(trips, "trip_id", "left_anti")
        content = _written(spark, others.select(*fresh.columns).unionByName(fresh), f"{staged}/content")
        storage.replace_partitions(path, dates, content, "arrival_date")
    merge_changes(spark, reports_path, changed, _staging(spark, folder, "merge"))
    storage.remove_own(spark, staged)
    return spark.read.parquet(path).select(*ARRIVAL_COLUMNS)


def link_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain link statistics day by day (local date of the from-stop arrival).

    Links are computed anew only for trips with reports in files that are new, changed or gone. They
    replace those trips' links in a table partitioned by day, and the mergeable
    statistics of the days they touch, late reports for old days included. The statistics of
    all days then combine in one aggregation.
    """
    stops = clean_stops(spark, folder)
    state = _out(spark, folder, "state", f"link_history-{storage.input_version(spark, table_path(folder, STOPS))}")
    links_path, days_path = f"{state}/links", f"{state}/days"
    trips, reports, held = changed_groups(spark, folder, f"{state}/files", "trip_id")
    if not trips.isEmpty():
        near = snap_to_stops(reports.select(*chain.ARRIVAL_INPUT), stops, max_distance_m=ARRIVAL_RADIUS_M)
        links = link_travel_times(extract_arrivals(near)).withColumn("day", local_date(F.col("arrival_time")))
        fresh = storage.checkpointed(links)
        if storage.path_exists(spark, links_path):
            before = spark.read.schema(fresh.schema).parquet(links_path).select(*fresh.columns)
            days = before.join(trips, "trip_id", "left_semi").select("day").union(fresh.select("day")).distinct()
            days = storage.checkpointed(days)
            others = before.join(days, "day", "left_semi").join(trips, "trip_id", "left_anti")
            content = storage.checkpointed(others.unionByName(fresh))
            # The links go last: a run that stops before that finds the same trips to renew.
            storage.replace_partitions(days_path, days, storage.checkpointed(link_state(content, ["day", *LINK_KEY])), "day")
            storage.replace_partitions(links_path, days, content, "day")
        else:
            storage.write_table(link_state(fresh, ["day", *LINK_KEY]), days_path, ["day"])
            storage.write_table(fresh, links_path, ["day"])
        storage.write_table(held, f"{state}/files")
    return state_to_history(combine_link_states(spark.read.parquet(days_path)))
