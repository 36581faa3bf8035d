"""Feature-table, split, forest and scoring queries over a folder.

The forest is fitted once per state of the input files and history scope in a
session and kept as a fitted ``PipelineModel`` (a model, not data). It is also saved
under the shared folder, by the state of the input, so scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast import storage
from stopcast.operators import features as feat
from stopcast.operators import model as mdl
from stopcast.operators import quality
from stopcast.operators.quality_report import feature_quality_report as _quality_report
from stopcast.operators.trips import link_history, link_travel_times
from stopcast.plans import chain
from stopcast.plans.inputs import PINGS, STOPS
from stopcast.schema import LABEL, PREDICTORS
from stopcast.sources.readers import table_path

_FITTED: dict[str, PipelineModel] = {}


def shared_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links materialised once (checkpoint in the shared folder): they feed both
    the history aggregate and the join that attaches it."""
    return storage.checkpointed(chain.links(spark, folder))


def temporal_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.temporal_features(chain.links(spark, folder))


def join_history(spark: SparkSession, folder: str) -> DataFrame:
    links = shared_links(spark, folder)
    return feat.join_history(links, link_history(links))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_table(shared_links(spark, folder))


def shared_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table materialised once, for queries that scan it several times."""
    return storage.checkpointed(feature_table(spark, folder))


def feature_table_train_scope(spark: SparkSession, folder: str) -> DataFrame:
    return feat.feature_table_train_scope(shared_links(spark, folder))


def split_by_trip(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.split_by_trip(feature_table(spark, folder))


def prepare_train_test(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.prepare_train_test(feature_table(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_summary(feature_table(spark, folder), [LABEL, "distance_to_stop"])


def sample_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.value_distribution(feature_table(spark, folder), "sample_count")


def feature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report, written next to the feature table it describes."""
    tables = [storage.dataset_location(spark, folder, "tables", name) for name in ("features", "feature_quality_report")]
    storage.write_table(feature_table(spark, folder), tables[0])
    storage.write_table(_quality_report(spark.read.parquet(tables[0])), tables[1])
    return spark.read.parquet(tables[1])


def link_delay_anomalies(spark: SparkSession, folder: str, z_threshold: float = 3.0) -> DataFrame:
    """Links slower than their history mean by more than ``z_threshold`` deviations
    (links with at least five samples and a positive deviation)."""
    f = feature_table(spark, folder)
    z = (F.col(LABEL) - F.col("avg_travel_time")) / F.col("std_travel_time")
    return (
        f.where((F.col("sample_count") >= 5) & (F.col("std_travel_time") > 0))
        .where(F.col(LABEL) > F.col("avg_travel_time") + F.lit(z_threshold) * F.col("std_travel_time"))
        .select("trip_id", "route_id", "from_sequence", "to_sequence", LABEL, "avg_travel_time",
                "std_travel_time", z.alias("z"))
    )


# The fitted forest ----------------------------------------------------------------

def model_rows(spark: SparkSession, folder: str, scope: str = "all", features: DataFrame | None = None) -> DataFrame:
    """Deduplicated feature rows with ``split``: history over all links or training links only.

    ``features`` is the feature table of that scope, when it is at hand."""
    if features is not None:
        return mdl.prepare_train_test(features)
    if scope == "all":
        return mdl.prepare_train_test(shared_features(spark, folder))
    if scope == "train":
        f = feature_table_train_scope(spark, folder).drop("is_train")
        return mdl.prepare_train_test(f)
    raise ValueError(f"scope must be 'all' or 'train', not {scope!r}")


def training_rows(spark: SparkSession, folder: str, scope: str = "all", features: DataFrame | None = None) -> DataFrame:
    return model_rows(spark, folder, scope, features).where(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, folder: str, scope: str = "all", features: DataFrame | None = None) -> DataFrame:
    return model_rows(spark, folder, scope, features).where(F.col("split") == "test").drop("split")


def model_location(spark: SparkSession, folder: str, scope: str = "all") -> str:
    """Where the forest for the present input files is saved."""
    version = storage.input_version(spark, table_path(folder, PINGS), table_path(folder, STOPS))
    return storage.dataset_location(spark, folder, "models", f"travel_time_forest_{scope}", version)


def fitted_forest(spark: SparkSession, folder: str, scope: str = "all",
                  train: DataFrame | None = None, features: DataFrame | None = None) -> PipelineModel:
    """The forest of the present input files, fitted on the training rows and saved.

    A forest fitted earlier in the session serves again as long as no input file
    has changed. With ``train``, the training rows to use, it is always fitted.
    ``features``, the feature table, spares computing it again for a fit."""
    key = model_location(spark, folder, scope)
    if key not in _FITTED or train is not None:
        rows = train if train is not None else training_rows(spark, folder, scope, features)
        model = mdl.train_forest(rows)
        model.write().overwrite().save(key)
        _FITTED[key] = model
    return _FITTED[key]


def saved_forest(spark: SparkSession, folder: str, scope: str = "all", features: DataFrame | None = None) -> PipelineModel:
    """The forest saved for this dataset, fitting and saving it first when absent."""
    path = model_location(spark, folder, scope)
    if not storage.path_exists(spark, path):
        fitted_forest(spark, folder, scope, features=features)
    return PipelineModel.load(path)


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    features = shared_features(spark, folder)
    model = fitted_forest(spark, folder, features=features)
    return mdl.forest_summary(model, training_rows(spark, folder, features=features))


def predict_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    features = shared_features(spark, folder)
    model = fitted_forest(spark, folder, features=features)
    return mdl.predict_travel_time(model, test_rows(spark, folder, features=features))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline score: mean historical time as the prediction on test rows."""
    return mdl.regression_metrics(test_rows(spark, folder), prediction="avg_travel_time")


def forest_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.feature_importances(spark, fitted_forest(spark, folder))


def trip_arrival_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted arrivals along each test trip from its first arrival."""
    arrivals = storage.checkpointed(chain.arrivals(spark, folder))
    features = storage.checkpointed(feat.feature_table(link_travel_times(arrivals)))
    model = fitted_forest(spark, folder, features=features)
    test = features.where(mdl.split_label(F.col("trip_id")) == "test")
    return mdl.trip_arrival_estimates(mdl.predict_travel_time(model, test), arrivals)


__all__ = [
    "temporal_features", "join_history", "feature_table", "feature_table_train_scope",
    "split_by_trip", "prepare_train_test", "numeric_summary", "sample_count_distribution",
    "feature_quality_report", "link_delay_anomalies", "model_rows", "training_rows", "test_rows",
    "model_location", "fitted_forest", "saved_forest", "train_forest", "predict_travel_time",
    "regression_metrics", "forest_feature_importances", "trip_arrival_estimates", "PREDICTORS",
]
