"""Monitoring jobs: drift of later months against a baseline month, and prediction-log quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import tables
from tarmac.operators import drift, metrics
from tarmac.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.operators.joins import released
from tarmac.plans import features as plan
from tarmac.session import configure, scratch_path, table_path
from tarmac.sources.predictions import read_prediction_log, settle


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flights tagged baseline (month 1) or current (months 2 to 12)."""
    return drift.month_split(tables.prepared(spark, data_dir))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of six numeric flight columns, months 2-12 against month 1."""
    return drift.numeric_drift_sided(_split(spark, data_dir))


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """numeric_drift with sketched deciles for very large inputs."""
    return drift.numeric_drift_sided(_split(spark, data_dir), approximate=True)


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share drift of six categorical flight columns, months 2-12 against month 1."""
    return drift.categorical_drift_sided(_split(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical drift of the month split in one table."""
    return drift.drift_report_sided(_split(spark, data_dir))


def feature_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every model input, months 2-12 against month 1.

    Each side's features come from its own flights alone, as they would if the
    feature table had been built for that period. Flights without an origin are left out.
    """
    flights = plan.stored(_split(spark, data_dir).where("Origin is not null"), "split-flights")
    with released():
        ref, cur = (
            plan.model_features(flights.where(F.col(drift.SIDE) == side).drop(drift.SIDE)).withColumn(drift.SIDE, F.lit(side))
            for side in (drift.REF, drift.CUR)
        )
        rows = plan.stored(ref.unionByName(cur), "drift-features")
    return drift.drift_report_sided(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES, stored=True)


def drift_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric drift of each origin airport's own flights; nulls for airports without flights on both sides."""
    flights = drift.month_split(tables.prepared(spark, data_dir), keep_others=True)
    return drift.numeric_drift_sided(flights, by=["Origin"])


def evaluable_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions with a known outcome, each entry once."""
    configure(spark)
    return metrics.evaluable(read_prediction_log(spark, table_path(data_dir, "risk_predictions")))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the logged predictions, with the summary rows."""
    return metrics.classification_report(evaluable_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions counted by true and predicted class, zeros included."""
    return metrics.confusion_matrix(evaluable_log(spark, data_dir))


def recent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of every logged prediction with a known outcome."""
    return metrics.recent_performance(evaluable_log(spark, data_dir))


def daily_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of logged predictions per model version and UTC day."""
    return metrics.daily_performance(evaluable_log(spark, data_dir))


def prediction_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the prediction log exists and carries both label columns."""
    configure(spark)
    return metrics.prediction_log_status(spark, table_path(data_dir, "risk_predictions"))


def settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log with the outcomes known by now, stored as a new log, and which entries gained theirs."""
    log = read_prediction_log(spark, table_path(data_dir, "risk_predictions"))
    path = scratch_path(spark, "settled-predictions")
    settle(log, tables.current(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("log_id", "flight_id", "logged_at", "model_version", "y_pred", "y_true", "newly_settled")
