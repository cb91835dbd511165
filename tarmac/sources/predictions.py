"""The log of disruption predictions made before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.labels import disruption_risk

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("y_true", T.StringType()),
        T.StructField("y_pred", T.StringType()),
        T.StructField("proba_high", T.DoubleType()),
        T.StructField("proba_no", T.DoubleType()),
        T.StructField("proba_risk", T.DoubleType()),
    ]
)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path)


def distinct_predictions(log: DataFrame) -> DataFrame:
    """Each log entry once; repeated entries are identical copies."""
    return log.dropDuplicates(["log_id"])


def settle(log: DataFrame, current: DataFrame) -> DataFrame:
    """The log, each entry once, with the observed class of flights that have arrived or been cancelled or diverted since.

    A logged outcome never changes, so settling the result again leaves it as it is.
    newly_settled marks the entries whose outcome was filled in; all other columns stay.
    """
    arrived = F.col("ArrDelay").isNotNull() & ~F.isnan("ArrDelay")
    known = current.where(arrived | (F.col("Cancelled") == 1) | (F.col("Diverted") == 1))
    outcomes = known.select("flight_id", disruption_risk().alias("_outcome"))
    settled = distinct_predictions(log).drop("newly_settled").join(outcomes, "flight_id", "left")
    open_before = F.col("y_true").isNull()
    settled = settled.withColumn("newly_settled", open_before & F.col("_outcome").isNotNull())
    return settled.withColumn("y_true", F.coalesce("y_true", "_outcome")).select(*[c for c in log.columns if c != "newly_settled"], "newly_settled")
