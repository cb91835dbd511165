"""Data drift of a current batch against a baseline.

Both sides are tagged rows of one DataFrame (``_side`` = 'ref' or 'cur'), so
a split of one table into months is read once. Numeric drift is one grouped
aggregate over all features; categorical drift counts (feature, side,
category) with map-side combining and then compares shares over the small
count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import clean_double
from tarmac.operators.quantiles import exact_quantiles

SIDE = "_side"
REF, CUR = "ref", "cur"
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

DRIFT_NUMERIC = ("ArrDelay", "Distance", "TaxiOut", "TaxiIn", "NASDelay", "WeatherDelay")
DRIFT_CATEGORICAL = ("Origin", "Dest", "Org_Airport", "Dest_Airport", "UniqueCarrier", "Airline")

NUMERIC_DRIFT_COLUMNS = ("feature", "mean_ref", "mean_cur", "delta_mean", "std_ref", "std_cur", "quant_diff")


def sided(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """Stack a baseline and a current batch with a side tag, keeping their common columns."""
    common = [c for c in ref.columns if c in set(cur.columns)]
    return ref.select(*common, F.lit(REF).alias(SIDE)).unionByName(cur.select(*common, F.lit(CUR).alias(SIDE)))


def month_split(flights: DataFrame, baseline_month: int = 1, keep_others: bool = False) -> DataFrame:
    """Tag flights of the baseline month 'ref' and of later months 'cur'.

    Other rows, such as those without a valid date, are dropped. With ``keep_others``
    they stay without a tag: they count for neither side, but their groups are reported.
    """
    m = F.col("Month")
    side = F.when(m == baseline_month, F.lit(REF)).when((m > baseline_month) & (m <= 12), F.lit(CUR))
    tagged = flights.withColumn(SIDE, side)
    return tagged if keep_others else tagged.where(F.col(SIDE).isNotNull())


def _quantiles(x: Column, approximate: bool, accuracy: int) -> Column:
    qs = F.array(*[F.lit(q) for q in DECILES])
    return F.percentile_approx(x, qs, accuracy) if approximate else F.percentile(x, qs)


def numeric_drift_sided(rows: DataFrame, features: Sequence[str] = DRIFT_NUMERIC, by: Sequence[str] = (),
                        approximate: bool = False, accuracy: int = 10000, stored: bool = False) -> DataFrame:
    """Means, sample deviations and mean absolute decile gap of each feature, current minus baseline.

    All statistics of a feature are null when either side has no value. For a
    ``stored`` table, cheap to read again, exact deciles are found in bounded
    memory, however many distinct values a feature has.
    """
    features = [f for f in features if f in rows.columns]
    keys = [*by, SIDE]
    aggs = []
    for i, f in enumerate(features):
        x = clean_double(f)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            (F.lit(None) if stored else _quantiles(x, approximate, accuracy)).alias(f"q{i}"),
        ]
    per_side = rows.groupBy(*keys).agg(*aggs)
    long = per_side.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"m{i}").alias("m"),
                        F.col(f"s{i}").alias("s"),
                        F.col(f"q{i}").cast("array<double>").alias("q"),
                    )
                    for i, f in enumerate(features)
                ]
            )
        ),
    )

    if stored:
        values = F.array(*[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("x")) for f in features])
        deciles = exact_quantiles(rows.select(*keys, F.inline(values)), [*keys, "feature"], "x", DECILES)
        long = long.drop("q").join(deciles.drop("n"), [*keys, "feature"], "left")

    def side(name: str, c: str) -> Column:
        return F.max(F.when(F.col(SIDE) == name, F.col(c)))

    wide = long.groupBy(*by, "feature").agg(
        side(REF, "n").alias("n_ref"),
        side(CUR, "n").alias("n_cur"),
        side(REF, "m").alias("mean_ref"),
        side(CUR, "m").alias("mean_cur"),
        side(REF, "s").alias("std_ref"),
        side(CUR, "s").alias("std_cur"),
        F.first(F.when(F.col(SIDE) == REF, F.col("q")), ignorenulls=True).alias("q_ref"),
        F.first(F.when(F.col(SIDE) == CUR, F.col("q")), ignorenulls=True).alias("q_cur"),
    )
    gaps = F.zip_with("q_cur", "q_ref", lambda c, r: F.abs(c - r))
    total = F.aggregate(gaps, F.lit(0.0), lambda acc, g: acc + g)
    ok = (F.coalesce(F.col("n_ref"), F.lit(0)) > 0) & (F.coalesce(F.col("n_cur"), F.lit(0)) > 0)

    def guarded(c: Column) -> Column:
        return F.when(ok, c)

    # Features with no row on one side still get a row of nulls.
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    if by:
        groups = per_side.select(*by).where(_not_null(by)).distinct()
        frame = _all_features(groups, features)
    else:
        frame = names
    wide = frame.join(wide, [*by, "feature"], "left")
    return wide.select(
        *by,
        "feature",
        guarded(F.col("mean_ref")).alias("mean_ref"),
        guarded(F.col("mean_cur")).alias("mean_cur"),
        guarded(F.col("mean_cur") - F.col("mean_ref")).alias("delta_mean"),
        guarded(F.col("std_ref")).alias("std_ref"),
        guarded(F.col("std_cur")).alias("std_cur"),
        guarded(total / F.lit(float(len(DECILES)))).alias("quant_diff"),
    )


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _all_features(groups: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every group with every feature name, by exploding the fixed name list on each group row."""
    return groups.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))


def numeric_drift(ref: DataFrame, cur: DataFrame, features: Sequence[str] = DRIFT_NUMERIC,
                  approximate: bool = False) -> DataFrame:
    return numeric_drift_sided(sided(ref, cur), features, approximate=approximate)


def categorical_drift_sided(rows: DataFrame, features: Sequence[str] = DRIFT_CATEGORICAL) -> DataFrame:
    """Total absolute share difference over the union of categories, and the size of that union."""
    features = [f for f in features if f in rows.columns]
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features])
    counts = (
        rows.select(SIDE, F.inline(entries))
        .where(F.col("category").isNotNull())
        .groupBy("feature", SIDE, "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature", SIDE)))
    per_category = shares.groupBy("feature", "category").agg(
        F.sum(F.when(F.col(SIDE) == REF, F.col("share"))).alias("s_ref"),
        F.sum(F.when(F.col(SIDE) == CUR, F.col("share"))).alias("s_cur"),
    )
    per_feature = per_category.groupBy("feature").agg(
        F.sum(F.abs(F.coalesce("s_cur", F.lit(0.0)) - F.coalesce("s_ref", F.lit(0.0)))).alias("_l1"),
        F.count(F.lit(1)).alias("n_categories"),
        F.count("s_ref").alias("_n_ref"),
        F.count("s_cur").alias("_n_cur"),
    )
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(per_feature, "feature", "left")
    ok = (F.coalesce(F.col("_n_ref"), F.lit(0)) > 0) & (F.coalesce(F.col("_n_cur"), F.lit(0)) > 0)
    return out.select(
        "feature",
        F.when(ok, F.col("_l1")).alias("l1_dist"),
        F.coalesce(F.col("n_categories"), F.lit(0)).cast("long").alias("n_categories"),
    )


def categorical_drift(ref: DataFrame, cur: DataFrame, features: Sequence[str] = DRIFT_CATEGORICAL) -> DataFrame:
    return categorical_drift_sided(sided(ref, cur), features)


def category_shares(rows: DataFrame, features: Sequence[str] = DRIFT_CATEGORICAL) -> DataFrame:
    """The full distributions behind categorical drift: share of each category on each side."""
    features = [f for f in features if f in rows.columns]
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features])
    counts = (
        rows.select(SIDE, F.inline(entries))
        .where(F.col("category").isNotNull())
        .groupBy("feature", SIDE, "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select(
        "feature",
        F.col(SIDE).alias("side"),
        "category",
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("feature", SIDE))).alias("share"),
    )


def drift_report_sided(rows: DataFrame, numeric: Sequence[str] = DRIFT_NUMERIC,
                       categorical: Sequence[str] = DRIFT_CATEGORICAL, stored: bool = False) -> DataFrame:
    """Numeric and categorical drift in one table with a ``kind`` column."""
    num = numeric_drift_sided(rows, numeric, stored=stored).select(
        F.lit("numeric").alias("kind"), *NUMERIC_DRIFT_COLUMNS, F.lit(None).cast("double").alias("l1_dist")
    )
    cat = categorical_drift_sided(rows, categorical).select(
        F.lit("categorical").alias("kind"),
        "feature",
        *[F.lit(None).cast("double").alias(c) for c in NUMERIC_DRIFT_COLUMNS[1:]],
        "l1_dist",
    )
    return num.unionByName(cat)


def drift_report(ref: DataFrame, cur: DataFrame, numeric: Sequence[str] = DRIFT_NUMERIC,
                 categorical: Sequence[str] = DRIFT_CATEGORICAL) -> DataFrame:
    """Drift of the monitored columns present in both tables."""
    return drift_report_sided(sided(ref, cur), numeric, categorical)
