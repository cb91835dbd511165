"""Exact quantiles with linear interpolation, in bounded memory per task.

Spark's ``percentile`` merges every distinct value of a group in one task,
which is fine for whole minutes but not for a continuous score over a busy
airport. Here the exact answer is found in two passes:

1. a histogram of each group's values over equal-width buckets between its
   minimum and maximum (map-side combined, at most ``buckets`` rows per
   group), whose running counts tell which bucket holds each needed rank;
2. the values of only those buckets, counted per distinct value and ranked
   inside their bucket.

The result equals interpolating between the ranks floor(q(n-1)) and
ceil(q(n-1)) of the sorted values, bit for bit as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import bounded, cached, max_broadcast_rows

DEFAULT_BUCKETS = 1 << 14
# Largest number of distinct values one group may hold for the single-pass ``percentile``.
DEFAULT_MAX_DISTINCT = 200_000


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str | Column, quantiles: Sequence[float],
                    buckets: int = DEFAULT_BUCKETS, max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    """Per group of ``keys``: n (non-null count) and ``q`` (array of the interpolated quantiles, in order).

    A first aggregate sizes every group (count, extremes, sketched number of
    distinct values). When no group has more than ``max_distinct`` distinct
    values, Spark's single-pass ``percentile`` is used; otherwise the
    two-pass bucket method, whose memory per task does not grow with a group.
    """
    keys = list(keys)
    whole = not keys
    if whole:
        rows, keys = rows.withColumn("_all", F.lit(0)), ["_all"]
    v = F.col(value) if isinstance(value, str) else value
    vals = rows.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sizes = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        F.approx_count_distinct("_v", 0.05).alias("_d"),
    )
    # One job sizes the groups: how many there are and the most distinct values any of them holds.
    sizes = cached(sizes)
    info = sizes.agg(F.count(F.lit(1)).alias("groups"), F.max("_d").alias("widest")).collect()[0]
    ranges = F.broadcast(sizes) if info["groups"] <= max_broadcast_rows(sizes) else sizes
    if (info["widest"] or 0) <= max_distinct:
        qs = F.array(*[F.lit(float(q)) for q in quantiles])
        out = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", qs).alias("q"))
        return out.drop("_all") if whole else out
    ranges = ranges.drop("_d")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    raw = F.floor(F.try_divide(F.col("_v") - F.col("_lo"), width)).cast("int")
    bucketed = vals.join(ranges, keys, "inner").withColumn(
        "_b", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(raw, F.lit(buckets - 1)))
    )
    hist = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # Running counts over one group's buckets: at most `buckets` rows per group.
    upto = Window.partitionBy(*keys).orderBy("_b")
    cum = hist.withColumn("_end", F.sum("_c").over(upto)).withColumn("_start", F.col("_end") - F.col("_c"))

    # The 0-based ranks each quantile needs, per group.
    needs = ranges.select(
        *keys,
        "_n",
        F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("_qi", "_q"),
    ).withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
    needs = needs.withColumn("_r_lo", F.floor("_pos").cast("long")).withColumn("_r_hi", F.ceil("_pos").cast("long"))
    ranks = needs.select(*keys, F.explode(F.array_distinct(F.array("_r_lo", "_r_hi"))).alias("_r")).distinct()
    located = ranks.join(cum, keys, "inner").where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
    targets = bounded(located.select(*keys, "_b", "_start").distinct())

    # Distinct values of the target buckets only, ranked within their bucket.
    counted = bucketed.join(targets, [*keys, "_b"], "inner").groupBy(*keys, "_b", "_start", "_v").agg(
        F.count(F.lit(1)).alias("_k")
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_v")
    counted = counted.withColumn("_vend", F.col("_start") + F.sum("_k").over(within)).withColumn(
        "_vstart", F.col("_vend") - F.col("_k")
    )
    picked = ranks.join(counted, keys, "inner").where(
        (F.col("_r") >= F.col("_vstart")) & (F.col("_r") < F.col("_vend"))
    ).select(*keys, "_r", F.col("_v").alias("_rv"))

    lo = picked.select(*keys, F.col("_r").alias("_r_lo"), F.col("_rv").alias("_v_lo"))
    hi = picked.select(*keys, F.col("_r").alias("_r_hi"), F.col("_rv").alias("_v_hi"))
    solved = needs.join(lo, [*keys, "_r_lo"], "left").join(hi, [*keys, "_r_hi"], "left")
    frac = F.col("_pos") - F.col("_r_lo")
    # The formula of ``percentile``, operation by operation: values tied with a threshold must not pass it.
    interpolated = F.when(F.col("_v_lo") == F.col("_v_hi"), F.col("_v_lo")).otherwise(
        (F.col("_r_hi") - F.col("_pos")) * F.col("_v_lo") + frac * F.col("_v_hi")
    )
    solved = solved.withColumn("_x", interpolated)
    out = solved.groupBy(*keys, "_n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_qi", "_x"))), lambda s: s["_x"]).alias("q")
    ).withColumnRenamed("_n", "n")
    return out.drop("_all") if whole else out
