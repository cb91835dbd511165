"""Properties of the feature plan and the sampling, split and sketch operators, and plan shape checks."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import tables
from tarmac.operators import reports
from tarmac.plans import features as plan

SCORES = ("airport_congestion_score", "DelayRiskIndex", "wx_risk_score", "congestion_score", "wx_delay_share",
          "system_congestion_score", "wx_route_delay_rate", "wx_seasonality")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df, key="flight_id"):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=lambda r: r[0])


def test_feature_table_keeps_every_current_flight_and_bounds_scores(spark, small):
    current = tables.current(spark, small)
    feats = plan.build_features(current, materialize=False)
    assert feats.count() == current.count() == current.select("flight_id").distinct().count()
    assert feats.columns[1:] == list(plan.fx.FEATURE_TABLE_COLUMNS[1:])
    bounds = feats.agg(*[F.min(c).alias(f"lo_{c}") for c in SCORES], *[F.max(c).alias(f"hi_{c}") for c in SCORES]).collect()[0]
    for c in SCORES:
        assert 0.0 <= bounds[f"lo_{c}"] and bounds[f"hi_{c}"] <= 1.0, c
    assert feats.where(F.col("disruption_risk").isNull() | F.col("congestion_risk").isNull()).count() == 0


def test_partitioning_does_not_change_results(spark, small):
    current = tables.current(spark, small)
    a = plan.build_features(current.repartition(3), materialize=False)
    b = plan.build_features(current.repartition(11, "Origin"), materialize=False)
    assert _rows(a) == _rows(b)


def test_many_origins_equal_each_origin_alone(spark, small):
    current = tables.current(spark, small)
    origins = [r[0] for r in current.groupBy("Origin").count().orderBy(F.desc("count")).limit(2).collect()]
    together = plan.build_features(current.where(F.col("Origin").isin(origins)), materialize=False)
    for o in origins:
        alone = plan.build_features(current.where(F.col("Origin") == o), materialize=False)
        assert _rows(alone) == _rows(together.where(F.col("Origin") == o))


def test_plan_has_no_python_and_no_window_over_whole_airports(spark, small):
    feats = plan.build_features(tables.current(spark, small), materialize=False)
    text = feats._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows
    for keys in windows:
        names = [k.split("#")[0].strip() for k in keys.split(",") if k.strip()]
        assert names and names != ["Origin"], keys


def test_weather_sample_is_exact_and_repeatable(spark, small):
    f = plan.enriched_flights(tables.current(spark, small), materialize=False)
    s1 = reports.weather_delay_sample(f, seed=7)
    s2 = reports.weather_delay_sample(f.repartition(4), seed=7)
    ids = [r[0] for r in s1.collect()]
    assert len(ids) == len(set(ids)) == min(500, f.count())
    assert sorted(ids) == sorted(r[0] for r in s2.collect())
    assert sorted(ids) != sorted(r[0] for r in reports.weather_delay_sample(f, seed=8).collect())


def test_approximate_quartiles_stay_within_rank_tolerance(spark, small):
    f = plan.enriched_flights(tables.current(spark, small), materialize=False)
    approx = {r["feature"]: r for r in reports.describe_numeric(f, approximate=True).collect()}
    for col in reports.CONGESTION_COLUMNS:
        values = sorted(r[0] for r in f.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = approx[col][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (col, name)


def test_join_statistics_are_broadcast_after_a_size_check(spark, small):
    from tarmac.operators.joins import bounded_all

    f = tables.prepared(spark, small)
    stats = bounded_all({"routes": plan.fx.route_statistics(f)}, max_rows=10**6)
    joined = f.join(stats["routes"], ["Origin", "Dest"], "left")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    big = bounded_all({"routes": plan.fx.route_statistics(f)}, max_rows=1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = f.join(big["routes"], ["Origin", "Dest"], "left")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_rotation_is_the_same_with_and_without_the_split_by_month(spark, small):
    f = tables.prepared(spark, small)
    columns = ("flight_id", "turnaround_prev", "short_turnaround_flag", "late_inbound_flag")
    whole, split = (plan.fx.with_rotation(f, max_group=n).select(*columns) for n in (10**6, 0))
    assert sorted(whole.collect(), key=str) == sorted(split.collect(), key=str)
    assert "Join" not in whole._jdf.queryExecution().optimizedPlan().toString()


def test_only_the_columns_that_are_read_are_built(spark, small):
    current = tables.current(spark, small)
    wanted = ("flight_id", "congestion_score", "disruption_risk")
    narrow = plan.enriched_flights(current, materialize=False, columns=wanted)
    assert not {"Date", "Airline", "turnaround_prev"} & set(narrow.columns)
    assert "Window [lag" not in narrow._jdf.queryExecution().optimizedPlan().toString()
    rows = lambda df: {r.flight_id: (round(r.congestion_score or 0, 9), r.disruption_risk) for r in df.select(*wanted).collect()}
    assert rows(narrow) == rows(plan.enriched_flights(current, materialize=False))
