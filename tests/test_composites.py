"""Jobs without reference SQL, checked against the simpler jobs they bundle or against brute force."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tarmac.jobs import actions, features, monitoring, reports, weather
from tarmac.operators.labels import congestion_thresholds


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


def test_operational_insights_bundle_the_rankings(spark, folder):
    long = reports.operational_insights(spark, folder)
    airlines = {(r["item"], r["metric"]): r["value"] for r in long.where("section = 'airlines'").collect()}
    for r in reports.delays_by_airline(spark, folder).collect():
        assert _close(airlines[(r["Airline"], "pct_delayed_15")], r["pct_delayed_15"])
        assert airlines[(r["Airline"], "n_flights")] == r["n_flights"]
    hours = long.where("section = 'hours' AND metric = 'n'").orderBy("position").collect()
    want = reports.hour_high_risk(spark, folder).collect()
    assert [int(h["item"]) for h in hours] == [w["DepHour"] for w in want]
    share = long.where("section = 'weather'").collect()[0]["value"]
    assert _close(share, reports.weather_high_share(spark, folder).collect()[0][0])


def test_monitoring_report_matches_its_parts(spark, folder):
    long = reports.monitoring_report(spark, folder)
    drift = {(r["item"], r["metric"]): r["value"] for r in long.where("section = 'drift'").collect()}
    for r in monitoring.drift_report(spark, folder).collect():
        for m in ("delta_mean", "quant_diff", "l1_dist"):
            if r[m] is not None:
                assert _close(drift[(r["feature"], m)], r[m])
    perf = {r["metric"]: r["value"] for r in long.where("section = 'performance'").collect()}
    want = monitoring.recent_performance(spark, folder).collect()[0]
    assert _close(perf["accuracy"], want["accuracy"]) and perf["n_samples"] == want["n_samples"]
    assert long.where("section LIKE 'insight:%'").count() > 0


def test_dashboard_refresh_recomputes_the_slice(spark, folder):
    rows = reports.dashboard_refresh(spark, folder, airline="Aurora Skyways", month=None)
    names = {r["report"] for r in rows.select("report").distinct().collect()}
    assert {"kpis", "label_distribution", "histograms", "preview", "airport_weather"} <= names
    kpis = json.loads(rows.where("report = 'kpis'").collect()[0]["row"])
    sliced = features.build_features(spark, folder).where(F.col("Airline") == "Aurora Skyways")
    assert kpis["n_flights"] == sliced.count()
    high = sliced.where(F.col("disruption_risk") == "HIGH_DISRUPTION").count()
    assert _close(kpis["pct_high"], 100.0 * high / sliced.count())


def test_prediction_context_records(spark, folder):
    ctx = actions.prediction_context(spark, folder)
    logged = actions.predictions(spark, folder)
    current_ids = features.current_flights(spark, folder).select("flight_id")
    assert ctx.count() == logged.join(current_ids, "flight_id", "left_semi").count()
    record = json.loads(ctx.where(F.col("context.current_weather.obs_id").isNotNull()).first()["context_json"])
    assert set(record) == {"flight", "prediction", "risk_factors", "operational_context", "current_weather"}
    assert set(record["prediction"]["probabilities"]) == {"HIGH_DISRUPTION", "NO_DISRUPTION", "RISK_DISRUPTION"}
    latest = {r["airport"]: r["obs_id"] for r in weather.latest_weather_by_airport(spark, folder).collect()}
    sample = ctx.select("flight_id", F.col("context.current_weather.obs_id").alias("obs_id")).limit(50).collect()
    origins = {r["flight_id"]: r["Origin"] for r in features.current_flights(spark, folder).collect()}
    for r in sample:
        assert r["obs_id"] == latest.get(origins[r["flight_id"]])


def test_captions_are_distinct(spark, folder):
    lookup = reports.flight_lookup(spark, folder)
    assert lookup.select("caption").distinct().count() == lookup.count()


def test_approximate_thresholds_and_drift_stay_close(spark, folder):
    exact = {r["Origin"]: r for r in congestion_thresholds(features.congestion_inputs(spark, folder)).collect()}
    approx = {r["Origin"]: r for r in features.approx_congestion_thresholds(spark, folder).collect()}
    assert set(exact) == set(approx)
    for o, r in approx.items():
        assert r["n_scores"] == exact[o]["n_scores"]
    d_exact = {r["feature"]: r for r in monitoring.numeric_drift(spark, folder).collect()}
    d_approx = {r["feature"]: r for r in monitoring.approx_numeric_drift(spark, folder).collect()}
    for f, r in d_approx.items():
        assert _close(r["delta_mean"], d_exact[f]["delta_mean"]) and _close(r["std_ref"], d_exact[f]["std_ref"])
