"""Drift of the model's inputs, readable advice, and the caching of statistics, against plain versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tarmac.jobs import actions, features, monitoring, reports, tables
from tarmac.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def test_drift_of_model_inputs_equals_that_of_two_feature_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    months = tables.prepared(spark, folder).where("Origin is not null").select("flight_id", "Month")
    sides = []
    for name, condition in (("ref", "Month = 1"), ("cur", "Month > 1")):
        current = tables.current(spark, folder).join(months.where(condition), "flight_id", "left_semi")
        current.write.parquet(f"{scratch}/{name}/flight_records.parquet")
        sides.append(features.build_features(spark, f"{scratch}/{name}").toPandas())
    rows = {r["feature"]: r for r in monitoring.feature_table_drift(spark, folder).collect()}
    assert set(rows) == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    for name in NUMERIC_FEATURES:
        ref, cur = (side[name].dropna().astype(float) for side in sides)
        gaps = [abs(np.quantile(cur, q / 10) - np.quantile(ref, q / 10)) for q in range(1, 10)]
        want = (ref.mean(), cur.mean(), cur.mean() - ref.mean(), ref.std(), cur.std(), np.mean(gaps))
        assert tuple(rows[name])[2:8] == pytest.approx(want, rel=1e-7, abs=1e-9), name
    for name in CATEGORICAL_FEATURES:
        ref, cur = (side[name].value_counts(normalize=True) for side in sides)
        assert rows[name]["l1_dist"] == pytest.approx(cur.sub(ref, fill_value=0).abs().sum()), name


def test_advice_has_a_text_for_every_recommended_action(spark, data_root):
    folder = os.path.join(data_root, "odd")
    codes = {}
    for r in actions.recommend_actions(spark, folder).orderBy("log_id", "position").collect():
        codes.setdefault(r["log_id"], []).append(r["action"])
    log = {r["log_id"]: r for r in actions.predictions(spark, folder).collect()}
    texts = {}
    rows = actions.action_advice(spark, folder).collect()
    assert {r["log_id"]: r["actions"] for r in rows} == codes and len(rows) == len(codes)
    for r in rows:
        assert len(r["actions"]) == len(r["advice"]) >= 2 and all(t.strip() for t in r["advice"])
        for code, text in zip(r["actions"][1:], r["advice"][1:]):
            assert texts.setdefault(code, text) == text
        entry = log[r["log_id"]]
        for name in ("no", "risk", "high"):
            value = entry[f"proba_{name}"]
            shown = float(r["advice"][0].split(f"{name.upper()}=")[1][:4])
            assert abs(shown - (0 if value is None or math.isnan(value) else value)) < 0.00501
        assert (entry["y_pred"] or "unknown").replace("_", " ").lower() in r["advice"][0]
    assert len(set(texts.values())) == len(texts)


def test_building_features_leaves_nothing_cached(spark, data_root):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    features.build_features(spark, os.path.join(data_root, "sf0.001"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_weather_outcomes_neither_join_flights_again_nor_parse_observations_twice(spark, data_root):
    outcomes = reports.weather_at_departure_outcomes(spark, os.path.join(data_root, "sf0.001"))
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert "payload" not in plan
    assert not [line for line in plan.splitlines() if "Join" in line and "flight_id" in line]
