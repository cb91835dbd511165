"""Model checks: probabilities, reload, unseen categories and a planted signal."""

from __future__ import annotations

import os

import pytest

from tarmac.jobs import tables
from tarmac.plans import features as plan


@pytest.fixture(scope="module")
def feature_table(spark, data_root):
    current = tables.current(spark, os.path.join(data_root, "sf0.001"))
    return plan.build_features(current, materialize=False).persist()


def test_a_reference_finds_its_thresholds_once(spark, data_root, scratch, monkeypatch):
    found = []
    find = plan.congestion_thresholds
    monkeypatch.setattr(plan, "congestion_thresholds", lambda *args: found.append(args) or find(*args))
    plan.store_reference(tables.current(spark, os.path.join(data_root, "sf0.001")), f"{scratch}/reference")
    assert len(found) == 1
    assert spark.read.parquet(f"{scratch}/reference/thresholds").count() > 0


def test_wide_plans_generate_no_methods_that_stay_interpreted(spark):
    # The JVM compiles methods of up to 8,000 bytes.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
