"""Features of feeds that lack optional columns."""

from __future__ import annotations

import os

import pytest

from tarmac.jobs import tables
from tarmac.operators.features import FEATURES_WITHOUT_COLUMN, NUMERIC_FEATURES
from tarmac.plans import features as plan


@pytest.mark.parametrize("absent", [["TaxiIn"], ["TaxiOut", "TaxiIn", "NASDelay", "WeatherDelay"]])
def test_only_features_of_absent_columns_change(spark, data_root, scratch, absent):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_records.parquet")).where("Origin is not null")
    records.write.parquet(f"{scratch}/whole/flight_records.parquet")
    records.drop(*absent).write.parquet(f"{scratch}/partial/flight_records.parquet")
    whole, partial = (
        plan.build_features(tables.delivered(spark, f"{scratch}/{name}")).toPandas().set_index("flight_id").sort_index() for name in ("whole", "partial")
    )
    fixed = {name: value for c in absent for name, value in FEATURES_WITHOUT_COLUMN[c].items()}
    for name in NUMERIC_FEATURES:
        if name in fixed:
            assert (partial[name] == fixed[name]).all(), name
        elif name != "congestion_score":
            assert partial[name].fillna(-1).tolist() == pytest.approx(whole[name].fillna(-1).tolist()), name
    if "TaxiOut" in absent:
        terms = {"taxiout_excess": 0.25, "taxiin_excess": 0.2, "origin_hourly_density": 0.2, "dest_hourly_density": 0.15}
        score = 0.0
        for name, weight in terms.items():
            least, most = (partial.groupby("Origin")[name].transform(f) for f in ("min", "max"))
            score += weight * ((partial[name] - least) / (most - least)).where(least != most, 0.5)
        assert partial["congestion_score"].fillna(-1).tolist() == pytest.approx(score.fillna(-1).tolist())
