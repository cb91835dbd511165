"""Boosted trees, feature influence, monthly forecasts, delay chains and settled predictions, against plain versions."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.config import DISRUPTION_CLASSES
from tarmac.operators.chains import delay_chains
from tarmac.sources.predictions import PREDICTION_SCHEMA, settle


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up flights whose class follows hour and airport; a missing hour means HIGH."""
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        hour, dest = rng.choice([None, *range(24)]), rng.choice(["AAA", "BBB", "CCC", None])
        label = 0 if hour is None else 2 if dest == "BBB" else 1 if hour < 9 else 2 if hour < 16 else 0
        rows.append((i, None if hour is None else float(hour), dest, 1.0, DISRUPTION_CLASSES[label], i % 12 + 1))
    return spark.createDataFrame(rows, "flight_id long, DepHour double, Dest string, Constant double, disruption_risk string, Month int").persist()


def made_up_months(spark, changed_from: int | None = None):
    rng = random.Random(3)
    rows = []
    for i in range(2400):
        month, carrier = i % 6 + 1, rng.choice("ABCD")
        label = DISRUPTION_CLASSES[(0 if rng.random() < 0.8 else 2) if carrier == "A" else 1]
        if changed_from is not None and month >= changed_from:
            label = DISRUPTION_CLASSES[0]
        rows.append((i, month, carrier, i % 50, f"T{i % 40}", rng.choice(["X", "Y", None]), "Z", i % 7 + 1, 100.0 * (i % 9), label))
    rows.append((9999, None, "A", 1, "T", "X", "Z", 1, 1.0, DISRUPTION_CLASSES[0]))
    schema = "flight_id long, Month int, UniqueCarrier string, FlightNum int, TailNum string, Origin string, Dest string, DayOfWeek int, Distance double, disruption_risk string"
    return spark.createDataFrame(rows, schema).repartition(3 if changed_from is None else 5)


def test_chains_of_a_busy_aircraft_equal_a_plain_loop(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["busy", "busy", "busy", "T1", "T2", None]), rng.randint(1, 9), rng.choice([600, 900, 1200, None]),
             rng.choice("AB"), rng.choice(["A", "A", "B", "B", None]), rng.choice([None, float("nan"), 5.0, 31.0, 40.0, 50.0, 60.0, 90.0])) for i in range(1500)]
    table = spark.createDataFrame(rows, "flight_id long, TailNum string, day int, DepTime int, Origin string, Dest string, ArrDelay double")
    table = table.withColumn("flight_date", F.when(F.col("day") < 9, F.make_date(F.lit(2024), F.lit(2), F.col("day")))).repartition(4)
    expected, tails = [], {r[1] for r in rows if r[1]}
    for tail in tails:
        chain, before = [], None
        for r in [*sorted((r for r in rows if r[1] == tail and r[2] < 9 and r[3]), key=lambda r: (r[2], r[3], r[0])), None]:
            late = r is not None and r[6] is not None and r[6] > 30
            if not (late and chain and before is chain[-1] and before[5] == r[4]):
                if len(chain) > 1:
                    expected.append((chain[0][0], tail, chain[0][4], chain[-1][5], len(chain), sum(x[6] for x in chain)))
                chain = []
            chain, before = chain + [r] * late, r
    assert sorted(map(tuple, delay_chains(table).collect())) == sorted(expected) and len(expected) > 50
    assert max(x[4] for x in expected) > 4


def test_settling_again_changes_nothing(spark):
    at = datetime(2024, 5, 1)
    log = [(i, i, at, "v", true, "NO_DISRUPTION", None, 0.5, 0.5) for i, true in enumerate([None, "NO_DISRUPTION", None, None, None, None, None])]
    flights = [(0, 16.0, 0, 0), (1, 90.0, 0, 0), (2, float("nan"), 0, 0), (3, None, 1, 0), (4, None, None, None), (5, 46.0, 0, None)]
    current = spark.createDataFrame(flights, "flight_id long, ArrDelay double, Cancelled int, Diverted int")
    once = settle(spark.createDataFrame(log + log[:2], PREDICTION_SCHEMA), current)
    found = {r["log_id"]: (r["y_true"], r["newly_settled"]) for r in once.collect()}
    high, no, risk = DISRUPTION_CLASSES
    assert found == {0: (risk, True), 1: (no, False), 2: (None, False), 3: (high, True), 4: (None, False), 5: (high, True), 6: (None, False)}
    again = settle(once, current)
    assert again.columns == once.columns
    assert {r["log_id"]: (r["y_true"], r["newly_settled"]) for r in again.collect()} == {i: (true, False) for i, (true, _) in found.items()}
