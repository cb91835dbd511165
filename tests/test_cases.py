"""Hand-worked cases for each threshold, null rule and edge of the operators."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import actions, drift, features as fx, labels, reports
from tarmac.plans.features import prepared_flights
from tarmac.sources import weather as wsrc
from tarmac.sources.flights import FLIGHT_COLUMNS, FLIGHT_SCHEMA, current_flights, validate_flights

BASE = datetime.datetime(2024, 3, 1, 12, 0)


def flights(spark, rows):
    """Flight records from partial dicts; unspecified columns are null, ids and ingest times are filled in."""
    full = []
    for i, r in enumerate(rows):
        rec = {c: None for c in FLIGHT_COLUMNS}
        rec.update({"flight_id": i + 1, "ingested_at": BASE, "Origin": "AAA", "Dest": "BBB"})
        rec.update(r)
        full.append(tuple(rec[c] for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def by_id(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("flight_id").collect()]


def test_clock_fields(spark):
    times = [5, 600, 1059, 1200, 1800, 2100, 2400, None]
    df = prepared_flights(flights(spark, [{"DepTime": t} for t in times]))
    got = by_id(df, "DepHour", "DepSlot", "IsPeakHour")
    assert [g[0] for g in got] == [0, 6, 10, 12, 18, 21, 24, None]
    assert [g[1] for g in got] == ["NIGHT", "MORNING", "MORNING", "AFTERNOON", "EVENING", "EVENING", "NIGHT", "NIGHT"]
    assert [g[2] for g in got] == [0, 0, 1, 0, 1, 0, 0, 0]


def test_date_parsing_and_weekend(spark):
    dates = ["03-01-2019", "31-02-2019", "junk", "9/4/2024", "2024-06-10", " 30-03-2024 ", None, ""]
    df = prepared_flights(flights(spark, [{"Date": d, "DayOfWeek": w} for d, w in zip(dates, [6, 7, 1, None, 5, 6, 7, 2])]))
    got = by_id(df, "flight_date", "Month", "IsWeekend")
    assert [g[0] for g in got] == [
        datetime.date(2019, 1, 3), None, None, datetime.date(2024, 4, 9), datetime.date(2024, 6, 10),
        datetime.date(2024, 3, 30), None, None,
    ]
    assert [g[1] for g in got] == [1, None, None, 4, 6, 3, None, None]
    assert [g[2] for g in got] == [1, 1, 0, 0, 0, 1, 1, 0]


def test_current_version_wins_and_repeats_count_once(spark):
    t0, t1 = BASE, BASE + datetime.timedelta(hours=5)
    rows = [
        {"flight_id": 7, "ingested_at": t0, "ArrDelay": None},
        {"flight_id": 7, "ingested_at": t1, "ArrDelay": 12.0},
        {"flight_id": 7, "ingested_at": t1, "ArrDelay": 12.0},
        {"flight_id": 8, "ingested_at": t0, "ArrDelay": float("nan")},
    ]
    cur = current_flights(flights(spark, rows))
    got = {r["flight_id"]: r["ArrDelay"] for r in cur.collect()}
    assert got[7] == 12.0 and math.isnan(got[8]) and len(got) == 2
    again = current_flights(cur)
    assert sorted(map(str, again.collect())) == sorted(map(str, cur.collect()))


def test_minmax_scaling_and_constant_groups(spark):
    rows = [{"Origin": "AAA", "TaxiOut": v} for v in (2.0, 4.0, 6.0, None)]
    rows += [{"Origin": "CCC", "TaxiOut": v} for v in (7.0, 7.0, None)]
    f = fx.with_taxi_features(prepared_flights(flights(spark, rows)))
    f = f.withColumn("taxiin_excess", F.lit(1.0)).withColumn("origin_hourly_density", F.lit(1.0))
    f = f.withColumn("dest_hourly_density", F.lit(1.0)).withColumn("system_congestion_score", F.lit(0.0))
    stats = fx.origin_medians_and_ranges(f, (), fx.CONGESTION_SCALED)
    f = f.join(stats, "Origin", "left")
    scaled = f.select("flight_id", fx.minmax_scale("taxiout_excess", "_min_taxiout_excess", "_max_taxiout_excess").alias("s"))
    got = [r["s"] for r in scaled.orderBy("flight_id").collect()]
    # taxiout_excess of AAA is TaxiOut - p25 (3.0) floored at 0: 0, 1, 3, null.
    assert got[:3] == pytest.approx([0.0, 1 / 3, 1.0]) and got[3] is None
    assert got[4:] == [0.5, 0.5, 0.5]


def test_taxi_features_example(spark):
    rows = [{"TaxiOut": v} for v in (1.0, 2.0, 4.0, 10.0, None)] + [{"Origin": None, "TaxiOut": 3.0}]
    got = by_id(fx.with_taxi_features(prepared_flights(flights(spark, rows))), "additional_taxiout", "taxiout_excess")
    assert [g[0] for g in got] == pytest.approx([-0.3, 0.7, 2.7, 8.7, 0.0, 0.0])
    assert [g[1] for g in got[:4]] == pytest.approx([0.0, 0.25, 2.25, 8.25])
    assert got[4][1] is None and got[5][1] is None


def test_median_imputation_is_flight_weighted(spark):
    rows = [{"Dest": d, "ArrDelay": v, "UniqueCarrier": "QA", "Cancelled": 0} for d, v in [("B1", 10.0), ("B1", 10.0), ("B1", 10.0), ("B2", 40.0)]]
    rows.append({"Dest": None, "ArrDelay": 5.0, "UniqueCarrier": "QA", "Cancelled": 0})
    f = prepared_flights(flights(spark, rows))
    f = fx.with_carrier_rate(fx.with_route_statistics(f, fx.route_statistics(f)))
    got = by_id(fx.with_delay_risk_index(f), "route_mean_delay", "DelayRiskIndex")
    assert [g[0] for g in got] == [10.0, 10.0, 10.0, 40.0, 10.0]
    assert all(0.0 <= g[1] <= 1.0 for g in got)


def test_weather_delay_share(spark):
    rows = [{"ArrDelay": a, "WeatherDelay": w} for a, w in [(60.0, 30.0), (10.0, 30.0), (0.0, 5.0), (None, 5.0)]]
    f = prepared_flights(flights(spark, rows))
    f = fx.with_seasonality(fx.with_route_statistics(f, fx.route_statistics(f)))
    got = [g[0] for g in by_id(fx.with_weather_history(f), "wx_delay_share")]
    assert 0.4999 < got[0] < 0.5 and got[1:] == [1.0, 0.0, 0.0]


def test_disruption_label(spark):
    rows = [{"ArrDelay": d} for d in (15.0, 16.0, 45.0, 46.0, None, float("nan"))] + [{"ArrDelay": None, "Cancelled": 1}]
    got = [g[0] for g in by_id(labels.with_disruption_label(flights(spark, rows)), "disruption_risk")]
    assert got == ["NO_DISRUPTION", "RISK_DISRUPTION", "RISK_DISRUPTION", "HIGH_DISRUPTION", "NO_DISRUPTION",
                   "NO_DISRUPTION", "HIGH_DISRUPTION"]


def test_congestion_label_thresholds(spark):
    rows = [(i + 1, "AAA", s, 0, 0, 0.0) for i, s in enumerate([0.0, 0.25, 0.5, 0.75, 1.0, None])]
    rows.append((7, "AAA", None, 1, 0, 0.0))
    df = spark.createDataFrame(rows, "flight_id long, Origin string, congestion_score double, Cancelled int, Diverted int, NASDelay double")
    th = labels.congestion_thresholds(df).collect()[0]
    assert th["p60"] == pytest.approx(0.6) and th["p85"] == pytest.approx(0.85) and th["n_scores"] == 5
    got = [g[0] for g in by_id(labels.with_congestion_label(df), "congestion_risk")]
    assert got == ["NO_CONGESTION", "NO_CONGESTION", "NO_CONGESTION", "RISK_CONGESTION", "CONGESTION_PROBABLE",
                   "NO_CONGESTION", "CONGESTION_PROBABLE"]


def test_congestion_proxy_label(spark):
    df = spark.createDataFrame([(0.4, 5.0), (0.7, 10.0), (0.0, 11.0), (None, None)], "airport_congestion_score double, additional_taxiout double")
    got = [r[0] for r in df.select(labels.congestion_proxy()).collect()]
    assert got == ["NO_CONGESTION", "RISK_CONGESTION", "CONGESTION_PROBABLE", "NO_CONGESTION"]


ROTATION = [
    # (date, dep, arr, delay) -> (turnaround, short, late inbound)
    ("01-03-2024", 800, 930, 31.0, None, 0, 0),
    ("01-03-2024", 1014, 1200, 30.0, 44.0, 1, 1),
    ("01-03-2024", 1245, 1400, None, 45.0, 0, 0),
    ("01-03-2024", 2300, 100, 50.0, 540.0, 0, 0),
    ("02-03-2024", 600, 730, 0.0, 1740.0, 0, 1),
]


def test_rotation_example(spark):
    rows = [{"TailNum": "N1", "Date": d, "DepTime": dep, "ArrTime": arr, "ArrDelay": delay} for d, dep, arr, delay, *_ in ROTATION]
    got = by_id(fx.with_rotation(prepared_flights(flights(spark, rows))), "turnaround_prev", "short_turnaround_flag", "late_inbound_flag")
    assert got == [tuple(r[4:]) for r in ROTATION]


def test_rotation_crosses_months_and_ignores_missing_tails(spark):
    rows = [
        {"TailNum": "N1", "Date": "31-01-2024", "DepTime": 2200, "ArrTime": 2330, "ArrDelay": 40.0},
        {"TailNum": "N1", "Date": "01-02-2024", "DepTime": 10, "ArrTime": 200, "ArrDelay": 0.0},
        {"TailNum": "N1", "Date": None, "DepTime": 900, "ArrTime": 1000, "ArrDelay": 0.0},
        {"TailNum": None, "Date": "01-02-2024", "DepTime": 100, "ArrTime": 200, "ArrDelay": 99.0},
        {"TailNum": "N2", "Origin": "ZZZ", "Date": "01-04-2024", "DepTime": 100, "ArrTime": 200, "ArrDelay": 99.0},
        {"TailNum": "N1", "Origin": "ZZZ", "Date": "01-04-2024", "DepTime": 100, "ArrTime": 200, "ArrDelay": 99.0},
    ]
    got = by_id(fx.with_rotation(prepared_flights(flights(spark, rows))), "turnaround_prev", "short_turnaround_flag", "late_inbound_flag")
    # 00:10 on 1 Feb minus 23:30 on 31 Jan is 40 minutes; the dateless flight has no turnaround but follows a punctual one.
    assert got == [(None, 0, 0), (40.0, 1, 1), (None, 0, 0), (None, 0, 0), (None, 0, 0), (None, 0, 0)]


def test_airline_ranking_example(spark):
    rows = [{"Airline": "A", "ArrDelay": d} for d in (10.0, 20.0, 60.0, None)] + [{"Airline": "a", "ArrDelay": 16.0}]
    got = [tuple(r) for r in reports.delays_by_airline(flights(spark, rows)).collect()]
    assert got == [("a", 16.0, 100.0, 1), ("A", 30.0, 50.0, 3)]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.5,), (-0.25,)], "x double")
    from tarmac.functions.columns import round_half_even

    assert [r[0] for r in df.select(round_half_even("x", 1)).collect()] == [0.2, 0.4, 2.5, -0.2]


def test_numeric_drift_example(spark):
    ref = spark.createDataFrame([(float(v),) for v in range(1, 6)], "ArrDelay double")
    cur = spark.createDataFrame([(float(v),) for v in range(3, 8)], "ArrDelay double")
    r = drift.numeric_drift(ref, cur, ["ArrDelay"]).collect()[0]
    assert r["delta_mean"] == pytest.approx(2.0) and r["quant_diff"] == pytest.approx(2.0)
    assert r["std_ref"] == pytest.approx(1.5811, abs=1e-4) and r["std_cur"] == pytest.approx(1.5811, abs=1e-4)
    same = drift.numeric_drift(ref, ref, ["ArrDelay"]).collect()[0]
    assert same["delta_mean"] == 0.0 and same["quant_diff"] == 0.0
    empty = drift.numeric_drift(ref, cur.where("false"), ["ArrDelay"]).collect()[0]
    assert empty["mean_ref"] is None and empty["quant_diff"] is None


def test_drift_reports_groups_without_valid_dates(spark):
    rows = [("AAA", 1, 2.0), ("AAA", 2, 5.0), ("BBB", None, 7.0), (None, 1, 1.0)]
    flights = drift.month_split(spark.createDataFrame(rows, "Origin string, Month int, ArrDelay double"), keep_others=True)
    found = {r["Origin"]: r["delta_mean"] for r in drift.numeric_drift_sided(flights, ["ArrDelay"], by=["Origin"]).collect()}
    assert found == {"AAA": 3.0, "BBB": None}


def test_categorical_drift_example(spark):
    ref = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "Origin string")
    cur = spark.createDataFrame([("a",), ("c",), ("c",), ("c",), (None,)], "Origin string")
    r = drift.categorical_drift(ref, cur, ["Origin"]).collect()[0]
    assert r["l1_dist"] == pytest.approx(1.5) and r["n_categories"] == 3


def _payload(kmh, precip, cloud, code):
    return f'{{"current":{{"temperature_2m":1.0,"wind_speed_10m":{kmh},"wind_direction_10m":90,"precipitation":{precip},"cloud_cover":{cloud},"weather_code":{code}}}}}'


def weather_rows(spark, payloads):
    rows = [(i + 1, "AAA", BASE, BASE, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, wsrc.PAYLOAD_SCHEMA)


def test_weather_scores_and_alert_levels(spark):
    kt = 1 / 0.539957
    payloads = [_payload(15 * kt, 0.5, 0, 0), _payload(5 * kt, 2, 0, 66), _payload(25 * kt, 2, 90, 95)]
    snaps = wsrc.ingest_weather(weather_rows(spark, payloads)).orderBy("obs_id").collect()
    assert [round(s["wx_risk_score_runtime"], 12) for s in snaps] == [0.4, 0.4, 1.0]
    codes = spark.createDataFrame([(0, "Clear sky"), (95, "Thunderstorm")], wsrc.CODE_SCHEMA)
    alerts = wsrc.weather_alerts(weather_rows(spark, payloads), codes).orderBy("obs_id").collect()
    assert [a["score"] for a in alerts] == [0.30000000000000004, 0.3, 1.0]
    assert [a["level"] for a in alerts] == ["Moderate", "Low", "High"]
    assert [a["description"] for a in alerts] == ["Clear sky", "Unknown", "Thunderstorm"]


def test_weather_payload_failures(spark):
    # Made-up service responses: empty current, explicit null, truncated body, quoted number, error object.
    payloads = [
        '{"current":{}}',
        '{"current":{"precipitation":null}}',
        '{"current":{"wind_speed_10m":1',
        _payload('"20.0"', 0, 0, '"61"'),
        '{"error":true,"reason":"timeout"}',
        None,
        "",
    ]
    snaps = wsrc.ingest_weather(weather_rows(spark, payloads)).orderBy("obs_id").collect()
    assert [s["success"] for s in snaps] == [True, False, False, True, True, False, False]
    assert [s["wx_risk_score_runtime"] for s in snaps] == [0.0, 0.3, 0.3, pytest.approx(0.3 + 0.3), 0.0, 0.3, 0.3]
    assert snaps[1]["wind_speed_kt"] == 8.0 and snaps[1]["precipitation_mm"] == 0.0
    assert snaps[3]["weather_code"] == 61
    codes = spark.createDataFrame([(0, "Clear sky"), (61, "Light rain")], wsrc.CODE_SCHEMA)
    desc = wsrc.weather_descriptions(weather_rows(spark, payloads), codes).orderBy("obs_id").collect()
    assert [d["description"] for d in desc] == ["Clear sky", "Clear sky", "Unavailable", "Light rain", "Clear sky",
                                                 "Unavailable", "Unavailable"]
    alerts = wsrc.weather_alerts(weather_rows(spark, payloads), codes).orderBy("obs_id").collect()
    # A quoted number is not a number for the dashboard view.
    assert [a["success"] for a in alerts] == [True, False, False, False, True, False, False]


def test_recommended_actions(spark):
    row = {
        "log_id": 1, "flight_id": 1, "y_pred": "RISK_DISRUPTION", "late_inbound_flag": 0, "short_turnaround_flag": 0,
        "additional_taxiout": 0.0, "Distance": 100.0, "DelayRiskIndex": 0.1, "wx_risk_score": 0.1,
        "wx_route_delay_rate": 0.1, "airport_congestion_score": 0.1,
    }
    busy = dict(row, log_id=2, y_pred="HIGH_DISRUPTION", late_inbound_flag=1, additional_taxiout=11.0, Distance=2000.0,
                DelayRiskIndex=0.9, wx_risk_score=0.9, airport_congestion_score=0.9)
    nulls = {k: (v if k in ("log_id", "flight_id") else None) for k, v in dict(row, log_id=3).items()}
    schema = ("log_id long, flight_id long, y_pred string, late_inbound_flag int, short_turnaround_flag int, "
              "additional_taxiout double, Distance double, DelayRiskIndex double, wx_risk_score double, "
              "wx_route_delay_rate double, airport_congestion_score double")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (row, busy, nulls)], schema)
    got = {}
    for r in actions.recommend_actions(df).orderBy("log_id", "position").collect():
        got.setdefault(r["log_id"], []).append(r["action"])
    assert got[1] == ["SUMMARY", "ROUTINE"]
    assert got[2] == ["SUMMARY", "FLOW_RESEQUENCE", "ROTATION", "TAXI_OUT", "PASSENGERS", "COST", "WEATHER", "ESCALATE"]
    assert got[3] == ["SUMMARY", "ROUTINE"]
    alerts = {r["log_id"]: tuple(r)[2:] for r in actions.flight_alerts(df).collect()}
    assert alerts == {1: ("ENHANCED_MONITORING", False, False), 2: ("ESCALATE", True, True), 3: ("NORMAL", False, False)}


def test_validation_reasons(spark):
    rows = [
        {"Date": "01-03-2024", "DepTime": 800, "ArrTime": 900, "ArrDelay": 1.0},
        {"Date": "31-02-2024", "DepTime": 775, "ArrTime": 2401, "ArrDelay": float("nan"), "Dest": None},
        {"Date": "01-03-2024", "DepTime": None, "ArrTime": 0, "ArrDelay": None},
    ]
    bad, good = validate_flights(flights(spark, rows))
    got = {r["flight_id"]: r["reasons"] for r in bad.collect()}
    assert got == {2: ["BAD_ARR_TIME", "BAD_DATE", "BAD_DEP_TIME", "NAN_DELAY", "NO_ROUTE"], 3: ["BAD_ARR_TIME"]}
    assert [r["flight_id"] for r in good.collect()] == [1]


def test_transcripts_keep_text_exactly(spark):
    from tarmac.operators.conversations import conversation_stats, conversation_transcripts

    # Made-up conversation turns with CRLF, accents, trailing blanks and a missing message.
    rows = [
        (1, 0, "system", "You are an operations assistant.", BASE),
        (1, 2, "assistant", "Retard prévu  \r\n", BASE),
        (1, 1, "user", "Status of 123?", BASE),
        (1, 1, "user", "Status of 123?", BASE),
        (1, 3, "user", None, BASE),
        (2, 0, "system", "only a prompt", BASE),
    ]
    msgs = spark.createDataFrame(rows, "conv_id long, turn int, role string, content string, sent_at timestamp")
    rule = "=" * 50
    text = conversation_transcripts(msgs).collect()
    assert len(text) == 1
    assert text[0]["transcript"] == (
        f"👤 You:\nStatus of 123?\n\n{rule}\n\n🤖 Assistant:\nRetard prévu  \r\n\n\n{rule}\n\n👤 You:\n\n\n{rule}\n\n"
    )
    stats = conversation_stats(msgs).collect()
    assert [tuple(s) for s in stats] == [(1, 3, 2, 1)]


def test_bucketed_quantiles_equal_single_pass_percentile(spark):
    from tarmac.operators.quantiles import exact_quantiles

    rows = [("a", float(v) / 7.0) for v in range(1000)] + [("a", 3.0)] * 50 + [("b", 1.0)] * 9 + [("b", None)]
    rows += [("tied", 0.1 + 0.2)] * 101 + [("tied", 7.3)] * 9
    rows += [("c", float(v) ** 2) for v in range(37)] + [("d", float("nan")), ("d", 2.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    qs = (0.0, 0.1, 0.25, 0.5, 0.6, 0.85, 1.0)
    forced = {r["k"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["k"], "x", qs, buckets=16, max_distinct=0).collect()}
    single = {r["k"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["k"], "x", qs).collect()}
    assert set(forced) == set(single) == {"a", "b", "c", "d", "tied"}
    for k in forced:
        assert forced[k][0] == single[k][0]
        assert forced[k][1] == single[k][1]
    whole = exact_quantiles(df, [], "x", qs, buckets=8, max_distinct=0).collect()[0]
    assert whole["n"] == 1000 + 50 + 9 + 37 + 1 + 110


def test_csv_reader_binds_columns_by_name(spark, scratch):
    from tarmac.sources.flights import read_flights_csv

    # Made-up export with shuffled columns, clock values written as decimals and an unreadable number.
    path = f"{scratch}/flights.csv"
    with open(path, "w") as fh:
        fh.write("Origin,flight_id,DepTime,ArrDelay,Date,Cancelled,Extra\n")
        fh.write("AAA,1,1829.0,12,03-01-2019,0,x\n")
        fh.write("BBB,2,,oops,junk,1,y\n")
    df = read_flights_csv(spark, path)
    assert df.columns == list(FLIGHT_COLUMNS)
    got = [(r["flight_id"], r["Origin"], r["DepTime"], r["ArrDelay"], r["Cancelled"], r["TailNum"]) for r in df.orderBy("flight_id").collect()]
    assert got == [(1, "AAA", 1829, 12.0, 0, None), (2, "BBB", None, None, 1, None)]


def test_origin_filter_gives_the_same_features_as_filtering_after(spark, data_root):
    import os

    from tarmac.jobs import tables
    from tarmac.plans.features import build_features

    current = tables.current(spark, os.path.join(data_root, "sf0.001"))
    hub = current.groupBy("Origin").count().orderBy(F.desc("count")).first()[0]
    first = build_features(fx.filter_origin(current, hub), materialize=False)
    after = fx.filter_origin(build_features(current, materialize=False), [hub])
    def rows(df):
        return sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())

    assert rows(first) == rows(after)


def test_rotation_matches_brute_force_on_a_hot_aircraft(spark):
    import random

    rng = random.Random(7)
    rows = []
    # Made-up schedule: one aircraft flies most legs, across every month, with some missing values.
    for i in range(1500):
        tail = "HOT" if i % 10 < 8 else rng.choice(["T1", "T2", None])
        day = datetime.date(2024, 1, 1) + datetime.timedelta(days=rng.randrange(366))
        date = None if rng.random() < 0.03 else day.strftime("%d-%m-%Y")
        dep = None if rng.random() < 0.03 else rng.randrange(0, 24) * 100 + rng.randrange(0, 60)
        arr = None if rng.random() < 0.03 else rng.randrange(0, 24) * 100 + rng.randrange(0, 60)
        delay = None if rng.random() < 0.05 else float(rng.randrange(-20, 90))
        rows.append({"TailNum": tail, "Origin": rng.choice(["AAA", "BBB"]), "Date": date, "DepTime": dep,
                     "ArrTime": arr, "ArrDelay": delay})
    df = prepared_flights(flights(spark, rows))
    got = {r["flight_id"]: (r["turnaround_prev"], r["short_turnaround_flag"], r["late_inbound_flag"])
           for r in fx.with_rotation(df).collect()}

    def minutes(d, t):
        if d is None or t is None:
            return None
        return (d - datetime.date(1970, 1, 1)).days * 1440 + (t // 100) * 60 + t % 100

    base = [r.asDict() for r in df.collect()]
    want = {}
    groups = {}
    for r in base:
        if r["TailNum"] is None or r["Origin"] is None:
            want[r["flight_id"]] = (None, 0, 0)
        else:
            groups.setdefault((r["Origin"], r["TailNum"]), []).append(r)
    far = datetime.date(9999, 1, 1)
    for legs in groups.values():
        legs.sort(key=lambda r: (r["flight_date"] is None, r["flight_date"] or far, r["DepTime"] is None,
                                 r["DepTime"] or 0, r["flight_id"]))
        prev = None
        for r in legs:
            if prev is None:
                want[r["flight_id"]] = (None, 0, 0)
            else:
                a, b = minutes(r["flight_date"], r["DepTime"]), minutes(prev["flight_date"], prev["ArrTime"])
                turn = None if a is None or b is None else float(a - b)
                late = 1 if prev["ArrDelay"] is not None and prev["ArrDelay"] > 30 else 0
                want[r["flight_id"]] = (turn, 1 if turn is not None and turn < 45 else 0, late)
            prev = r
    assert got == want


def test_weather_asof_matches_brute_force(spark):
    import random

    from tarmac.operators.weather import departure_instant, flight_weather_asof

    rng = random.Random(11)
    start = datetime.datetime(2024, 5, 1)
    obs = []
    # Made-up observations, sparse on some days, with repeated times at one airport.
    for i in range(400):
        at = start + datetime.timedelta(minutes=15 * rng.randrange(0, 4 * 24 * 6))
        obs.append((i + 1, rng.choice(["AAA", "BBB"]), at, rng.random() < 0.9, round(rng.random(), 3)))
    obs += [(1001, "AAA", start + datetime.timedelta(hours=30), True, 0.5),
            (1002, "AAA", start + datetime.timedelta(hours=30), True, 0.7)]
    snaps = spark.createDataFrame(obs, "obs_id long, airport string, observed_at timestamp, success boolean, wx_risk_score_runtime double")
    rows = []
    for i in range(300):
        day = start.date() + datetime.timedelta(days=rng.randrange(-1, 8))
        rows.append({"Origin": rng.choice(["AAA", "BBB", "CCC", None]), "Date": day.strftime("%d-%m-%Y"),
                     "DepTime": None if rng.random() < 0.05 else rng.randrange(0, 24) * 100 + rng.randrange(0, 60)})
    rows.append({"Origin": "AAA", "Date": "02-05-2024", "DepTime": 600})
    f = departure_instant(prepared_flights(flights(spark, rows)))
    got = {r["flight_id"]: (r["obs_id"], r["wx_risk_score_runtime"]) for r in flight_weather_asof(f, snaps).collect()}
    good = [o for o in obs if o[3]]
    want = {}
    for r in f.collect():
        best = None
        if r["Origin"] is not None and r["dep_ts"] is not None:
            cands = [o for o in good if o[1] == r["Origin"] and o[2] <= r["dep_ts"]]
            if cands:
                best = max(cands, key=lambda o: (o[2], o[0]))
        want[r["flight_id"]] = (best[0], best[4]) if best else (None, None)
    assert got == want
    assert got[len(rows)] == (1002, 0.7)
