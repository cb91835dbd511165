"""Reference SQL (DuckDB dialect) for the flight and feature jobs.

Each constant states in plain SQL what the matching job returns, over views
named after the input tables. Tests run both and compare. The common table
expressions below are shared: current versions, cleaned and calendar fields,
then every feature of the feature table.
"""

# Current version per flight, NaN as NULL, calendar and clock fields.
PREPARED_CTES = r"""
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) AS _rn
    FROM flight_records
  ) WHERE _rn = 1
),
prep AS (
  SELECT flight_id, ingested_at, Date, DayOfWeek, DepTime, ArrTime, UniqueCarrier, Airline, FlightNum,
    TailNum, Origin, Dest, Org_Airport, Dest_Airport,
    CASE WHEN isnan(Distance) THEN NULL ELSE Distance END AS Distance,
    CASE WHEN isnan(ArrDelay) THEN NULL ELSE ArrDelay END AS ArrDelay,
    CASE WHEN isnan(TaxiOut) THEN NULL ELSE TaxiOut END AS TaxiOut,
    CASE WHEN isnan(TaxiIn) THEN NULL ELSE TaxiIn END AS TaxiIn,
    Cancelled, Diverted,
    CASE WHEN isnan(NASDelay) THEN NULL ELSE NASDelay END AS NASDelay,
    CASE WHEN isnan(WeatherDelay) THEN NULL ELSE WeatherDelay END AS WeatherDelay,
    coalesce(
      CASE WHEN regexp_full_match(trim(Date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN try_strptime(trim(Date), '%d-%m-%Y')::DATE END,
      CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN try_strptime(trim(Date), '%d/%m/%Y')::DATE END,
      CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(Date), '%Y-%m-%d')::DATE END
    ) AS flight_date
  FROM cur
),
cal0 AS (
  SELECT *,
    CAST(month(flight_date) AS INTEGER) AS Month,
    CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS IsWeekend,
    CAST(DepTime // 100 AS INTEGER) AS DepHour,
    CAST(ArrTime // 100 AS INTEGER) AS ArrHour
  FROM prep
),
cal AS (
  SELECT *,
    CASE WHEN DepHour IN (7, 8, 9, 10, 17, 18, 19, 20) THEN 1 ELSE 0 END AS IsPeakHour,
    CASE WHEN DepHour >= 6 AND DepHour < 12 THEN 'MORNING'
         WHEN DepHour >= 12 AND DepHour < 18 THEN 'AFTERNOON'
         WHEN DepHour >= 18 AND DepHour < 24 THEN 'EVENING'
         ELSE 'NIGHT' END AS DepSlot
  FROM cal0
)
"""

# Every feature and both labels of every current flight.
ENRICHED_CTES = PREPARED_CTES + r""",
oh AS (
  SELECT Origin, flight_date, DepHour,
    CAST(count(FlightNum) AS DOUBLE) AS flights_origin_hour,
    avg(CASE WHEN NASDelay > 0 THEN 1.0 ELSE 0.0 END) AS system_congestion_score
  FROM cal WHERE Origin IS NOT NULL AND flight_date IS NOT NULL AND DepHour IS NOT NULL
  GROUP BY Origin, flight_date, DepHour
),
ohx AS (
  SELECT Origin, min(flights_origin_hour) AS mn, max(flights_origin_hour) AS mx FROM oh GROUP BY Origin
),
dh AS (
  SELECT Origin, Dest, flight_date, ArrHour, CAST(count(FlightNum) AS DOUBLE) AS dest_hourly_density
  FROM cal WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND flight_date IS NOT NULL AND ArrHour IS NOT NULL
  GROUP BY Origin, Dest, flight_date, ArrHour
),
routes AS (
  SELECT Origin, Dest, count(*) AS n_flights,
    avg(ArrDelay) AS route_mean_delay,
    stddev_samp(ArrDelay) AS route_delay_std,
    avg(CAST(Cancelled AS DOUBLE)) AS route_cancel_rate,
    avg(CASE WHEN WeatherDelay > 0 THEN 1.0 ELSE 0.0 END) AS wx_route_delay_rate,
    CASE WHEN avg(CASE WHEN WeatherDelay > 0 THEN 1.0 ELSE 0.0 END) > 0.05 THEN 1 ELSE 0 END AS wx_has_history,
    quantile_cont(TaxiIn, 0.25) AS taxiin_p25
  FROM cal WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  GROUP BY Origin, Dest
),
taxi AS (
  SELECT Origin, quantile_cont(TaxiOut, 0.1) AS p10, quantile_cont(TaxiOut, 0.25) AS p25
  FROM cal WHERE Origin IS NOT NULL GROUP BY Origin
),
carrier AS (
  SELECT Origin, UniqueCarrier, avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) AS carrier_delay_rate
  FROM cal WHERE Origin IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY Origin, UniqueCarrier
),
season AS (
  SELECT Origin, Month, avg(CASE WHEN WeatherDelay > 0 THEN 1.0 ELSE 0.0 END) AS wx_seasonality
  FROM cal WHERE Origin IS NOT NULL AND Month IS NOT NULL GROUP BY Origin, Month
),
rot AS (
  SELECT flight_id,
    lag(flight_date) OVER w AS p_date, lag(ArrTime) OVER w AS p_arr, lag(ArrDelay) OVER w AS p_delay
  FROM cal WHERE Origin IS NOT NULL AND TailNum IS NOT NULL
  WINDOW w AS (PARTITION BY Origin, TailNum
               ORDER BY flight_date ASC NULLS LAST, DepTime ASC NULLS LAST, flight_id ASC)
),
j1 AS (
  SELECT c.*,
    oh.flights_origin_hour,
    oh.flights_origin_hour AS origin_hourly_density,
    coalesce(oh.system_congestion_score, 0.0) AS system_congestion_score,
    CASE WHEN ohx.mn = ohx.mx THEN 0.5
         ELSE (oh.flights_origin_hour - ohx.mn) / (ohx.mx - ohx.mn) END AS airport_congestion_score,
    dh.dest_hourly_density,
    CASE WHEN c.NASDelay > 0 THEN 1 ELSE 0 END AS nas_delay_flag,
    r.route_mean_delay AS route_mean_delay_raw, r.route_delay_std, r.route_cancel_rate AS route_cancel_rate_raw,
    coalesce(r.wx_route_delay_rate, 0.0) AS wx_route_delay_rate,
    coalesce(r.wx_has_history, 0) AS wx_has_history,
    r.taxiin_p25,
    coalesce(c.TaxiOut - t.p10, 0.0) AS additional_taxiout,
    CASE WHEN c.TaxiOut - t.p25 < 0 THEN 0.0 ELSE c.TaxiOut - t.p25 END AS taxiout_excess,
    CASE WHEN c.TaxiIn - r.taxiin_p25 < 0 THEN 0.0 ELSE c.TaxiIn - r.taxiin_p25 END AS taxiin_excess,
    cr.carrier_delay_rate AS carrier_delay_rate_raw,
    coalesce(s.wx_seasonality, 0.0) AS wx_seasonality,
    CAST(
      (datediff('day', DATE '1970-01-01', c.flight_date) * 1440 + (c.DepTime // 100) * 60 + c.DepTime % 100)
      - (datediff('day', DATE '1970-01-01', rt.p_date) * 1440 + (rt.p_arr // 100) * 60 + rt.p_arr % 100)
      AS DOUBLE) AS turnaround_prev,
    CASE WHEN rt.p_delay > 30 THEN 1 ELSE 0 END AS late_inbound_flag
  FROM cal c
  LEFT JOIN oh ON c.Origin = oh.Origin AND c.flight_date = oh.flight_date AND c.DepHour = oh.DepHour
  LEFT JOIN ohx ON c.Origin = ohx.Origin
  LEFT JOIN dh ON c.Origin = dh.Origin AND c.Dest = dh.Dest AND c.flight_date = dh.flight_date AND c.ArrHour = dh.ArrHour
  LEFT JOIN routes r ON c.Origin = r.Origin AND c.Dest = r.Dest
  LEFT JOIN taxi t ON c.Origin = t.Origin
  LEFT JOIN carrier cr ON c.Origin = cr.Origin AND c.UniqueCarrier = cr.UniqueCarrier
  LEFT JOIN season s ON c.Origin = s.Origin AND c.Month = s.Month
  LEFT JOIN rot rt ON c.flight_id = rt.flight_id
),
ostats AS (
  SELECT Origin,
    median(route_mean_delay_raw) AS med_rmd, median(carrier_delay_rate_raw) AS med_cdr,
    median(route_cancel_rate_raw) AS med_rcr,
    min(route_mean_delay_raw) AS mn_rmd, max(route_mean_delay_raw) AS mx_rmd,
    min(carrier_delay_rate_raw) AS mn_cdr, max(carrier_delay_rate_raw) AS mx_cdr,
    min(route_cancel_rate_raw) AS mn_rcr, max(route_cancel_rate_raw) AS mx_rcr,
    min(taxiout_excess) AS mn_toe, max(taxiout_excess) AS mx_toe,
    min(taxiin_excess) AS mn_tie, max(taxiin_excess) AS mx_tie,
    min(origin_hourly_density) AS mn_ohd, max(origin_hourly_density) AS mx_ohd,
    min(dest_hourly_density) AS mn_dhd, max(dest_hourly_density) AS mx_dhd
  FROM j1 WHERE Origin IS NOT NULL GROUP BY Origin
),
j2 AS (
  SELECT j1.*,
    CASE WHEN turnaround_prev < 45 THEN 1 ELSE 0 END AS short_turnaround_flag,
    coalesce(route_mean_delay_raw, o.med_rmd) AS route_mean_delay,
    coalesce(carrier_delay_rate_raw, o.med_cdr) AS carrier_delay_rate,
    coalesce(route_cancel_rate_raw, o.med_rcr) AS route_cancel_rate,
    o.*  EXCLUDE (Origin)
  FROM j1 LEFT JOIN ostats o ON j1.Origin = o.Origin
),
j3 AS (
  SELECT *,
    (CASE WHEN mn_rmd = mx_rmd THEN 0.5 ELSE (route_mean_delay - mn_rmd) / (mx_rmd - mn_rmd) END) * 0.5
    + (CASE WHEN mn_cdr = mx_cdr THEN 0.5 ELSE (carrier_delay_rate - mn_cdr) / (mx_cdr - mn_cdr) END) * 0.3
    + (CASE WHEN mn_rcr = mx_rcr THEN 0.5 ELSE (route_cancel_rate - mn_rcr) / (mx_rcr - mn_rcr) END) * 0.2
      AS DelayRiskIndex,
    coalesce(CASE WHEN ArrDelay > 0 THEN
      CASE WHEN coalesce(WeatherDelay, 0.0) / (ArrDelay + 1e-6) < 0 THEN 0.0
           WHEN coalesce(WeatherDelay, 0.0) / (ArrDelay + 1e-6) > 1 THEN 1.0
           ELSE coalesce(WeatherDelay, 0.0) / (ArrDelay + 1e-6) END END, 0.0) AS wx_delay_share,
    0.25 * (CASE WHEN mn_toe = mx_toe THEN 0.5 ELSE (taxiout_excess - mn_toe) / (mx_toe - mn_toe) END)
    + 0.20 * (CASE WHEN mn_tie = mx_tie THEN 0.5 ELSE (taxiin_excess - mn_tie) / (mx_tie - mn_tie) END)
    + 0.20 * (CASE WHEN mn_ohd = mx_ohd THEN 0.5 ELSE (origin_hourly_density - mn_ohd) / (mx_ohd - mn_ohd) END)
    + 0.15 * (CASE WHEN mn_dhd = mx_dhd THEN 0.5 ELSE (dest_hourly_density - mn_dhd) / (mx_dhd - mn_dhd) END)
    + 0.20 * system_congestion_score AS congestion_raw
  FROM j2
),
j4 AS (
  SELECT *,
    CASE WHEN 0.4 * wx_delay_share + 0.3 * wx_route_delay_rate + 0.3 * wx_seasonality > 1 THEN 1.0
         WHEN 0.4 * wx_delay_share + 0.3 * wx_route_delay_rate + 0.3 * wx_seasonality < 0 THEN 0.0
         ELSE 0.4 * wx_delay_share + 0.3 * wx_route_delay_rate + 0.3 * wx_seasonality END AS wx_risk_score,
    CASE WHEN congestion_raw > 1 THEN 1.0 WHEN congestion_raw < 0 THEN 0.0 ELSE congestion_raw END
      AS congestion_score,
    CASE WHEN coalesce(ArrDelay, 0.0) > 45 OR coalesce(Cancelled, 0) = 1 OR coalesce(Diverted, 0) = 1
           THEN 'HIGH_DISRUPTION'
         WHEN coalesce(ArrDelay, 0.0) > 15 THEN 'RISK_DISRUPTION'
         ELSE 'NO_DISRUPTION' END AS disruption_risk
  FROM j3
),
thr AS (
  SELECT Origin, count(congestion_score) AS n_scores,
    quantile_cont(congestion_score, 0.6) AS p60, quantile_cont(congestion_score, 0.85) AS p85
  FROM j4 WHERE Origin IS NOT NULL AND congestion_score IS NOT NULL GROUP BY Origin
),
enriched AS (
  SELECT j4.*,
    CASE WHEN congestion_score > thr.p85 OR Cancelled = 1 OR Diverted = 1 OR NASDelay > 30
           THEN 'CONGESTION_PROBABLE'
         WHEN congestion_score > thr.p60 THEN 'RISK_CONGESTION'
         ELSE 'NO_CONGESTION' END AS congestion_risk
  FROM j4 LEFT JOIN thr ON j4.Origin = thr.Origin
)
"""

FEATURE_COLUMNS_SQL = """flight_id, congestion_risk, disruption_risk, ArrDelay,
  DepHour, ArrHour, Month, DayOfWeek, IsWeekend, IsPeakHour, Distance, flights_origin_hour,
  airport_congestion_score, route_mean_delay, route_delay_std, additional_taxiout, turnaround_prev,
  late_inbound_flag, short_turnaround_flag, carrier_delay_rate, route_cancel_rate, DelayRiskIndex,
  wx_delay_share, wx_has_history, wx_route_delay_rate, wx_seasonality, wx_risk_score, taxiout_excess,
  taxiin_excess, origin_hourly_density, dest_hourly_density, nas_delay_flag, system_congestion_score,
  congestion_score, Origin, Dest, Org_Airport, Dest_Airport, UniqueCarrier, Airline, DepSlot"""

CURRENT_FLIGHTS_SQL = "WITH " + PREPARED_CTES + " SELECT * FROM cur"

CALENDAR_CLOCK_FEATURES_SQL = (
    "WITH " + PREPARED_CTES
    + " SELECT flight_id, flight_date, Month, IsWeekend, DepHour, ArrHour, IsPeakHour, DepSlot FROM cal"
)

VALIDATE_FLIGHTS_SQL = "WITH " + PREPARED_CTES + r""",
checked AS (
  SELECT c.flight_id, list_sort(list_distinct(list_filter([
      CASE WHEN p.flight_date IS NULL THEN 'BAD_DATE' END,
      CASE WHEN c.DepTime IS NOT NULL AND (c.DepTime < 1 OR c.DepTime > 2400 OR c.DepTime % 100 >= 60)
           THEN 'BAD_DEP_TIME' END,
      CASE WHEN c.ArrTime IS NOT NULL AND (c.ArrTime < 1 OR c.ArrTime > 2400 OR c.ArrTime % 100 >= 60)
           THEN 'BAD_ARR_TIME' END,
      CASE WHEN isnan(c.ArrDelay) THEN 'NAN_DELAY' END,
      CASE WHEN c.Origin IS NULL OR c.Dest IS NULL THEN 'NO_ROUTE' END
    ], lambda x: x IS NOT NULL))) AS reasons
  FROM cur c JOIN prep p ON c.flight_id = p.flight_id
)
SELECT flight_id, reasons FROM checked WHERE len(reasons) > 0
"""

TABLE_PROFILE_SQL = """
SELECT count(*) AS n_rows, CAST(22 AS INTEGER) AS n_columns,
  CAST(sum(
    (flight_id IS NULL)::INT + (ingested_at IS NULL)::INT + (Date IS NULL)::INT + (DayOfWeek IS NULL)::INT
    + (DepTime IS NULL)::INT + (ArrTime IS NULL)::INT + (UniqueCarrier IS NULL)::INT + (Airline IS NULL)::INT
    + (FlightNum IS NULL)::INT + (TailNum IS NULL)::INT + (Origin IS NULL)::INT + (Dest IS NULL)::INT
    + (Org_Airport IS NULL)::INT + (Dest_Airport IS NULL)::INT
    + (Distance IS NULL OR isnan(Distance))::INT + (ArrDelay IS NULL OR isnan(ArrDelay))::INT
    + (TaxiOut IS NULL OR isnan(TaxiOut))::INT + (TaxiIn IS NULL OR isnan(TaxiIn))::INT
    + (Cancelled IS NULL)::INT + (Diverted IS NULL)::INT
    + (NASDelay IS NULL OR isnan(NASDelay))::INT + (WeatherDelay IS NULL OR isnan(WeatherDelay))::INT
  ) AS BIGINT) AS null_cells
FROM flight_records
"""

HOURLY_TRAFFIC_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT flight_id, flights_origin_hour, origin_hourly_density, dest_hourly_density,
      CAST(nas_delay_flag AS INTEGER) AS nas_delay_flag, system_congestion_score, airport_congestion_score
    FROM enriched"""
)

ROUTE_STATS_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT Origin, Dest, n_flights, route_mean_delay, route_delay_std, route_cancel_rate,
      wx_route_delay_rate, CAST(wx_has_history AS INTEGER) AS wx_has_history, taxiin_p25 FROM routes"""
)

TAXI_FEATURES_SQL = "WITH " + ENRICHED_CTES + " SELECT flight_id, additional_taxiout, taxiout_excess FROM enriched"

AIRCRAFT_ROTATION_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT flight_id, turnaround_prev, CAST(short_turnaround_flag AS INTEGER) AS short_turnaround_flag,
      CAST(late_inbound_flag AS INTEGER) AS late_inbound_flag FROM enriched"""
)

DELAY_RISK_INDEX_SQL = (
    "WITH " + ENRICHED_CTES
    + " SELECT flight_id, carrier_delay_rate, route_mean_delay, route_cancel_rate, DelayRiskIndex FROM enriched"
)

WEATHER_HISTORY_FEATURES_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT flight_id, wx_delay_share, CAST(wx_has_history AS INTEGER) AS wx_has_history,
      wx_route_delay_rate, wx_seasonality, wx_risk_score FROM enriched"""
)

CONGESTION_FEATURES_SQL = "WITH " + ENRICHED_CTES + " SELECT flight_id, taxiin_excess, congestion_score FROM enriched"

DISRUPTION_LABEL_SQL = "WITH " + ENRICHED_CTES + " SELECT flight_id, disruption_risk FROM enriched"

CONGESTION_LABEL_SQL = "WITH " + ENRICHED_CTES + " SELECT flight_id, congestion_risk FROM enriched"

CONGESTION_PROXY_LABEL_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT flight_id,
      CASE WHEN airport_congestion_score > 0.7 OR additional_taxiout > 10 THEN 'CONGESTION_PROBABLE'
           WHEN airport_congestion_score > 0.4 OR additional_taxiout > 5 THEN 'RISK_CONGESTION'
           ELSE 'NO_CONGESTION' END AS congestion_label
    FROM enriched"""
)

FEATURE_TABLE_SQL = "WITH " + ENRICHED_CTES + " SELECT " + FEATURE_COLUMNS_SQL + " FROM enriched"

TAIL_ROTATION_SUMMARY_SQL = (
    "WITH " + ENRICHED_CTES
    + """ SELECT TailNum, count(*) AS n_flights, CAST(sum(short_turnaround_flag) AS BIGINT) AS n_short,
      CAST(sum(late_inbound_flag) AS BIGINT) AS n_late_inbound, median(turnaround_prev) AS median_turnaround
    FROM enriched WHERE TailNum IS NOT NULL GROUP BY TailNum"""
)

CARRIER_ROUTE_DELAYS_SQL = (
    "WITH " + PREPARED_CTES
    + """ SELECT Origin, Dest, UniqueCarrier, count(*) AS n_flights, avg(ArrDelay) AS avg_arr_delay,
      100.0 * avg(CASE WHEN ArrDelay > 15 THEN 1.0 ELSE 0.0 END) AS pct_delayed_15,
      avg(CAST(Cancelled AS DOUBLE)) AS cancel_rate
    FROM cal WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL
    GROUP BY Origin, Dest, UniqueCarrier"""
)

STREAM_UPSERT_FLIGHTS_SQL = (
    "WITH " + PREPARED_CTES + " SELECT flight_id, ingested_at, Origin, Dest, ArrDelay, Cancelled, Diverted FROM cur"
)

ORIGIN_FEATURE_STATISTICS_SQL = "WITH " + ENRICHED_CTES + """
SELECT thr.Origin, thr.n_scores, thr.p60, thr.p85,
  o.med_rmd AS route_mean_delay_median, o.med_cdr AS carrier_delay_rate_median,
  o.med_rcr AS route_cancel_rate_median,
  o.mn_rmd AS route_mean_delay_min, o.mx_rmd AS route_mean_delay_max,
  o.mn_cdr AS carrier_delay_rate_min, o.mx_cdr AS carrier_delay_rate_max,
  o.mn_rcr AS route_cancel_rate_min, o.mx_rcr AS route_cancel_rate_max,
  o.mn_toe AS taxiout_excess_min, o.mx_toe AS taxiout_excess_max,
  o.mn_tie AS taxiin_excess_min, o.mx_tie AS taxiin_excess_max,
  o.mn_ohd AS origin_hourly_density_min, o.mx_ohd AS origin_hourly_density_max,
  o.mn_dhd AS dest_hourly_density_min, o.mx_dhd AS dest_hourly_density_max
FROM thr LEFT JOIN ostats o ON thr.Origin = o.Origin
"""

DELAY_CHAINS_SQL = "WITH " + PREPARED_CTES + """,
ordered AS (
  SELECT *, coalesce(ArrDelay > 30, false) AS late,
    lag(coalesce(ArrDelay > 30, false)) OVER w AND coalesce(lag(Dest) OVER w = Origin, false) AS continues
  FROM cal WHERE TailNum IS NOT NULL AND flight_date IS NOT NULL AND DepTime IS NOT NULL
  WINDOW w AS (PARTITION BY TailNum ORDER BY flight_date, DepTime, flight_id)
),
numbered AS (
  SELECT *, count(*) FILTER (NOT coalesce(continues, false))
    OVER (PARTITION BY TailNum ORDER BY flight_date, DepTime, flight_id ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered WHERE late
)
SELECT first(flight_id ORDER BY flight_date, DepTime, flight_id) AS first_flight_id, TailNum,
  first(Origin ORDER BY flight_date, DepTime, flight_id) AS Origin,
  last(Dest ORDER BY flight_date, DepTime, flight_id) AS Dest, count(*) AS n_flights, sum(ArrDelay) AS total_delay
FROM numbered GROUP BY TailNum, chain HAVING count(*) > 1"""

_ORIGIN_STATISTICS = {
    "taxiout_p10": "t.p10", "taxiout_p25": "t.p25", "congestion_p60": "thr.p60", "congestion_p85": "thr.p85",
    "median_route_mean_delay": "o.med_rmd", "median_carrier_delay_rate": "o.med_cdr", "median_route_cancel_rate": "o.med_rcr",
    "min_route_mean_delay": "o.mn_rmd", "max_route_mean_delay": "o.mx_rmd",
    "min_carrier_delay_rate": "o.mn_cdr", "max_carrier_delay_rate": "o.mx_cdr",
    "min_route_cancel_rate": "o.mn_rcr", "max_route_cancel_rate": "o.mx_rcr",
    "min_flights_origin_hour": "o.mn_ohd", "max_flights_origin_hour": "o.mx_ohd",
    "min_dest_hourly_density": "o.mn_dhd", "max_dest_hourly_density": "o.mx_dhd",
    "min_taxiout_excess": "o.mn_toe", "max_taxiout_excess": "o.mx_toe",
    "min_taxiin_excess": "o.mn_tie", "max_taxiin_excess": "o.mx_tie",
}
_GROUP_STATISTICS = (
    ("ROUTE", "routes", "Dest, NULL, NULL, NULL, NULL", ("route_mean_delay", "route_delay_std", "route_cancel_rate", "wx_route_delay_rate", "taxiin_p25")),
    ("CARRIER", "carrier", "NULL, UniqueCarrier, NULL, NULL, NULL", ("carrier_delay_rate",)),
    ("MONTH", "season", "NULL, NULL, Month, NULL, NULL", ("wx_seasonality",)),
    ("DEP_HOUR", "oh", "NULL, NULL, NULL, flight_date, DepHour", ("flights_origin_hour", "system_congestion_score")),
    ("ARR_HOUR", "dh", "Dest, NULL, NULL, flight_date, ArrHour", ("dest_hourly_density",)),
)
FEATURE_STATISTICS_SNAPSHOT_SQL = (
    "WITH " + ENRICHED_CTES
    + """, long(scope, Origin, Dest, UniqueCarrier, Month, flight_date, hour, statistic, value) AS (
"""
    + "\nUNION ALL ".join(
        [f"SELECT '{scope}', Origin, {keys}, '{c}', {c} FROM {table}" for scope, table, keys, columns in _GROUP_STATISTICS for c in columns]
        + [
            f"SELECT 'ORIGIN', o.Origin, NULL, NULL, NULL, NULL, NULL, '{name}', {value} FROM ostats o LEFT JOIN taxi t USING (Origin) LEFT JOIN thr USING (Origin)"
            for name, value in _ORIGIN_STATISTICS.items()
        ]
    )
    + """
)
SELECT scope, Origin, Dest, UniqueCarrier, Month::INTEGER AS Month, flight_date::DATE AS flight_date, hour::INTEGER AS hour, statistic, value FROM long"""
)
