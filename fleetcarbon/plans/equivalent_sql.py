"""Plain SQL statements of what the named queries return.

Each constant is a standalone SQL text over the input tables registered as
views under their own names (``yellow_trips``, ``green_trips``,
``trip_files``, ``vehicle_emission_sheet``), written for DuckDB.  They state
the results row by row, with no regard for scale, and serve as the test
oracle for the Spark plans: the tests run both and compare the bags.
"""

from __future__ import annotations

from fleetcarbon.schema import FLEETS, KEPT_COLUMNS

_SQL_TYPE = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _conformed_select(fleet) -> str:
    """SELECT of one fleet's readable-file rows conformed to the target."""
    cols = []
    for name, dtype in KEPT_COLUMNS:
        sql_type = _SQL_TYPE[dtype.simpleString()]
        source = "NULL" if (fleet.name == "green" and name == "airport_fee") else f"t.{name}"
        cols.append(f"CASE WHEN list_contains(f.lnames, '{name.lower()}') "
                    f"THEN CAST({source} AS {sql_type}) END AS {name}")
    body = ",\n    ".join(cols)
    return (f"SELECT '{fleet.name}' AS fleet, t.{fleet.pickup_col} AS pickup_datetime, "
            f"t.{fleet.dropoff_col} AS dropoff_datetime,\n    {body},\n"
            f"    CAST(t.source_file AS VARCHAR) AS source_file, f.load_seq, f.data_month\n"
            f"  FROM {fleet.table} t JOIN files f ON f.file_name = t.source_file AND f.fleet = '{fleet.name}'")


RAW_COLS = "fleet, pickup_datetime, dropoff_datetime, " + ", ".join(n for n, _ in KEPT_COLUMNS) + ", source_file"

# Readable files numbered in delivery order, their rows conformed, and the
# replay of month replacements (the loaded rows).
LOADED_ROWS_CTE = f"""
WITH files AS (
  SELECT file_name, fleet, data_month, delivered_at,
         row_number() OVER (PARTITION BY fleet ORDER BY delivered_at, file_name) AS load_seq,
         list_transform(column_names, lambda x: lower(x)) AS lnames
  FROM trip_files WHERE readable
),
conformed AS (
  {_conformed_select(FLEETS[0])}
  UNION ALL
  {_conformed_select(FLEETS[1])}
),
last_delivery AS (
  SELECT fleet, data_month, max(load_seq) AS last_seq FROM files GROUP BY fleet, data_month
),
loaded AS (
  SELECT c.* FROM conformed c LEFT JOIN last_delivery l
    ON l.fleet = c.fleet AND l.data_month = CAST(date_trunc('month', c.pickup_datetime) AS DATE)
  WHERE l.last_seq IS NULL OR l.last_seq <= c.load_seq
)"""

RULE_SQL = (
    ("drop_bad_years", "NOT (year(pickup_datetime) BETWEEN 2015 AND 2024 AND year(dropoff_datetime) BETWEEN 2015 AND 2024)"),
    ("drop_no_passengers", "coalesce(passenger_count, 0) = 0"),
    ("drop_nonpositive_distance", "trip_distance <= 0"),
    ("drop_excess_distance", "trip_distance > 100"),
    ("drop_negative_duration", "dropoff_datetime < pickup_datetime"),
    ("drop_over_one_day", "dropoff_datetime - pickup_datetime > INTERVAL 1 DAY"),
)
_KEEP_ALL = " AND ".join(f"NOT coalesce({p}, false)" for _, p in RULE_SQL)
_FIRST_RULE = "CASE " + " ".join(f"WHEN coalesce({p}, false) THEN '{n}'" for n, p in RULE_SQL) + " END"

# Factor lookup from the sheet.
FACTORS_CTE = r"""
sheet AS (
  SELECT vehicle_type,
         CASE WHEN lower(vehicle_type) LIKE '%yellow%' THEN 'yellow'
              WHEN lower(vehicle_type) LIKE '%green%' THEN 'green' END AS taxi_type,
         co2_grams_per_mile AS co2_text,
         CASE WHEN regexp_matches(regexp_replace(co2_grams_per_mile, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(co2_grams_per_mile, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS co2_value
  FROM vehicle_emission_sheet
),
em AS (
  SELECT taxi_type, avg(co2_value) AS co2_grams_per_mile FROM sheet
  WHERE taxi_type IS NOT NULL AND co2_value IS NOT NULL GROUP BY taxi_type
)"""

def _fact_cte(source: str) -> str:
    """The fact from the clean rows of ``source``: ``rated`` gives every clean
    trip its fleet's factor and seconds, ``fact`` keeps those of the decade that
    have a factor."""
    return LOADED_ROWS_CTE + f""",{FACTORS_CTE},
clean AS (SELECT {RAW_COLS} FROM {source} WHERE {_KEEP_ALL}),
rated AS (
  SELECT clean.*, upper(fleet) AS taxi_type, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts,
         (SELECT co2_grams_per_mile FROM em WHERE em.taxi_type = clean.fleet) AS co2_grams_per_mile,
         greatest(0, date_diff('second', pickup_datetime, dropoff_datetime)) AS secs,
         coalesce(year(pickup_datetime) BETWEEN 2015 AND 2024, false) AS in_decade
  FROM clean
),
fact AS (
  SELECT taxi_type, pickup_ts, dropoff_ts, passenger_count, trip_distance,
         secs / 60.0 AS trip_duration_minutes, secs / 3600.0 AS trip_duration_hours,
         CASE WHEN secs > 0 THEN trip_distance / (secs / 3600.0) ELSE 0.0 END AS avg_mph,
         (trip_distance * co2_grams_per_mile) / 1000.0 AS trip_co2_kgs,
         CAST(hour(pickup_ts) AS BIGINT) AS hour_of_day, CAST(dayofweek(pickup_ts) AS BIGINT) AS day_of_week,
         CAST(weekofyear(pickup_ts) AS BIGINT) AS week_of_year, CAST(month(pickup_ts) AS BIGINT) AS month_of_year
  FROM rated WHERE in_decade AND co2_grams_per_mile IS NOT NULL
)"""


FACT_CTE = _fact_cte("loaded")

LOADED_ROWS_SQL = LOADED_ROWS_CTE + f"\nSELECT {RAW_COLS} FROM loaded"
CONFORMED_ROWS_SQL = LOADED_ROWS_CTE + f"\nSELECT {RAW_COLS} FROM conformed"
CLEAN_TRIPS_SQL = LOADED_ROWS_CTE + f"\nSELECT {RAW_COLS} FROM loaded WHERE {_KEEP_ALL}"
SINGLE_RULE_SQL = {name: LOADED_ROWS_CTE + f"\nSELECT {RAW_COLS} FROM loaded WHERE NOT coalesce({pred}, false)"
                   for name, pred in RULE_SQL}
QUARANTINE_SQL = LOADED_ROWS_CTE + f"""
SELECT {RAW_COLS}, {_FIRST_RULE} AS rejected_by FROM loaded WHERE NOT ({_KEEP_ALL})"""

REJECTION_FUNNEL_SQL = LOADED_ROWS_CTE + f""",
firsts AS (SELECT fleet, {_FIRST_RULE} AS rule FROM loaded),
steps AS (
  SELECT * FROM (VALUES {", ".join(f"({i}, '{n}')" for i, (n, _) in enumerate(RULE_SQL, 1))}) v(step_no, step)
),
fleets AS (SELECT fleet, count(*) AS n FROM loaded GROUP BY fleet),
removed AS (
  SELECT f.fleet, s.step_no, s.step,
         (SELECT count(*) FROM firsts x WHERE x.fleet = f.fleet AND x.rule = s.step) AS removed
  FROM fleets f, steps s
)
SELECT fleet, CAST(0 AS INTEGER) AS step_no, 'start' AS step, CAST(0 AS BIGINT) AS removed, n AS remaining FROM fleets
UNION ALL
SELECT r.fleet, CAST(r.step_no AS INTEGER), r.step, r.removed,
       f.n - sum(r.removed) OVER (PARTITION BY r.fleet ORDER BY r.step_no) AS remaining
FROM removed r JOIN fleets f USING (fleet)"""

VERIFY_CLEAN_SQL = LOADED_ROWS_CTE + "\nSELECT fleet, check_name AS check, violations, violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{fleet}' AS fleet, '{n}' AS check_name, count(*) FILTER (WHERE {p}) AS violations FROM loaded WHERE fleet = '{fleet}'"
    for fleet in ("yellow", "green") for n, p in RULE_SQL) + "\n)"

_ROW_FUNCTIONS = {
    "year_between": "fleet, pickup_datetime, dropoff_datetime, (year(pickup_datetime) BETWEEN 2015 AND 2024 AND year(dropoff_datetime) BETWEEN 2015 AND 2024) AS years_ok",
    "truncate_time": "fleet, pickup_datetime, date_trunc('month', pickup_datetime) AS month_start, date_trunc('year', pickup_datetime) AS year_start",
    "null_default": "fleet, passenger_count, coalesce(passenger_count, 0) AS passengers_or_zero",
    "trip_seconds": "fleet, pickup_datetime, dropoff_datetime, CAST(coalesce(greatest(date_diff('second', pickup_datetime, dropoff_datetime), 0), 0) AS BIGINT) AS trip_seconds",
    "trip_duration": "fleet, pickup_datetime, dropoff_datetime, coalesce(greatest(date_diff('second', pickup_datetime, dropoff_datetime), 0), 0) / 60.0 AS trip_duration_minutes, coalesce(greatest(date_diff('second', pickup_datetime, dropoff_datetime), 0), 0) / 3600.0 AS trip_duration_hours",
    "avg_mph": "fleet, trip_distance, CAST(coalesce(greatest(date_diff('second', pickup_datetime, dropoff_datetime), 0), 0) AS BIGINT) AS trip_seconds, CASE WHEN coalesce(greatest(date_diff('second', pickup_datetime, dropoff_datetime), 0), 0) > 0 THEN trip_distance / (date_diff('second', pickup_datetime, dropoff_datetime) / 3600.0) ELSE 0.0 END AS avg_mph",
    "hour_of_day": "fleet, pickup_datetime, CAST(extract('hour' FROM pickup_datetime) AS BIGINT) AS hour_of_day",
    "day_of_week": "fleet, pickup_datetime, CAST(extract('dow' FROM pickup_datetime) AS BIGINT) AS day_of_week",
    "week_of_year": "fleet, pickup_datetime, CAST(extract('week' FROM pickup_datetime) AS BIGINT) AS week_of_year",
    "month_of_year": "fleet, pickup_datetime, CAST(extract('month' FROM pickup_datetime) AS BIGINT) AS month_of_year",
}
ROW_FUNCTION_SQL = {name: LOADED_ROWS_CTE + f"\nSELECT {sel} FROM loaded" for name, sel in _ROW_FUNCTIONS.items()}

TIME_WINDOW_SQL = LOADED_ROWS_CTE + f"""
SELECT {RAW_COLS} FROM loaded
WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'"""

TRIP_CO2_SQL = LOADED_ROWS_CTE + "," + FACTORS_CTE + """
SELECT l.fleet, l.trip_distance, e.co2_grams_per_mile, (l.trip_distance * e.co2_grams_per_mile) / 1000.0 AS trip_co2_kgs
FROM loaded l JOIN em e ON upper(e.taxi_type) = upper(l.fleet)"""

STAGE_FLEET_SQL = FACT_CTE + "\nSELECT taxi_type, pickup_ts, dropoff_ts, passenger_count, trip_distance FROM rated"
UNION_FLEETS_SQL = FACT_CTE + "\nSELECT taxi_type, pickup_ts, dropoff_ts, passenger_count, trip_distance FROM rated WHERE in_decade"
JOIN_EMISSION_FACTOR_SQL = FACT_CTE + "\nSELECT taxi_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, co2_grams_per_mile FROM rated WHERE in_decade AND co2_grams_per_mile IS NOT NULL"
ENRICH_TRIPS_SQL = FACT_CTE + "\nSELECT * FROM fact"
REPORT_CORE_SQL = FACT_CTE + """
SELECT taxi_type, pickup_ts, trip_distance, avg_mph, trip_co2_kgs, hour_of_day, day_of_week, week_of_year, month_of_year
FROM fact"""

EMISSION_FACTORS_SQL = "WITH " + FACTORS_CTE.strip() + "\nSELECT taxi_type, co2_grams_per_mile FROM em"
CLASSIFY_VEHICLE_SQL = "WITH " + FACTORS_CTE.strip() + "\nSELECT vehicle_type, taxi_type FROM sheet"
LENIENT_NUMBER_SQL = "WITH " + FACTORS_CTE.strip() + "\nSELECT vehicle_type, co2_text, co2_value FROM sheet"
CSV_SCAN_SQL = ("SELECT vehicle_type, fuel_type, mpg_city, mpg_highway, co2_grams_per_mile, vehicle_year_avg "
                "FROM vehicle_emission_sheet")

_BUCKET_UNITS = (("hour", "hour_of_day"), ("dow", "day_of_week"), ("woy", "week_of_year"), ("moy", "month_of_year"))


def _extremes_sql(unit: str, col: str) -> str:
    """The largest bucket whose mean equals the fleet's highest, or lowest, mean."""
    return FACT_CTE + f""",
means AS (SELECT taxi_type, {col} AS bucket, avg(trip_co2_kgs) AS mean FROM fact GROUP BY ALL),
ends AS (SELECT taxi_type, max(mean) AS most, min(mean) AS least FROM means GROUP BY ALL)
SELECT taxi_type,
       (SELECT max(bucket) FROM means m WHERE m.taxi_type = e.taxi_type AND mean = most) AS heavy_{unit}, most AS heavy_{unit}_avg_co2,
       (SELECT max(bucket) FROM means m WHERE m.taxi_type = e.taxi_type AND mean = least) AS light_{unit}, least AS light_{unit}_avg_co2
FROM ends e"""


HOUR_EXTREMES_SQL = _extremes_sql("hour", "hour_of_day")
WEEKDAY_EXTREMES_SQL = _extremes_sql("dow", "day_of_week")
WEEK_EXTREMES_SQL = _extremes_sql("woy", "week_of_year")
MONTH_EXTREMES_SQL = _extremes_sql("moy", "month_of_year")

ALL_BUCKET_EXTREMES_SQL = "\nUNION ALL\n".join(
    f"SELECT taxi_type, '{u}' AS unit, heavy_{u} AS heavy, heavy_{u}_avg_co2 AS heavy_avg_co2, "
    f"light_{u} AS light, light_{u}_avg_co2 AS light_avg_co2 FROM ({_extremes_sql(u, c)})" for u, c in _BUCKET_UNITS)

BUCKET_AVERAGE_SQL = FACT_CTE + """
SELECT taxi_type, hour_of_day AS bucket, count(*) AS n_trips, avg(trip_co2_kgs) AS avg_co2 FROM fact GROUP BY 1, 2"""

RANK_BUCKETS_SQL = FACT_CTE + """,
means AS (SELECT taxi_type, hour_of_day AS bucket, avg(trip_co2_kgs) AS mean FROM fact GROUP BY ALL)
SELECT taxi_type, bucket, mean AS avg_co2,
       CAST(1 + (SELECT count(*) FROM means o WHERE o.taxi_type = m.taxi_type AND o.mean > m.mean) AS INTEGER) AS r_desc,
       CAST(1 + (SELECT count(*) FROM means o WHERE o.taxi_type = m.taxi_type AND o.mean < m.mean) AS INTEGER) AS r_asc
FROM means m"""

MONTHLY_TOTALS_SQL = FACT_CTE + """
SELECT taxi_type, date_trunc('month', pickup_ts) AS month, sum(trip_co2_kgs) AS total_co2_kg FROM fact GROUP BY 1, 2"""

MONTHLY_PIVOT_SQL = FACT_CTE + """,
totals AS (SELECT taxi_type, date_trunc('month', pickup_ts) AS month, sum(trip_co2_kgs) AS total FROM fact GROUP BY 1, 2)
SELECT month, max(total) FILTER (WHERE taxi_type = 'GREEN') AS GREEN, max(total) FILTER (WHERE taxi_type = 'YELLOW') AS YELLOW
FROM totals GROUP BY month"""

ORDERED_REPORT_SQL = FACT_CTE + """,
totals AS (SELECT taxi_type, date_trunc('month', pickup_ts) AS month, sum(trip_co2_kgs) AS total_co2_kg FROM fact GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY month, taxi_type) AS row_no, taxi_type, month, total_co2_kg FROM totals"""

LARGEST_TRIP_SQL = FACT_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY trip_co2_kgs DESC, pickup_ts ASC,
                                                               trip_distance, avg_mph) AS rn
  FROM fact WHERE trip_co2_kgs IS NOT NULL
)
SELECT taxi_type, pickup_ts, trip_distance, avg_mph, trip_co2_kgs FROM ranked WHERE rn = 1"""

FLEET_MONTHLY_KPIS_SQL = FACT_CTE + """
SELECT taxi_type, date_trunc('month', pickup_ts) AS month, count(*) AS n_trips, sum(trip_distance) AS total_miles,
       sum(trip_co2_kgs) AS total_co2_kg, avg(avg_mph) AS avg_mph, avg(trip_duration_minutes) AS avg_minutes
FROM fact
WHERE pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2"""

HOUR_WEEKDAY_PROFILE_SQL = FACT_CTE + """
SELECT taxi_type, day_of_week, hour_of_day, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2_kg,
       avg(trip_co2_kgs) AS avg_co2
FROM fact GROUP BY 1, 2, 3"""

FLEET_AUDIT_SQL = FACT_CTE + """
SELECT upper(taxi_type) AS taxi_type, count(*) AS n_trips,
       min(date_trunc('year', pickup_ts)) AS first_year_seen, max(date_trunc('year', pickup_ts)) AS last_year_seen
FROM rated WHERE in_decade GROUP BY 1"""

WEEKDAY_LABEL_SQL = FACT_CTE + """
SELECT DISTINCT taxi_type, day_of_week,
       CASE WHEN day_of_week BETWEEN 0 AND 7 THEN ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][(day_of_week % 7) + 1]
            ELSE CAST(day_of_week AS VARCHAR) END AS label
FROM fact"""

_DEDUP_COLS = "fleet, pickup_datetime, dropoff_datetime, " + ", ".join(n for n, _ in KEPT_COLUMNS)
DEDUP_TRIPS_SQL = LOADED_ROWS_CTE + f"\nSELECT DISTINCT {_DEDUP_COLS} FROM loaded"
DUPLICATE_SUMMARY_SQL = LOADED_ROWS_CTE + f""",
groups AS (SELECT {_DEDUP_COLS}, count(*) AS copies FROM loaded GROUP BY {_DEDUP_COLS})
SELECT fleet, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats, count(*) FILTER (WHERE copies > 1) AS n_groups
FROM groups GROUP BY fleet"""

PAYMENT_MIX_SQL = FACT_CTE + """
SELECT taxi_type, date_trunc('month', pickup_ts) AS month, CAST(payment_type AS INTEGER) AS payment_type, total_amount < 0 AS is_refund,
       count(*) AS n_trips, sum(trip_distance * co2_grams_per_mile / 1000.0) AS total_co2_kg
FROM rated WHERE in_decade AND co2_grams_per_mile IS NOT NULL GROUP BY ALL"""

CONGESTION_EXPOSURE_SQL = FACT_CTE + """
SELECT date_trunc('month', pickup_ts) AS month, congestion_surcharge <> 0 AS has_surcharge,
       count(*) AS n_trips, sum(trip_distance * co2_grams_per_mile / 1000.0) AS total_co2_kg
FROM rated WHERE in_decade AND year(pickup_ts) >= 2019 AND co2_grams_per_mile IS NOT NULL GROUP BY ALL"""

ROW_COUNTS_SQL = FACT_CTE + """
SELECT 'raw_yellow_all' AS table_name, (SELECT count(*) FROM loaded WHERE fleet = 'yellow') AS n_rows
UNION ALL SELECT 'raw_green_all', (SELECT count(*) FROM loaded WHERE fleet = 'green')
UNION ALL SELECT 'vehicle_emissions', (SELECT count(*) FROM em)
UNION ALL SELECT 'yellow_clean', (SELECT count(*) FROM clean WHERE fleet = 'yellow')
UNION ALL SELECT 'green_clean', (SELECT count(*) FROM clean WHERE fleet = 'green')"""

INTERVAL_MATH_SQL = """
SELECT file_name, CAST(data_month AS TIMESTAMP) AS month_start,
       CAST(data_month + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month_start
FROM trip_files"""

NORMALIZE_KEY_SQL = "SELECT file_name, upper(fleet) AS taxi_type FROM trip_files"

PARQUET_SCAN_SQL = ("SELECT tpep_pickup_datetime, tpep_dropoff_datetime, "
                    + ", ".join(n for n, _ in KEPT_COLUMNS) + " FROM yellow_trips")

LATE_ROW_REPORT_SQL = """
WITH rows AS (
  SELECT source_file, tpep_pickup_datetime AS p FROM yellow_trips
  UNION ALL SELECT source_file, lpep_pickup_datetime FROM green_trips
)
SELECT f.file_name, f.fleet, f.data_month, count(r.source_file) AS n_rows,
       count(*) FILTER (WHERE r.p < CAST(f.data_month AS TIMESTAMP)) AS n_before,
       count(*) FILTER (WHERE r.p >= CAST(f.data_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS n_after,
       count(*) FILTER (WHERE r.source_file IS NOT NULL AND r.p IS NULL) AS n_null_pickup
FROM trip_files f LEFT JOIN rows r ON r.source_file = f.file_name
WHERE f.readable
GROUP BY f.file_name, f.fleet, f.data_month"""

RELOAD_ERASURES_SQL = LOADED_ROWS_CTE + """,
kept AS (SELECT source_file, count(*) AS n FROM loaded GROUP BY source_file),
delivered AS (SELECT source_file, count(*) AS n FROM conformed GROUP BY source_file)
SELECT f.file_name, f.fleet, f.data_month, coalesce(d.n, 0) AS n_rows, coalesce(k.n, 0) AS n_kept,
       coalesce(d.n, 0) - coalesce(k.n, 0) AS n_erased
FROM files f LEFT JOIN delivered d ON d.source_file = f.file_name LEFT JOIN kept k ON k.source_file = f.file_name"""

SCHEMA_GROUPS_SQL = """
SELECT fleet, column_names, column_types, count(*) AS n_files, min(data_month) AS first_month,
       max(data_month) AS last_month
FROM trip_files WHERE readable GROUP BY fleet, column_names, column_types"""

MONTH_RANGE_SCAN_SQL = LOADED_ROWS_CTE + f"""
SELECT {RAW_COLS}, data_month AS source_month FROM conformed
WHERE data_month BETWEEN DATE '2015-01-01' AND DATE '2024-12-01'"""

APPEND_BATCH_SQL = LOADED_ROWS_CTE + f"\nSELECT {RAW_COLS}, load_seq FROM conformed"

OVERWRITE_MONTH_PARTITIONS_SQL = LOADED_ROWS_CTE + f""",
latest AS (
  SELECT file_name FROM (
    SELECT file_name, row_number() OVER (PARTITION BY fleet, data_month ORDER BY delivered_at DESC, file_name DESC) AS r
    FROM files) WHERE r = 1
)
SELECT {RAW_COLS}, data_month AS source_month FROM conformed WHERE source_file IN (SELECT file_name FROM latest)"""

# A finished load, then every file from 2020-01 on applied again per fleet.
RESUME_LOAD_SQL = LOADED_ROWS_CTE + f""",
reloaded_files AS (SELECT * FROM files WHERE data_month >= DATE '2020-01-01'),
state AS (
  SELECT {RAW_COLS}, CAST(0 AS BIGINT) AS load_seq FROM loaded
  UNION ALL
  SELECT {RAW_COLS}, load_seq FROM conformed WHERE data_month >= DATE '2020-01-01'
),
last_reload AS (SELECT fleet, data_month, max(load_seq) AS last_seq FROM reloaded_files GROUP BY fleet, data_month)
SELECT s.* EXCLUDE (load_seq) FROM state s LEFT JOIN last_reload l
  ON l.fleet = s.fleet AND l.data_month = CAST(date_trunc('month', s.pickup_datetime) AS DATE)
WHERE l.last_seq IS NULL OR l.last_seq <= s.load_seq"""

MONTHLY_COUNTS_AND_TOTALS_SQL = FACT_CTE + """
SELECT taxi_type, date_trunc('month', pickup_ts) AS month, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2_kg
FROM fact
WHERE pickup_ts >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2"""

# Streaming versions work on every delivered row (no month replacement).
STREAMING_RAW_INGEST_SQL = CONFORMED_ROWS_SQL
STREAMING_CLEAN_APPEND_SQL = _fact_cte("conformed") + "\nSELECT * FROM fact"
STREAMING_MONTHLY_TOTALS_SQL = _fact_cte("conformed") + """
SELECT taxi_type, date_trunc('month', pickup_ts) AS month, count(*) AS n_trips, sum(trip_co2_kgs) AS total_co2_kg
FROM fact GROUP BY 1, 2"""
STREAMING_REJECTION_FUNNEL_SQL = REJECTION_FUNNEL_SQL.replace("FROM loaded", "FROM conformed")

# One statement per cleaning rule and per row function, named for what it keeps or computes.
DROP_BAD_YEARS_SQL = SINGLE_RULE_SQL["drop_bad_years"]
DROP_NO_PASSENGERS_SQL = SINGLE_RULE_SQL["drop_no_passengers"]
DROP_NONPOSITIVE_DISTANCE_SQL = SINGLE_RULE_SQL["drop_nonpositive_distance"]
DROP_EXCESS_DISTANCE_SQL = SINGLE_RULE_SQL["drop_excess_distance"]
DROP_NEGATIVE_DURATION_SQL = SINGLE_RULE_SQL["drop_negative_duration"]
DROP_OVER_ONE_DAY_SQL = SINGLE_RULE_SQL["drop_over_one_day"]
YEAR_BETWEEN_SQL = ROW_FUNCTION_SQL["year_between"]
TRUNCATE_TIME_SQL = ROW_FUNCTION_SQL["truncate_time"]
NULL_DEFAULT_SQL = ROW_FUNCTION_SQL["null_default"]
TRIP_SECONDS_SQL = ROW_FUNCTION_SQL["trip_seconds"]
TRIP_DURATION_SQL = ROW_FUNCTION_SQL["trip_duration"]
AVG_MPH_SQL = ROW_FUNCTION_SQL["avg_mph"]
HOUR_OF_DAY_SQL = ROW_FUNCTION_SQL["hour_of_day"]
DAY_OF_WEEK_SQL = ROW_FUNCTION_SQL["day_of_week"]
WEEK_OF_YEAR_SQL = ROW_FUNCTION_SQL["week_of_year"]
MONTH_OF_YEAR_SQL = ROW_FUNCTION_SQL["month_of_year"]

TYPED_CASTS_SQL = """
SELECT 'yellow' AS fleet, CAST(source_file AS VARCHAR) AS source_file, CAST(VendorID AS INTEGER) AS VendorID,
       CAST(passenger_count AS INTEGER) AS passenger_count, CAST(RatecodeID AS INTEGER) AS RatecodeID,
       CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(payment_type AS INTEGER) AS payment_type, CAST(airport_fee AS DOUBLE) AS airport_fee
FROM yellow_trips
UNION ALL
SELECT 'green', CAST(source_file AS VARCHAR), CAST(VendorID AS INTEGER), CAST(passenger_count AS INTEGER),
       CAST(RatecodeID AS INTEGER), CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
       CAST(payment_type AS INTEGER), CAST(NULL AS DOUBLE)
FROM green_trips"""

TOLERANT_LOAD_SQL = """
WITH months AS (
  SELECT f.fleet, CAST(m AS DATE) AS month
  FROM (VALUES ('yellow'), ('green')) f(fleet),
       generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)
),
per_month AS (
  SELECT fleet, data_month, count(*) AS n_files, count(*) FILTER (WHERE readable) AS n_readable
  FROM trip_files GROUP BY fleet, data_month
),
rows AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT CAST(source_file AS VARCHAR) AS source_file FROM yellow_trips
    UNION ALL SELECT CAST(source_file AS VARCHAR) FROM green_trips) GROUP BY source_file
),
file_rows AS (
  SELECT f.fleet, f.data_month, sum(coalesce(r.n, 0)) AS n
  FROM trip_files f LEFT JOIN rows r ON r.source_file = f.file_name WHERE f.readable GROUP BY 1, 2
)
SELECT m.fleet, m.month,
       CASE WHEN p.n_readable > 0 THEN 'loaded' WHEN p.n_files > 0 THEN 'unreadable' ELSE 'missing' END AS status,
       coalesce(p.n_files, 0) AS n_files, CAST(coalesce(r.n, 0) AS BIGINT) AS n_rows
FROM months m
LEFT JOIN per_month p ON p.fleet = m.fleet AND p.data_month = m.month
LEFT JOIN file_rows r ON r.fleet = m.fleet AND r.data_month = m.month"""

LOAD_HISTORY_SQL = LOADED_ROWS_CTE + """,
removal AS (
  SELECT c.fleet, (SELECT min(g.load_seq) FROM files g
                   WHERE g.fleet = c.fleet AND g.load_seq > c.load_seq
                     AND g.data_month = CAST(date_trunc('month', c.pickup_datetime) AS DATE)) AS removed_by
  FROM conformed c
),
removed AS (SELECT fleet, removed_by, count(*) AS n FROM removal WHERE removed_by IS NOT NULL GROUP BY 1, 2),
added AS (SELECT fleet, load_seq, count(*) AS n FROM conformed GROUP BY 1, 2),
steps AS (
  SELECT f.fleet, f.file_name, f.load_seq AS seq, coalesce(r.n, 0) AS n_removed, coalesce(a.n, 0) AS n_added
  FROM files f
  LEFT JOIN removed r ON r.fleet = f.fleet AND r.removed_by = f.load_seq
  LEFT JOIN added a ON a.fleet = f.fleet AND a.load_seq = f.load_seq
)
SELECT fleet, file_name, seq, n_removed, n_added,
       CAST(sum(n_added - n_removed) OVER (PARTITION BY fleet ORDER BY seq) AS BIGINT) AS n_after
FROM steps"""

_TARGETS = "\nUNION ALL ".join(
    f"SELECT '{f.name}' AS fleet, '{name}' AS column_name, {i} AS position"
    for f in FLEETS for i, name in enumerate([f.pickup_col, f.dropoff_col] + [n for n, _ in KEPT_COLUMNS]))

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH targets AS ({_TARGETS}),
files AS (SELECT file_name, fleet, data_month, column_names FROM trip_files),
names AS (SELECT file_name, fleet, unnest(column_names) AS name FROM files)
SELECT f.file_name, f.fleet, f.data_month,
  coalesce((SELECT list_sort(list(t.column_name)) FROM targets t WHERE t.fleet = f.fleet
            AND NOT EXISTS (SELECT 1 FROM names n WHERE n.file_name = f.file_name AND lower(n.name) = lower(t.column_name))), []) AS missing_columns,
  coalesce((SELECT list_sort(list(n.name)) FROM names n WHERE n.file_name = f.file_name
            AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.fleet = f.fleet AND lower(t.column_name) = lower(n.name))), []) AS extra_columns,
  coalesce((SELECT list_sort(list(n.name)) FROM names n WHERE n.file_name = f.file_name
            AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.fleet = f.fleet AND t.column_name = n.name)
            AND EXISTS (SELECT 1 FROM targets t WHERE t.fleet = f.fleet AND lower(t.column_name) = lower(n.name))), []) AS case_mismatch
FROM files f"""

EVOLVE_SCHEMA_SQL = f"""
WITH targets AS ({_TARGETS}),
files AS (SELECT fleet, data_month, list_transform(column_names, lambda x: lower(x)) AS lnames FROM trip_files WHERE readable)
SELECT t.fleet, t.column_name,
       min(f.data_month) FILTER (WHERE list_contains(f.lnames, lower(t.column_name))) AS first_month,
       count(f.fleet) FILTER (WHERE NOT list_contains(f.lnames, lower(t.column_name))) AS n_files_missing
FROM targets t LEFT JOIN files f ON f.fleet = t.fleet
GROUP BY t.fleet, t.column_name"""

_STAGED_NOT_NULL = ("pickup_ts", "dropoff_ts", "trip_distance", "passenger_count", "taxi_type")
_FACT_NOT_NULL = ("taxi_type", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
                  "trip_duration_minutes", "avg_mph", "trip_co2_kgs", "hour_of_day", "day_of_week",
                  "week_of_year", "month_of_year")
_NOT_NULL_ROWS = "\nUNION ALL ".join(
    [f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
     f"FROM rated WHERE taxi_type = '{label}'" for m, label in (("stg_yellow", "YELLOW"), ("stg_green", "GREEN"))
     for c in _STAGED_NOT_NULL]
    + [f"SELECT 'fct_trips_enriched', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM fact" for c in _FACT_NOT_NULL]
    + [f"SELECT 'vehicle_emissions', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM em"
       for c in ("taxi_type", "co2_grams_per_mile")])

CHECK_NOT_NULL_SQL = FACT_CTE + f""",
tests AS ({_NOT_NULL_ROWS})
SELECT model, column_name, null_count, null_count = 0 AS passed FROM tests"""

CHECK_ACCEPTED_VALUES_SQL = FACT_CTE + """,
labelled AS (SELECT upper(fleet) AS stage_of, upper(fleet) AS taxi_type FROM clean)
SELECT 'stg_yellow' AS model, 'taxi_type' AS column_name, taxi_type AS value, count(*) AS n_rows
FROM labelled WHERE stage_of = 'YELLOW' AND taxi_type NOT IN ('YELLOW') GROUP BY taxi_type
UNION ALL
SELECT 'stg_green', 'taxi_type', taxi_type, count(*) FROM labelled
WHERE stage_of = 'GREEN' AND taxi_type NOT IN ('GREEN') GROUP BY taxi_type
UNION ALL
SELECT 'fct_trips_enriched', 'taxi_type', taxi_type, count(*) FROM fact
WHERE taxi_type IS NOT NULL AND taxi_type NOT IN ('YELLOW', 'GREEN') GROUP BY taxi_type"""

DATA_QUALITY_REPORT_SQL = FACT_CTE + f""",
verified AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT fleet || '_clean' AS model, '{n}' AS check_name, CAST(NULL AS VARCHAR) AS column_name, "
    f"count(*) FILTER (WHERE coalesce({p}, false)) AS failures FROM clean GROUP BY fleet"
    for n, p in RULE_SQL) + f"""
),
not_null AS ({_NOT_NULL_ROWS}),
accepted AS (
  SELECT 'stg_yellow' AS model, count(*) FILTER (WHERE taxi_type NOT IN ('YELLOW')) AS failures FROM rated WHERE upper(taxi_type) = 'YELLOW'
  UNION ALL SELECT 'stg_green', count(*) FILTER (WHERE taxi_type NOT IN ('GREEN')) FROM rated WHERE upper(taxi_type) = 'GREEN'
  UNION ALL SELECT 'fct_trips_enriched', count(*) FILTER (WHERE taxi_type IS NOT NULL AND taxi_type NOT IN ('YELLOW', 'GREEN')) FROM fact
)
SELECT model, check_name AS check, column_name, failures, failures = 0 AS passed FROM verified
UNION ALL SELECT model, 'not_null', column_name, null_count, null_count = 0 FROM not_null
UNION ALL SELECT model, 'accepted_values', 'taxi_type', failures, failures = 0 FROM accepted"""

ZONE_EMISSIONS_SQL = FACT_CTE + """
SELECT upper(c.fleet) AS taxi_type, c.PULocationID AS zone, date_trunc('month', c.pickup_datetime) AS month,
       count(*) AS n_trips, sum((c.trip_distance * e.co2_grams_per_mile) / 1000.0) AS total_co2_kg,
       avg((c.trip_distance * e.co2_grams_per_mile) / 1000.0) AS avg_co2
FROM clean c JOIN em e ON upper(e.taxi_type) = upper(c.fleet)
WHERE c.pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND c.pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2, 3"""

# Every hour of a trip is listed, then the seconds it shares with the trip.
HOURLY_EMISSION_INVENTORY_SQL = FACT_CTE + """,
runs AS (
  SELECT taxi_type, trip_co2_kgs, pickup_ts AS a, greatest(pickup_ts, coalesce(dropoff_ts, pickup_ts)) AS b FROM fact
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour FROM runs
)
SELECT taxi_type, hour, count(*) AS n_trips,
       sum(trip_co2_kgs * CASE WHEN a = b THEN 1.0
           ELSE date_diff('microsecond', greatest(a, hour), least(b, hour + INTERVAL 1 HOUR)) / date_diff('microsecond', a, b) END) AS co2_kg
FROM hours WHERE hour < b OR a = b GROUP BY taxi_type, hour"""

MONTHLY_TREND_SQL = FACT_CTE + """,
months AS (
  SELECT taxi_type, month,
         coalesce((SELECT sum(trip_co2_kgs) FROM fact f WHERE f.taxi_type = g.taxi_type AND date_trunc('month', f.pickup_ts) = g.month), 0) AS total,
         EXISTS (SELECT 1 FROM trip_files t WHERE t.readable AND upper(t.fleet) = g.taxi_type AND t.data_month = g.month) AS has_file
  FROM (SELECT * FROM (VALUES ('YELLOW'), ('GREEN')) f(taxi_type),
          (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month)) g
)
SELECT m.taxi_type, m.month, m.total AS total_co2_kg, m.has_file,
       (SELECT m.total / o.total FROM months o WHERE o.taxi_type = m.taxi_type AND o.month = m.month - INTERVAL 1 YEAR
          AND o.has_file AND m.has_file AND o.total <> 0) AS ratio_to_year_ago,
       (SELECT CASE WHEN count(*) FILTER (WHERE o.has_file) = 12 THEN sum(o.total) END FROM months o
        WHERE o.taxi_type = m.taxi_type AND o.month <= m.month AND o.month > m.month - INTERVAL 1 YEAR) AS twelve_month_co2_kg
FROM months m"""

HALF_CO2_ROUTES_SQL = FACT_CTE + """,
routes AS (
  SELECT taxi_type, PULocationID, DOLocationID, count(*) AS n_trips, CAST(round(sum(trip_distance) * 1000) AS BIGINT) AS miles,
         sum(trip_distance * co2_grams_per_mile / 1000.0) AS co2
  FROM rated
  WHERE in_decade AND co2_grams_per_mile IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL
  GROUP BY ALL
),
compared AS (
  SELECT r.*, (SELECT coalesce(sum(o.miles), 0) FROM routes o WHERE o.taxi_type = r.taxi_type AND o.miles > r.miles) AS longer,
         (SELECT sum(o.miles) FROM routes o WHERE o.taxi_type = r.taxi_type) AS everything,
         (SELECT sum(o.co2) FILTER (WHERE o.miles >= r.miles) / sum(o.co2) FROM routes o WHERE o.taxi_type = r.taxi_type) AS share
  FROM routes r
)
SELECT taxi_type, PULocationID, DOLocationID, n_trips, co2 AS total_co2_kg, share AS cumulative_share
FROM compared WHERE 2 * longer < everything"""

FLEET_SWITCH_SCENARIOS_SQL = FACT_CTE + r""",
vehicles AS (
  SELECT lower(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g')) AS vehicle, avg(co2_value) AS factor
  FROM sheet WHERE co2_value IS NOT NULL GROUP BY 1
)
SELECT f.taxi_type, CAST(year(f.pickup_ts) AS INTEGER) AS year, v.vehicle, v.factor AS co2_grams_per_mile,
       sum(f.trip_co2_kgs) AS actual_co2_kg, sum(f.trip_distance * v.factor) / 1000 AS scenario_co2_kg
FROM fact f, vehicles v WHERE v.vehicle <> '' GROUP BY ALL"""
