"""Each named query against its SQL statement, on the small tables and on
the odd copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from fleetcarbon.plans import equivalent_sql as S
from fleetcarbon.plans import queries as Q
from tests.compare import assert_same_bag, duck, duck_rows, spark_rows

CASES = {
    "conform_schema": (Q.conform_schema, S.CONFORMED_ROWS_SQL),
    "load_raw_trips": (Q.load_raw_trips_rows, S.LOADED_ROWS_SQL),
    "clean_trips": (Q.clean_trips, S.CLEAN_TRIPS_SQL),
    "quarantine_rejected_trips": (Q.quarantine_rows, S.QUARANTINE_SQL),
    "rejection_funnel": (Q.rejection_funnel, S.REJECTION_FUNNEL_SQL),
    "verify_clean": (Q.verify_clean, S.VERIFY_CLEAN_SQL),
    "time_window": (Q.time_window, S.TIME_WINDOW_SQL),
    "trip_co2": (Q.trip_co2, S.TRIP_CO2_SQL),
    "stage_fleet": (Q.stage_fleet, S.STAGE_FLEET_SQL),
    "union_fleets": (Q.union_fleets, S.UNION_FLEETS_SQL),
    "join_emission_factor": (Q.join_emission_factor, S.JOIN_EMISSION_FACTOR_SQL),
    "enrich_trips": (Q.enrich_trips, S.ENRICH_TRIPS_SQL),
    "report_core": (Q.report_core, S.REPORT_CORE_SQL),
    "emission_factors": (Q.emission_factors, S.EMISSION_FACTORS_SQL),
    "classify_vehicle": (Q.classify_vehicle, S.CLASSIFY_VEHICLE_SQL),
    "lenient_number": (Q.lenient_number, S.LENIENT_NUMBER_SQL),
    "csv_scan": (Q.csv_scan, S.CSV_SCAN_SQL),
    "hour_extremes": (Q.hour_extremes, S.HOUR_EXTREMES_SQL),
    "weekday_extremes": (Q.weekday_extremes, S.WEEKDAY_EXTREMES_SQL),
    "week_extremes": (Q.week_extremes, S.WEEK_EXTREMES_SQL),
    "month_extremes": (Q.month_extremes, S.MONTH_EXTREMES_SQL),
    "all_bucket_extremes": (Q.all_bucket_extremes, S.ALL_BUCKET_EXTREMES_SQL),
    "bucket_average": (Q.bucket_average, S.BUCKET_AVERAGE_SQL),
    "rank_buckets": (Q.rank_buckets, S.RANK_BUCKETS_SQL),
    "monthly_totals": (Q.monthly_totals, S.MONTHLY_TOTALS_SQL),
    "monthly_pivot": (Q.monthly_pivot, S.MONTHLY_PIVOT_SQL),
    "ordered_report": (Q.ordered_report, S.ORDERED_REPORT_SQL),
    "largest_trip": (Q.largest_trip, S.LARGEST_TRIP_SQL),
    "payment_mix": (Q.payment_mix, S.PAYMENT_MIX_SQL),
    "congestion_exposure": (Q.congestion_exposure, S.CONGESTION_EXPOSURE_SQL),
    "fleet_monthly_kpis": (Q.fleet_monthly_kpis, S.FLEET_MONTHLY_KPIS_SQL),
    "hour_weekday_profile": (Q.hour_weekday_profile, S.HOUR_WEEKDAY_PROFILE_SQL),
    "hourly_emission_inventory": (Q.hourly_emission_inventory, S.HOURLY_EMISSION_INVENTORY_SQL),
    "monthly_trend": (Q.monthly_trend, S.MONTHLY_TREND_SQL),
    "half_co2_routes": (Q.half_co2_routes, S.HALF_CO2_ROUTES_SQL),
    "fleet_audit": (Q.fleet_audit, S.FLEET_AUDIT_SQL),
    "weekday_label": (Q.weekday_label, S.WEEKDAY_LABEL_SQL),
    "duplicate_summary": (Q.duplicate_summary, S.DUPLICATE_SUMMARY_SQL),
    "row_counts": (Q.row_counts, S.ROW_COUNTS_SQL),
    "interval_math": (Q.interval_math, S.INTERVAL_MATH_SQL),
    "normalize_key": (Q.normalize_key, S.NORMALIZE_KEY_SQL),
    "parquet_scan": (Q.parquet_scan, S.PARQUET_SCAN_SQL),
    "late_row_report": (Q.late_row_report, S.LATE_ROW_REPORT_SQL),
    "reload_erasures": (Q.reload_erasures, S.RELOAD_ERASURES_SQL),
    "schema_groups": (Q.schema_groups, S.SCHEMA_GROUPS_SQL),
    "month_range_scan": (Q.month_range_scan, S.MONTH_RANGE_SCAN_SQL),
    "typed_casts": (Q.typed_casts, S.TYPED_CASTS_SQL),
    "zone_emissions": (Q.zone_emissions, S.ZONE_EMISSIONS_SQL),
    "load_history": (Q.load_history, S.LOAD_HISTORY_SQL),
    "schema_drift_report": (Q.schema_drift_report, S.SCHEMA_DRIFT_REPORT_SQL),
    "check_not_null": (Q.check_not_null, S.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (Q.check_accepted_values, S.CHECK_ACCEPTED_VALUES_SQL),
}
for _name, _sql in S.SINGLE_RULE_SQL.items():
    CASES[_name] = (getattr(Q, _name), _sql)
for _name, _sql in S.ROW_FUNCTION_SQL.items():
    CASES[_name] = (getattr(Q, _name), _sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    got = spark_rows(df)
    want = duck_rows(duck(tables_dir), sql)
    assert_same_bag(got, want, df.columns)


@pytest.mark.parametrize("name", ["load_raw_trips", "enrich_trips", "monthly_totals", "fleet_audit", "truncate_time",
                                  "late_row_report", "interval_math"])
def test_results_do_not_depend_on_the_session_zone(spark, small_dir, name):
    fn, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = fn(spark, small_dir)
        got = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_bag(got, duck_rows(duck(small_dir), sql), df.columns)


def test_lazy_replay_transforms_match_the_stored_jobs(spark, small_dir):
    from fleetcarbon.operators import loading

    con = duck(small_dir)
    resumed = loading.resumed_rows(spark, small_dir, {"yellow": "2020-01", "green": "2020-01"})
    assert_same_bag(spark_rows(resumed), duck_rows(con, S.RESUME_LOAD_SQL), resumed.columns)
    replaced = loading.replaced_rows(spark, small_dir)
    assert_same_bag(spark_rows(replaced), duck_rows(con, S.LOADED_ROWS_SQL), replaced.columns)


def test_quality_report_query_matches_sql(spark, odd_dir):
    df = Q.quality_report_rows(spark, odd_dir)
    rows = spark_rows(df)
    assert len(rows) == 39
    assert_same_bag(rows, duck_rows(duck(odd_dir), S.DATA_QUALITY_REPORT_SQL), df.columns)
