"""Boundary, NULL and tie cases on rows the tests build themselves.

The trips below are made up for the tests: one base trip (yellow,
2024-03-04 10:00 to 10:30, one passenger, 10 miles) and one change from it
per case.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetcarbon.functions import columns as C
from fleetcarbon.operators import cleaning, dedup, facts, factors, joins, reports
from fleetcarbon.schema import RAW_COLUMNS, TRIP_IDENTITY

BASE = dict(fleet="yellow", pickup_datetime=dt.datetime(2024, 3, 4, 10, 0), dropoff_datetime=dt.datetime(2024, 3, 4, 10, 30),
            passenger_count=1, trip_distance=10.0)
SCHEMA = ("fleet string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "passenger_count int, trip_distance double, case_id string")

CASES = [
    ("base", {}, True),
    ("years_2014_into_2015", dict(pickup_datetime=dt.datetime(2014, 12, 31, 23, 50),
                                  dropoff_datetime=dt.datetime(2015, 1, 1, 0, 10)), False),
    ("years_2024_into_2025", dict(pickup_datetime=dt.datetime(2024, 12, 31, 23, 50),
                                  dropoff_datetime=dt.datetime(2025, 1, 1, 0, 10)), False),
    ("zero_passengers", dict(passenger_count=0), False),
    ("null_passengers", dict(passenger_count=None), False),
    ("negative_passengers", dict(passenger_count=-1), True),
    ("zero_distance", dict(trip_distance=0.0), False),
    ("negative_distance", dict(trip_distance=-1.0), False),
    ("exactly_100_miles", dict(trip_distance=100.0), True),
    ("just_over_100_miles", dict(trip_distance=100.01), False),
    ("nan_distance", dict(trip_distance=float("nan")), False),
    ("null_distance", dict(trip_distance=None), True),
    ("dropoff_before_pickup", dict(dropoff_datetime=dt.datetime(2024, 3, 4, 9, 59, 59)), False),
    ("dropoff_equals_pickup", dict(dropoff_datetime=dt.datetime(2024, 3, 4, 10, 0)), True),
    ("exactly_one_day", dict(dropoff_datetime=dt.datetime(2024, 3, 5, 10, 0)), True),
    ("one_day_and_a_microsecond", dict(dropoff_datetime=dt.datetime(2024, 3, 5, 10, 0, 0, 1)), False),
    ("null_dropoff", dict(dropoff_datetime=None), True),
    ("null_pickup", dict(pickup_datetime=None), True),
    ("null_pickup_dropoff_2030", dict(pickup_datetime=None, dropoff_datetime=dt.datetime(2030, 1, 1)), False),
    ("fractional_seconds", dict(pickup_datetime=dt.datetime(2024, 3, 4, 10, 0, 0, 900000),
                                dropoff_datetime=dt.datetime(2024, 3, 4, 10, 0, 1, 100000)), True),
]


@pytest.fixture(scope="module")
def edge_rows(spark):
    rows = []
    for case_id, change, _ in CASES:
        r = {**BASE, **change}
        rows.append((r["fleet"], r["pickup_datetime"], r["dropoff_datetime"], r["passenger_count"],
                     r["trip_distance"], case_id))
    return spark.createDataFrame(rows, SCHEMA)


def test_cleaning_keeps_and_removes_the_expected_rows(edge_rows):
    kept = {r["case_id"] for r in cleaning.clean_trips(edge_rows).collect()}
    for case_id, _, expect_kept in CASES:
        assert (case_id in kept) == expect_kept, case_id


def test_keep_predicates_equal_not_coalesce_violates(edge_rows):
    for rule in cleaning.RULES:
        df = edge_rows.select("case_id", rule.keeps().alias("k"),
                              (~F.coalesce(rule.violates(), F.lit(False))).alias("v"))
        for r in df.collect():
            assert r["k"] == r["v"], (rule.name, r["case_id"])


def test_funnel_counts_first_failing_rule_only(spark):
    # Made-up trip failing both the passenger and the distance rules.
    rows = spark.createDataFrame(
        [("yellow", dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 3, 4, 10, 30), 0, 0.0, "both")], SCHEMA)
    funnel = {r["step"]: r["removed"] for r in cleaning.rejection_funnel(rows).collect()}
    assert funnel["drop_no_passengers"] == 1 and funnel["drop_nonpositive_distance"] == 0
    # Both fleets have all six checks, also the one without rows.
    checks = {(r["fleet"], r["check"]): r["violations"] for r in cleaning.verify_clean(rows).collect()}
    assert len(checks) == 12 and not any(n for (fleet, _), n in checks.items() if fleet == "green")
    assert checks["yellow", "drop_no_passengers"] == 1 and checks["yellow", "drop_nonpositive_distance"] == 1


def _fact(spark, edge_rows, grams=380.0):
    lookup = spark.createDataFrame([("yellow", grams)], "taxi_type string, co2_grams_per_mile double")
    return facts.build_fact(cleaning.clean_trips(edge_rows), lookup)


def test_enriched_values_of_the_base_trip(spark, edge_rows):
    rows = {(r["trip_distance"], r["dropoff_ts"]): r for r in _fact(spark, edge_rows).collect()}
    base = rows[(10.0, dt.datetime(2024, 3, 4, 10, 30))]
    assert base["trip_duration_minutes"] == 30.0
    assert base["avg_mph"] == 20.0
    assert math.isclose(base["trip_co2_kgs"], 3.8)
    assert (base["hour_of_day"], base["day_of_week"], base["week_of_year"], base["month_of_year"]) == (10, 1, 10, 3)


def test_duration_and_speed_edges(spark, edge_rows):
    fact = _fact(spark, edge_rows)
    by_drop = {r["dropoff_ts"]: r for r in fact.where(F.col("trip_distance") == 10.0).collect()}
    assert by_drop[dt.datetime(2024, 3, 4, 10, 0)]["avg_mph"] == 0.0
    assert by_drop[dt.datetime(2024, 3, 5, 10, 0)]["trip_duration_minutes"] == 1440.0
    assert by_drop[None]["trip_duration_minutes"] == 0.0 and by_drop[None]["avg_mph"] == 0.0
    frac = by_drop[dt.datetime(2024, 3, 4, 10, 0, 1, 100000)]
    assert frac["trip_duration_minutes"] == 1 / 60
    null_miles = fact.where(F.col("trip_distance").isNull()).first()
    assert null_miles["trip_co2_kgs"] is None and null_miles["avg_mph"] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_calendar_and_duration_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30))],
                                   "p timestamp_ntz, d timestamp_ntz")
        r = df.select(C.trip_seconds("p", "d").alias("s"), C.hour_of_day("p").alias("h"),
                      C.day_of_week("p").alias("w"), C.month_start("p").alias("m"),
                      C.year_start("p").alias("y")).first()
        assert (r["s"], r["h"], r["w"]) == (3600, 2, 0)
        assert r["m"] == dt.datetime(2024, 3, 1) and r["y"] == dt.datetime(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 12),), (dt.datetime(2024, 12, 30, 12),)], "p timestamp_ntz")
    assert [r[0] for r in df.select(C.week_of_year("p")).collect()] == [53, 1]


def test_weekday_labels(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (8,), (-1,), (None,)], "d bigint")
    assert [r[0] for r in df.select(C.weekday_label("d")).collect()] == ["Sun", "Sat", "Sun", "8", "-1", None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.6,), (2.5,), (1.5,), (-0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(C.round_to_int("x")).collect()] == [1, 2, 2, 0, None]


def test_factor_sheet_parsing(spark):
    # Made-up sheet lines covering the classification and number rules.
    sheet = spark.createDataFrame([
        ("Yellow Cab", "400"), ("yellow_taxi", "380"), ("green_yellow_pilot", "360"), ("Yéllow Diesel", "999"),
        ("Evergreen Shuttle", " 338 "), ("GREEN-LIVERY", "12d"), ("green van", "1,250"), ("green cab", "3.71e2"),
        ("bus", "1820"), (None, "300"), ("green wav", "n/a"), ("green empty", ""),
    ], "vehicle_type string, co2_grams_per_mile string")
    got = {r["taxi_type"]: r["co2_grams_per_mile"] for r in factors.emission_factors(sheet).collect()}
    assert got["yellow"] == pytest.approx((400 + 380 + 360) / 3)
    assert got["green"] == pytest.approx((338 + 371) / 2)


def test_extremes_ties_and_null_buckets(spark):
    core = spark.createDataFrame([
        ("YELLOW", 3, 2.0), ("YELLOW", 7, 2.0), ("YELLOW", 5, 1.0), ("YELLOW", 9, 1.0), ("YELLOW", 11, None),
    ], "taxi_type string, hour_of_day bigint, trip_co2_kgs double")
    r = reports.bucket_extremes(core, "hour_of_day").first()
    assert (r["heavy_hour"], r["light_hour"]) == (7, 9)


def test_largest_trip_prefers_earliest_pickup(spark):
    core = spark.createDataFrame([
        ("GREEN", dt.datetime(2020, 1, 2), 10.0, 5.0, 3.5),
        ("GREEN", dt.datetime(2020, 1, 1), 10.0, 6.0, 3.5),
        ("GREEN", dt.datetime(2019, 1, 1), 1.0, 6.0, None),
    ], "taxi_type string, pickup_ts timestamp_ntz, trip_distance double, avg_mph double, trip_co2_kgs double")
    r = reports.largest_trip(core).first()
    assert r["pickup_ts"] == dt.datetime(2020, 1, 1) and r["avg_mph"] == 6.0


def test_raw_columns_order():
    assert RAW_COLUMNS[0] == "fleet" and RAW_COLUMNS[-1] == "source_file" and len(RAW_COLUMNS) == 21


def test_only_suspected_repeats_are_compared_in_full(spark, monkeypatch):
    # Made-up trips: zeros of both signs, NaN, and NULLs in different places.
    trips = [(0.0, 1, None), (-0.0, 1, None), (float("nan"), 1, None), (float("nan"), 1, None), (2.0, 1, None), (2.0, None, 1), (3.0, 1, 1)]
    rows = spark.createDataFrame(trips, "trip_distance double, VendorID int, passenger_count int")
    rows = rows.select(F.lit("yellow").alias("fleet"), F.lit("file").alias("source_file"), *[
        F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in TRIP_IDENTITY])
    for size in (1, 1 << 20):  # a filter that lets all pass, and one that lets few
        monkeypatch.setattr(joins, "FILTER_ROWS", size)
        distinct = [(r["trip_distance"], r["VendorID"], r["passenger_count"]) for r in dedup.dedup_trips(rows.repartition(3)).collect()]
        assert sorted(map(str, distinct)) in [sorted(map(str, [zero, *trips[3:]])) for zero in trips[:2]]
    assert dedup.dedup_trips(rows.limit(0)).isEmpty()
