"""Emission reports on rows written by hand, and scenarios from a CSV sheet."""

from __future__ import annotations

import csv
import datetime as dt

from fleetcarbon.operators import emissions
from fleetcarbon.plans import equivalent_sql as S
from fleetcarbon.plans import queries as Q
from tests.compare import assert_same_bag, duck, duck_rows, spark_rows


def test_a_trip_is_spread_over_its_hours(spark):
    day = dt.datetime(2020, 3, 8)  # clocks change on this day in New York
    at = lambda hour, minute: day.replace(hour=hour, minute=minute)
    fact = spark.createDataFrame([("YELLOW", at(10, 50), at(11, 20), 3.0), ("YELLOW", at(2, 30), at(3, 0), 1.0),
                                  ("YELLOW", at(5, 0), None, 2.0), ("GREEN", at(5, 0), at(5, 0), None)],
                                 "taxi_type string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_co2_kgs double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(emissions.hourly_inventory(fact))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [("YELLOW", at(10, 0).isoformat(), 1, 1.0), ("YELLOW", at(11, 0).isoformat(), 1, 2.0), ("YELLOW", at(2, 0).isoformat(), 1, 1.0),
            ("YELLOW", at(5, 0).isoformat(), 1, 2.0), ("GREEN", at(5, 0).isoformat(), 1, None)]
    assert_same_bag(got, want)


def test_vehicle_scenarios_match_sql(spark, small_dir, tmp_path):
    con = duck(small_dir)
    sheet = con.sql("SELECT vehicle_type, fuel_type, mpg_city, mpg_highway, co2_grams_per_mile, vehicle_year_avg FROM vehicle_emission_sheet")
    with open(tmp_path / "factors.csv", "w", newline="") as file:
        csv.writer(file).writerows([sheet.columns, *sheet.fetchall()])
    got = Q.fleet_switch_scenarios(spark, small_dir, str(tmp_path / "factors.csv"))
    assert_same_bag(spark_rows(got), duck_rows(con, S.FLEET_SWITCH_SCENARIOS_SQL), got.columns)
