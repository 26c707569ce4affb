"""From clean rows to the enriched trip fact.

stage (5 canonical columns per fleet) -> union and study window ->
factor match -> duration, speed, CO2 and pickup calendar features.
The whole chain is narrow: the only join is with the fleet factor lookup,
which has at most one row per fleet and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions import columns as C
from fleetcarbon.schema import (DROPOFF, FACT_COLUMNS, PICKUP, REPORT_COLUMNS, STAGED_COLUMNS,
                                WINDOW_END, WINDOW_START)


def in_window(ts: str) -> F.Column:
    """Pickup within the study decade, as a bare range Parquet can use."""
    return (F.col(ts) >= C.ntz(WINDOW_START)) & (F.col(ts) < C.ntz(WINDOW_END))


def time_window(rows: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Rows picked up in [2015-01-01, 2025-01-01); NULL pickups go."""
    return rows.where(in_window(ts))


def stage_fleet(clean: DataFrame) -> DataFrame:
    """Five canonical columns with the upper-case fleet label."""
    return clean.select(
        F.upper(F.col("fleet")).alias("taxi_type"),
        F.col(PICKUP).alias("pickup_ts"),
        F.col(DROPOFF).alias("dropoff_ts"),
        F.col("passenger_count"),
        F.col("trip_distance"),
    )


def union_fleets(staged: DataFrame) -> DataFrame:
    """The staged bag restricted to the study window, in fact column order."""
    return time_window(staged, "pickup_ts").select(*STAGED_COLUMNS)


def join_emission_factor(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Attach the fleet factor (inner match on upper-cased names).

    ``factors`` comes from :func:`fleetcarbon.operators.factors.emission_factors`,
    grouped by a class with two possible values, so broadcasting it is
    bounded by construction.
    """
    lookup = factors.select(F.upper("taxi_type").alias("_factor_key"), "co2_grams_per_mile")
    joined = trips.join(F.broadcast(lookup), F.upper(trips["taxi_type"]) == lookup["_factor_key"], "inner")
    return joined.select(*STAGED_COLUMNS, "co2_grams_per_mile")


def enrich_trips(matched: DataFrame) -> DataFrame:
    """The 13-column fact: duration, speed, CO2 and calendar features."""
    secs = C.trip_seconds("pickup_ts", "dropoff_ts")
    return matched.select(
        "taxi_type",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "trip_distance",
        C.duration_minutes(secs).alias("trip_duration_minutes"),
        C.duration_hours(secs).alias("trip_duration_hours"),
        C.avg_mph("trip_distance", secs).alias("avg_mph"),
        C.trip_co2_kgs("trip_distance", "co2_grams_per_mile").alias("trip_co2_kgs"),
        C.hour_of_day("pickup_ts").alias("hour_of_day"),
        C.day_of_week("pickup_ts").alias("day_of_week"),
        C.week_of_year("pickup_ts").alias("week_of_year"),
        C.month_of_year("pickup_ts").alias("month_of_year"),
    )


def build_fact(clean: DataFrame, factors: DataFrame) -> DataFrame:
    """Clean rows -> enriched fact (stage, union, window, match, enrich)."""
    return enrich_trips(join_emission_factor(union_fleets(stage_fleet(clean)), factors)).select(*FACT_COLUMNS)


def report_core(fact: DataFrame, fleet: str | None = None) -> DataFrame:
    """The nine report columns inside the study window, optionally one fleet."""
    rows = time_window(fact, "pickup_ts")
    if fleet is not None:
        rows = rows.where(F.col("taxi_type") == F.lit(fleet))
    return rows.select(*REPORT_COLUMNS)
