"""Fleets, kept columns and target types.

A fleet is data: its name, its upper-case label and the prefix of its two
timestamp columns.  Every fleet-specific step is driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Fleet:
    name: str  # lower case, as in the delivery listing
    label: str  # upper case, as in the fact table
    prefix: str  # prefix of the timestamp columns in the delivered files
    table: str  # name of the trip table

    @property
    def pickup_col(self) -> str:
        return f"{self.prefix}_pickup_datetime"

    @property
    def dropoff_col(self) -> str:
        return f"{self.prefix}_dropoff_datetime"


YELLOW = Fleet("yellow", "YELLOW", "tpep", "yellow_trips")
GREEN = Fleet("green", "GREEN", "lpep", "green_trips")
FLEETS: tuple[Fleet, ...] = (YELLOW, GREEN)
FLEET_BY_NAME = {f.name: f for f in FLEETS}

# The 17 kept columns besides the two timestamps, in file order, with the
# type each takes in the raw tables.
KEPT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
)
KEPT_NAMES: tuple[str, ...] = tuple(n for n, _ in KEPT_COLUMNS)

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"

# Columns of the conformed raw rows ("loaded rows"), in order.
RAW_COLUMNS: tuple[str, ...] = ("fleet", PICKUP, DROPOFF, *KEPT_NAMES, "source_file")
# The 19 columns that identify a trip (fleet aside) for deduplication.
TRIP_IDENTITY: tuple[str, ...] = (PICKUP, DROPOFF, *KEPT_NAMES)


def target_names(fleet: Fleet) -> list[str]:
    """The 19 target column names of a fleet as the delivered files spell them."""
    return [fleet.pickup_col, fleet.dropoff_col, *KEPT_NAMES]


# Study window of the fact table: [2015-01-01, 2025-01-01).
FIRST_YEAR = 2015
LAST_YEAR = 2024
WINDOW_START = "2015-01-01 00:00:00"
WINDOW_END = "2025-01-01 00:00:00"

# Columns of the staged and enriched fact.
STAGED_COLUMNS = ("taxi_type", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance")
FACT_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "trip_duration_hours",
    "avg_mph",
    "trip_co2_kgs",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
)
REPORT_COLUMNS = (
    "taxi_type",
    "pickup_ts",
    "trip_distance",
    "avg_mph",
    "trip_co2_kgs",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
)
