"""Readers of the input tables.

The landing area holds one Parquet dataset per trip fleet, the delivery
listing and the factor sheet.  Readers only name columns; Catalyst prunes
the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from fleetcarbon.schema import Fleet

LISTING_TABLE = "trip_files"
FACTOR_SHEET_TABLE = "vehicle_emission_sheet"
FACTOR_SHEET_COLUMNS = (
    "vehicle_type",
    "fuel_type",
    "mpg_city",
    "mpg_highway",
    "co2_grams_per_mile",
    "vehicle_year_avg",
)


# Fixed schemas of the listing and the factor sheet.  Declaring them skips
# schema inference (a footer-reading job per read); the trip datasets keep
# inference because their widest schema drifts with the deliveries.
LISTING_SCHEMA = ("file_name string, fleet string, data_month date, delivered_at timestamp_ntz, "
                  "size_bytes bigint, readable boolean, column_names array<string>, "
                  "column_types array<string>")
FACTOR_SHEET_SCHEMA = ", ".join(f"{c} string" for c in FACTOR_SHEET_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_trips(spark: SparkSession, base_dir: str, fleet: Fleet) -> DataFrame:
    """Every trip record of a fleet as delivered, under the fleet's widest schema."""
    return read_table(spark, base_dir, fleet.table)


def read_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing listing: one row per delivered monthly file."""
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path(base_dir, LISTING_TABLE))


def read_factor_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CO2 factor sheet as text, one row per sheet line, values untouched."""
    sheet = spark.read.schema(FACTOR_SHEET_SCHEMA).parquet(table_path(base_dir, FACTOR_SHEET_TABLE))
    return sheet.select(*FACTOR_SHEET_COLUMNS)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Without pruning, every line's fields are counted, whatever columns are asked for.
    return (spark.read.option("header", True).option("inferSchema", False).option("columnPruning", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_factor_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered factor CSV file as text columns (no type inference, no trimming).

    A line with more or fewer fields than the header fails the query;
    :func:`malformed_lines` finds them all.
    """
    return _csv_reader(spark).option("mode", "FAILFAST").csv(path)


def malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a headered CSV file that have more or fewer fields than its
    header, whole as ``malformed_line``, and their fields as far as they go."""
    header = ", ".join(f"`{name}` string" for name in _csv_reader(spark).csv(path).columns)
    lines = _csv_reader(spark).schema(f"{header}, malformed_line string").option("columnNameOfCorruptRecord", "malformed_line").csv(path)
    return lines.where("malformed_line is not null")
