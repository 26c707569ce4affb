"""The CO2 factor lookup built from the raw factor sheet.

Each sheet line is classified as a fleet by substring ('yellow' first, then
'green'); its grams-per-mile text is read only when it is a plain decimal
number.  Lines without a class or a number are ignored, and each fleet's
factor is the unweighted mean of its lines (a repeated line counts twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions.columns import classify_vehicle, lenient_number


def classified_lines(sheet: DataFrame) -> DataFrame:
    return sheet.select("vehicle_type", classify_vehicle("vehicle_type").alias("taxi_type"))


def parsed_factors(sheet: DataFrame) -> DataFrame:
    return sheet.select("vehicle_type", F.col("co2_grams_per_mile").alias("co2_text"),
                        lenient_number("co2_grams_per_mile").alias("co2_value"))


def emission_factors(sheet: DataFrame) -> DataFrame:
    """One row per fleet class with a usable line: ``taxi_type`` (lower case)
    and ``co2_grams_per_mile``.  The result holds at most one row per fleet
    keyword, which is what lets trip joins broadcast it safely."""
    lines = sheet.select(classify_vehicle("vehicle_type").alias("taxi_type"),
                         lenient_number("co2_grams_per_mile").alias("factor"))
    return (lines.where(F.col("taxi_type").isNotNull() & F.col("factor").isNotNull())
            .groupBy("taxi_type").agg(F.avg("factor").alias("co2_grams_per_mile")))
