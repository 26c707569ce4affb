"""Where and when CO2 is emitted, how it develops, and what other vehicles
would have emitted.

All reports aggregate trips first; windows and joins work on the results, whose
size is bounded by the calendar, the zones or the factor sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcarbon.functions.columns import as_col, epoch_seconds, hour_start, lenient_number, trip_co2_kgs
from fleetcarbon.operators.facts import time_window
from fleetcarbon.schema import FLEETS

_HOUR = 3_600_000_000  # microseconds


def _micros(ts: Column | str) -> Column:
    """Microseconds since 0001-01-01 of a wall-clock timestamp."""
    fraction = (F.extract(F.lit("SECOND"), as_col(ts)) * 1_000_000).cast("bigint") % 1_000_000
    return epoch_seconds(ts) * 1_000_000 + fraction


def hourly_inventory(fact: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet and clock hour, each trip's CO2 spread over the
    hours it ran in by the time spent in each.

    A trip without a dropoff or a duration belongs to its pickup hour.  Clean
    trips last a day at most, so none is in more than 25 hours.
    """
    trips = fact.select("taxi_type", "trip_co2_kgs", _micros("pickup_ts").alias("start"),
                        F.greatest(_micros("pickup_ts"), _micros("dropoff_ts")).alias("end"))
    # "div" divides whole numbers; as doubles, these would lose microseconds.
    first = F.expr(f"start div {_HOUR}")
    last = F.greatest(first, F.expr(f"(end - 1) div {_HOUR}"))
    inside = F.least("end", (F.col("hour") + 1) * _HOUR) - F.greatest("start", F.col("hour") * _HOUR)
    share = F.when(F.col("end") > F.col("start"), inside / (F.col("end") - F.col("start"))).otherwise(1.0)
    return (trips.withColumn("hour", F.explode(F.sequence(first, last)))
            .groupBy("taxi_type", "hour").agg(F.count(F.lit(1)).alias("n_trips"), F.sum(F.col("trip_co2_kgs") * share).alias("co2_kg"))
            .select("taxi_type", hour_start("hour").alias("hour"), "n_trips", "co2_kg"))


def monthly_trend(totals: DataFrame, months: DataFrame, listing: DataFrame) -> DataFrame:
    """Monthly CO2 per fleet beside that of a year ago and of twelve months.

    ``totals`` are the monthly totals, ``months`` the fleets and months to
    report on.  Comparisons are NULL where a month they need has no readable
    file, since its total then is that of stray rows in other files.
    """
    delivered = listing.where("readable").select("fleet", F.col("data_month").alias("month"), F.lit(True).alias("has_file")).distinct()
    rows = months.join(delivered, ["fleet", "month"], "left").select(
        F.upper("fleet").alias("taxi_type"), F.col("month").cast("timestamp_ntz").alias("month"), F.coalesce("has_file", F.lit(False)).alias("has_file"))
    by_month = Window.partitionBy("taxi_type").orderBy("month")
    year = by_month.rowsBetween(-11, 0)
    total = F.coalesce("total_co2_kg", F.lit(0.0))
    year_ago = F.when(F.lag("has_file", 12).over(by_month), F.lag("total_co2_kg", 12).over(by_month))
    return rows.join(totals, ["taxi_type", "month"], "left").withColumn("total_co2_kg", total).select(
        "taxi_type", "month", "total_co2_kg", "has_file",
        F.when(F.col("has_file") & (year_ago != 0), F.try_divide("total_co2_kg", year_ago)).alias("ratio_to_year_ago"),
        F.when(F.count_if("has_file").over(year) == 12, F.sum("total_co2_kg").over(year)).alias("twelve_month_co2_kg"))


def half_co2_routes(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """The fewest routes (pickup zone to dropoff zone) that cause half of each
    fleet's CO2, with the share of all routes at least as long in total.

    A fleet has one factor, so miles order routes by CO2.  They are compared in
    whole thousandths; routes that tie are returned or left out together.
    """
    factor = lookup.select(F.upper("taxi_type").alias("taxi_type"), "co2_grams_per_mile")
    trips = time_window(clean).dropna(subset=["PULocationID", "DOLocationID", "trip_distance"])
    routes = (trips.groupBy(F.upper("fleet").alias("taxi_type"), "PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("trip_distance").alias("_distance"))
              .join(F.broadcast(factor), "taxi_type")
              .withColumn("total_co2_kg", trip_co2_kgs("_distance", "co2_grams_per_mile"))
              .withColumn("_miles", F.round(F.col("_distance") * 1000).cast("bigint")))
    fleet = Window.partitionBy("taxi_type")
    longest_first = fleet.orderBy(F.desc("_miles"))
    longer = F.coalesce(F.sum("_miles").over(longest_first.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upto = longest_first.rangeBetween(Window.unboundedPreceding, 0)
    return (routes.withColumns({"_longer": longer, "_all": F.sum("_miles").over(fleet),
                                "cumulative_share": F.try_divide(F.sum("total_co2_kg").over(upto), F.sum("total_co2_kg").over(fleet))})
            .where(F.col("_longer") * 2 < F.col("_all"))
            .select("taxi_type", "PULocationID", "DOLocationID", "n_trips", "total_co2_kg", "cumulative_share"))


def vehicle_scenarios(fact: DataFrame, sheet: DataFrame) -> DataFrame:
    """Each fleet's yearly CO2, beside what it would be if all trips had used
    one vehicle of the factor sheet, for every vehicle.

    Vehicles are told apart by name without case and outer white space; a
    vehicle's factor is the mean of its lines that hold a number.
    """
    name = F.lower(F.regexp_replace("vehicle_type", r"^\s+|\s+$", ""))
    vehicles = (sheet.select(name.alias("vehicle"), lenient_number("co2_grams_per_mile").alias("factor"))
                .where("vehicle <> '' and factor is not null")
                .groupBy("vehicle").agg(F.avg("factor").alias("co2_grams_per_mile"))
                .withColumn("taxi_type", F.explode(F.array(*[F.lit(f.label) for f in FLEETS]))))
    years = fact.groupBy("taxi_type", F.year("pickup_ts").alias("year")).agg(
        F.sum("trip_co2_kgs").alias("actual_co2_kg"), F.sum("trip_distance").alias("_miles"))
    return years.join(vehicles, "taxi_type").select(
        "taxi_type", "year", "vehicle", "co2_grams_per_mile", "actual_co2_kg",
        trip_co2_kgs("_miles", "co2_grams_per_mile").alias("scenario_co2_kg"))
