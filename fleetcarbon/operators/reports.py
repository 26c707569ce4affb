"""Reports over the enriched fact.

Every report aggregates first (partial aggregation in each task, so only a
few rows per task and group cross the shuffle) and ranks afterwards, on
results that hold at most a few rows per fleet and calendar bucket.  No
report sorts or windows trip-level rows by fleet, a key with two values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcarbon.functions.columns import month_start, trip_co2_kgs, weekday_label
from fleetcarbon.operators.facts import time_window
from fleetcarbon.schema import PICKUP

# Calendar units of the heavy/light reports: unit name, fact column.
BUCKET_UNITS = (
    ("hour", "hour_of_day"),
    ("dow", "day_of_week"),
    ("woy", "week_of_year"),
    ("moy", "month_of_year"),
)
BUCKET_COLUMNS = tuple(c for _, c in BUCKET_UNITS)
UNIT_OF_COLUMN = {c: u for u, c in BUCKET_UNITS}
FLEET_LABELS = ["GREEN", "YELLOW"]


def bucket_average(core: DataFrame, bucket: str = "hour_of_day") -> DataFrame:
    """Per fleet and bucket value: trips and mean CO2 (NULLs ignored)."""
    if bucket not in BUCKET_COLUMNS:
        raise ValueError(f"bucket must be one of {BUCKET_COLUMNS}")
    return core.groupBy("taxi_type", F.col(bucket).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("trip_co2_kgs").alias("avg_co2"))


def rank_buckets(averages: DataFrame) -> DataFrame:
    """Ranks of each fleet's buckets by mean CO2, descending and ascending;
    ties share a rank, NULL means rank last both ways."""
    w = Window.partitionBy("taxi_type")
    return averages.select(
        "taxi_type", "bucket", "avg_co2",
        F.rank().over(w.orderBy(F.col("avg_co2").desc_nulls_last())).alias("r_desc"),
        F.rank().over(w.orderBy(F.col("avg_co2").asc_nulls_last())).alias("r_asc"),
    )


def _extremes(averages: DataFrame, *keys: str) -> DataFrame:
    """Heaviest and lightest bucket per ``keys``; on a tie the larger bucket
    value wins for both, and a bucket without a mean never beats one with."""
    heavy = F.max(F.struct("avg_co2", "bucket"))
    light = F.max(F.struct((-F.col("avg_co2")).alias("less"), "bucket"))
    return averages.groupBy(*keys).agg(heavy.alias("_heavy"), light.alias("_light")).select(
        *keys, F.col("_heavy.bucket").alias("heavy"), F.col("_heavy.avg_co2").alias("heavy_avg_co2"),
        F.col("_light.bucket").alias("light"), (-F.col("_light.less")).alias("light_avg_co2"))


def bucket_extremes(core: DataFrame, bucket: str = "hour_of_day") -> DataFrame:
    """Per fleet: heavy_<unit>, its mean, light_<unit>, its mean."""
    unit = UNIT_OF_COLUMN[bucket]
    ex = _extremes(bucket_average(core, bucket), "taxi_type")
    return ex.select(
        "taxi_type",
        F.col("heavy").cast("bigint").alias(f"heavy_{unit}"),
        F.col("heavy_avg_co2").alias(f"heavy_{unit}_avg_co2"),
        F.col("light").cast("bigint").alias(f"light_{unit}"),
        F.col("light_avg_co2").alias(f"light_{unit}_avg_co2"),
    )


def all_bucket_extremes(core: DataFrame) -> DataFrame:
    """Heavy and light buckets of all four calendar units in one result.

    One scan: trips are pre-aggregated to (fleet, hour, weekday, week,
    month) cells, at most a few tens of thousands, and each unit's averages
    are rolled up from those cells.  The four roll-ups share the cell
    aggregation's shuffle.
    """
    cells = core.groupBy("taxi_type", *BUCKET_COLUMNS).agg(
        F.sum("trip_co2_kgs").alias("_sum"), F.count("trip_co2_kgs").alias("_n"))
    per_unit = None
    for unit, col in BUCKET_UNITS:
        avg = (cells.groupBy("taxi_type", F.col(col).alias("bucket"))
               .agg((F.sum("_sum") / F.sum("_n")).alias("avg_co2"))
               .withColumn("unit", F.lit(unit)))
        per_unit = avg if per_unit is None else per_unit.unionByName(avg)
    ex = _extremes(per_unit, "taxi_type", "unit")
    return ex.select("taxi_type", "unit", F.col("heavy").cast("bigint"), "heavy_avg_co2",
                     F.col("light").cast("bigint"), "light_avg_co2")


def monthly_totals(core: DataFrame) -> DataFrame:
    """Total CO2 per fleet and pickup month (first instant, zone-free)."""
    return core.groupBy("taxi_type", month_start("pickup_ts").alias("month")).agg(
        F.sum("trip_co2_kgs").alias("total_co2_kg"))


def monthly_pivot(totals: DataFrame, fleets: list[str] = FLEET_LABELS) -> DataFrame:
    """One row per month, one column per fleet (NULL where it has no row)."""
    return totals.groupBy("month").pivot("taxi_type", fleets).agg(F.sum("total_co2_kg"))


def ordered_report(totals: DataFrame) -> DataFrame:
    """Monthly totals numbered in report order: month, then fleet.

    The totals hold one row per fleet and month, so numbering them in a
    single ordered window is bounded by the calendar, not by the trips.
    """
    w = Window.orderBy("month", "taxi_type")
    return totals.select(F.row_number().over(w).cast("bigint").alias("row_no"),
                         "taxi_type", "month", "total_co2_kg")


def largest_trip(core: DataFrame, fleets: list[str] = FLEET_LABELS) -> DataFrame:
    """Per fleet, the trip with the most CO2; earliest pickup on ties.

    Each task keeps one trip of its fleet, and the best of these is the
    result, so a fleet's trips are read once and never shuffled.
    """
    rows = core.where(F.col("trip_co2_kgs").isNotNull()).select(
        "taxi_type", "pickup_ts", "trip_distance", "avg_mph", "trip_co2_kgs")
    best = None
    for fleet in fleets:
        own = (rows.where(F.col("taxi_type") == fleet)
               .orderBy(F.desc("trip_co2_kgs"), "pickup_ts", "trip_distance", "avg_mph").limit(1))
        best = own if best is None else best.unionByName(own)
    return best


def day_sample(fact: DataFrame, day: str = "2015-01-01", n: int = 1000) -> DataFrame:
    """Up to ``n`` fact rows picked up on ``day``; a top-n by all columns so
    the sample is repeatable (a per-task top-n, then a merge)."""
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    end = (F.to_date(F.lit(day)) + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")
    rows = fact.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end))
    return rows.orderBy(*fact.columns).limit(n)


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def co2_quantiles(core: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of trip CO2 per fleet and month.

    The result is the value at the nearest rank, round(q * n), of each group.
    Trips are counted by value first: distances come in hundredths of a mile,
    so a month holds few distinct values however many trips it has, and the
    running count over them finds every rank.
    """
    keys = ["taxi_type", "month"]
    counts = (core.where(F.col("trip_co2_kgs").isNotNull())
              .groupBy("taxi_type", month_start("pickup_ts").alias("month"), "trip_co2_kgs")
              .agg(F.count(F.lit(1)).alias("_trips")))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_upto", F.sum("_trips").over(group.orderBy("trip_co2_kgs"))).withColumn(
        "n_trips", F.sum("_trips").over(group))

    def at_rank(q: float) -> Column:
        rank = F.greatest(F.round(F.lit(q) * F.col("n_trips")), F.lit(1.0))
        return F.min(F.when(F.col("_upto") >= rank, F.col("trip_co2_kgs")))

    return ranked.groupBy(*keys, "n_trips").agg(*[at_rank(q).alias(name) for name, q in QUANTILES])


def fleet_monthly_kpis(fact: DataFrame) -> DataFrame:
    """Trips, miles, CO2, mean speed and mean duration per fleet and month."""
    rows = time_window(fact, "pickup_ts")
    return rows.groupBy("taxi_type", month_start("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_distance").alias("total_miles"),
        F.sum("trip_co2_kgs").alias("total_co2_kg"),
        F.avg("avg_mph").alias("avg_mph"),
        F.avg("trip_duration_minutes").alias("avg_minutes"),
    )


def hour_weekday_profile(core: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet, weekday and pickup hour."""
    return core.groupBy("taxi_type", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("trip_co2_kgs").alias("total_co2_kg"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
    )


def fleet_audit(unioned: DataFrame) -> DataFrame:
    """Per upper-cased fleet: trips, and the first and last pickup year as
    January 1 timestamps; pickups outside the study window are left out."""
    rows = time_window(unioned, "pickup_ts")
    year = F.trunc(F.col("pickup_ts").cast("date"), "year").cast("timestamp_ntz")
    return rows.groupBy(F.upper("taxi_type").alias("taxi_type")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min(year).alias("first_year_seen"),
        F.max(year).alias("last_year_seen"),
    )


def weekday_labels(fact: DataFrame) -> DataFrame:
    """Each fleet's weekday numbers with three-letter names."""
    days = fact.select("taxi_type", "day_of_week").distinct()
    return days.select("taxi_type", "day_of_week", weekday_label("day_of_week").alias("label"))


def monthly_counts_and_totals(fact: DataFrame) -> DataFrame:
    """Trips and total CO2 per fleet and pickup month (the stored totals)."""
    rows = time_window(fact, "pickup_ts")
    return rows.groupBy("taxi_type", month_start("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("trip_co2_kgs").alias("total_co2_kg"))


def _rated_trips(clean: DataFrame, lookup: DataFrame, *columns: Column) -> DataFrame:
    """Clean rows of the study window, of fleets with a factor: ``taxi_type``,
    ``month`` (of pickup), ``co2`` and ``columns``."""
    factor = lookup.select(F.upper("taxi_type").alias("_key"), "co2_grams_per_mile")
    rows = time_window(clean, PICKUP).join(F.broadcast(factor), F.upper("fleet") == F.col("_key"), "inner")
    return rows.select(F.upper("fleet").alias("taxi_type"), month_start(PICKUP).alias("month"),
                       trip_co2_kgs("trip_distance", "co2_grams_per_mile").alias("co2"), *columns)


def zone_emissions(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet, pickup zone and pickup month.

    Built from clean rows, since the fact does not keep zones.  A busy zone can
    hold a large share of a fleet's trips; partial aggregation in each task
    keeps that from reaching the shuffle as more than one row per task.
    """
    rows = _rated_trips(clean, lookup, F.col("PULocationID").alias("zone"))
    return rows.groupBy("taxi_type", "zone", "month").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("co2").alias("total_co2_kg"), F.avg("co2").alias("avg_co2"))


def payment_mix(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and CO2 per fleet, month and payment type, refunds apart.

    A refund has a negative total; it counts as a trip of its own and is not
    set off against another.  Unknown payment types and totals stay NULL.
    """
    rows = _rated_trips(clean, lookup, F.col("payment_type").cast("int").alias("payment_type"),
                        (F.col("total_amount") < 0).alias("is_refund"))
    return rows.groupBy("taxi_type", "month", "payment_type", "is_refund").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("co2").alias("total_co2_kg"))


SURCHARGE_START = "2019-01-01 00:00:00"


def congestion_exposure(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips and CO2 of both fleets per month with and without a congestion
    surcharge, from 2019 on.  An unknown surcharge is a group of its own, and a
    refunded one counts as charged."""
    since = clean.where(F.col(PICKUP) >= F.lit(SURCHARGE_START).cast("timestamp_ntz"))
    rows = _rated_trips(since, lookup, (F.col("congestion_surcharge") != 0).alias("has_surcharge"))
    return rows.groupBy("month", "has_surcharge").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("co2").alias("total_co2_kg"))
