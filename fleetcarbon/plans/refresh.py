"""Bringing stored tables up to date with newly delivered files.

A store is a folder with five tables under fixed names:

* ``raw_trips``: the loaded rows,
* ``clean_trips``: those that no cleaning rule removes,
* ``fct_trips_enriched``: the emissions fact made from them,
* ``monthly_report``: counts and CO2 per fleet and month,
* ``delivered_files``: every file taken in so far, and whether it could be read.

The trip tables are partitioned by fleet and pickup month.  A delivered file
replaces the trips of its month, so that month's partition is written from the
new files alone, without reading what is stored.  Trips that a file holds of
other months join the trips stored there.  Only partitions that gain or lose
trips are written, and everything behind the raw table is made anew for these
from the stored trips.

A run first stores its trips and last the names of its files.  If it is cut
off, the next run takes the same files in again and gives the same tables.  One
run at a time may write a store.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.operators import cleaning, facts, loading
from fleetcarbon.operators.joins import bounded_broadcast
from fleetcarbon.schema import DROPOFF, KEPT_COLUMNS, PICKUP, RAW_COLUMNS
from fleetcarbon.sources import landing, sinks

log = logging.getLogger("fleetcarbon")

PARTITIONS = ("fleet", "pickup_month")
UNDATED = "none"  # the partition of trips without a pickup
TRIP_SCHEMA = ", ".join([f"{PICKUP} timestamp_ntz", f"{DROPOFF} timestamp_ntz", *[f"{n} {t.simpleString()}" for n, t in KEPT_COLUMNS],
                         "source_file string", "fleet string", "pickup_month string"])
FILE_SCHEMA = "file_name string, fleet string, month string, damaged boolean"
REPORT_SCHEMA = "fleet string, pickup_month string, n_raw bigint, n_clean bigint, total_co2_kg double"

Months = set[tuple[str, str]]


class NothingReadable(RuntimeError):
    """New files were delivered and none of them can be read."""


def _month(at: Column | str) -> Column:
    return F.coalesce(F.date_format(at, "yyyy-MM"), F.lit(UNDATED))


def _within(months: Months) -> Column:
    return sinks.within(PARTITIONS, months)


def _months_of(rows: DataFrame) -> Months:
    return {tuple(r) for r in rows.select(*PARTITIONS).distinct().collect()}


def take_in_files(spark: SparkSession, files: DataFrame, folder: str, store: str) -> Months:
    """Apply readable ``files`` to the stored raw trips, in delivery order, and
    return the months that gained or lost trips."""
    staged, catalog = f"{store}/staged-{uuid.uuid4().hex}", landing.delivery_catalog(files)
    rows = loading.survivors(landing.conform_delivered(files, folder), catalog)
    sinks.write_table(rows.select(*RAW_COLUMNS, _month(PICKUP).alias("pickup_month")), staged, PARTITIONS)
    own = _months_of(catalog.select("fleet", _month("data_month").alias("pickup_month")))
    joined = _months_of(sinks.read_stored(spark, staged, TRIP_SCHEMA)) - own
    # Trips of these very files are there already if an earlier run was cut off.
    taken = bounded_broadcast(files.select(F.col("file_name").alias("source_file")))
    stored = sinks.read_stored(spark, f"{store}/raw_trips", TRIP_SCHEMA).where(_within(joined)).join(taken, "source_file", "left_anti")
    sinks.write_table(stored, staged, PARTITIONS, mode="append")
    sinks.replace_partitions(sinks.read_stored(spark, staged, TRIP_SCHEMA), f"{store}/raw_trips", PARTITIONS, own | joined)
    sinks.remove_folder(spark, staged)
    return own | joined


def rebuild_months(spark: SparkSession, factors: DataFrame, store: str, months: Months) -> None:
    """Make clean trips, fact and report of some months from the stored raw trips."""
    raw = sinks.read_stored(spark, f"{store}/raw_trips", TRIP_SCHEMA).where(_within(months))
    sinks.replace_partitions(cleaning.clean_trips(raw), f"{store}/clean_trips", PARTITIONS, months)
    clean = sinks.read_stored(spark, f"{store}/clean_trips", TRIP_SCHEMA).where(_within(months))
    fact = facts.build_fact(clean, factors).withColumns({"fleet": F.lower("taxi_type"), "pickup_month": _month("pickup_ts")})
    sinks.replace_partitions(fact, f"{store}/fct_trips_enriched", PARTITIONS, months)
    fact = sinks.read_stored(spark, f"{store}/fct_trips_enriched", fact.schema).where(_within(months))

    # Rows are counted from file footers, without reading a column.
    counted = raw.groupBy(*PARTITIONS).agg(F.count("*").alias("n_raw")).join(
        clean.groupBy(*PARTITIONS).agg(F.count("*").alias("n_clean")), list(PARTITIONS), "left").join(
            fact.groupBy(*PARTITIONS).agg(F.sum("trip_co2_kgs").alias("total_co2_kg")), list(PARTITIONS), "left")
    kept = sinks.read_stored(spark, f"{store}/monthly_report", REPORT_SCHEMA).where(~_within(months))
    # One row per fleet and month that has trips, so the table can be handed over.
    report = kept.unionByName(counted.fillna(0, ["n_clean"])).collect()
    sinks.write_table(spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1), f"{store}/monthly_report", mode="overwrite")


def refresh_store(spark: SparkSession, listing: DataFrame, folder: str, factors: DataFrame, store: str,
                  first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Take the files of ``listing`` that are new to ``store``, for a range of
    months, into its tables, and return the report of these months.

    ``folder`` holds the files under their listed names; ``factors`` is the CO2
    lookup per fleet.  Which files are damaged is learned by opening them.
    Missing and damaged months are logged.  Without new files nothing changes;
    if there are some and none can be read, :class:`NothingReadable` is raised.
    """
    known = sinks.read_stored(spark, f"{store}/delivered_files", FILE_SCHEMA)
    new = loading.month_range(listing, first_month, last_month).join(bounded_broadcast(known.select("file_name")), "file_name", "left_anti")
    names = [tuple(r) for r in new.select("file_name", "fleet", _month("data_month")).distinct().collect()]
    if names:
        damaged = landing.find_damaged(new, folder)
        entries = spark.createDataFrame([(*n, n[0] in damaged) for n in names], FILE_SCHEMA)
        if len(damaged) == len(names):
            raise NothingReadable(f"none of {len(names)} new files can be read")
        readable = new.drop("readable").join(bounded_broadcast(entries.where("not damaged").select("file_name")), "file_name", "left_semi")
        changed = take_in_files(spark, readable.withColumn("readable", F.lit(True)), folder, store)
        rebuild_months(spark, factors, store, changed)
        sinks.write_table(entries.coalesce(1), f"{store}/delivered_files", mode="append")
        log.info("took in %d new files, %d of them damaged; %d months changed", len(names), len(damaged), len(changed))
    report = monthly_report(spark, store, first_month, last_month)
    for r in report.where("status <> 'loaded'").orderBy("taxi_type", "month").collect():
        log.warning("%s %s: %s", r["taxi_type"], r["month"].date(), r["status"])
    return report


def monthly_report(spark: SparkSession, store: str, first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Per fleet and requested month: whether a file for it could be read
    (``loaded``), only damaged ones came (``damaged``) or none (``missing``), the
    stored trips picked up in it, and their CO2."""
    files = (sinks.read_stored(spark, f"{store}/delivered_files", FILE_SCHEMA)
             .groupBy("fleet", F.col("month").alias("pickup_month")).agg(F.bool_and("damaged").alias("damaged")))
    wanted = loading.requested_months(spark, first_month, last_month).withColumn("pickup_month", _month("month"))
    stored = sinks.read_stored(spark, f"{store}/monthly_report", REPORT_SCHEMA)
    status = F.when(F.col("damaged"), "damaged").when(~F.col("damaged"), "loaded").otherwise("missing")
    return wanted.join(files, list(PARTITIONS), "left").join(stored, list(PARTITIONS), "left").select(
        F.upper("fleet").alias("taxi_type"), F.col("month").cast("timestamp_ntz").alias("month"), status.alias("status"),
        F.coalesce("n_raw", F.lit(0)).cast("bigint").alias("n_raw"), F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"), "total_co2_kg")
