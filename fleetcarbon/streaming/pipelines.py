"""Streaming ingest, cleaning, monthly totals and rejection counts.

The stream is the names of trip files as they land, a bounded number per
micro-batch.  The files of a micro-batch are read together as far as their
columns and types are the same, and conformed against the delivery listing, so
they need no common schema beforehand.  Rows of unlisted files never enter.
There is no month replacement here: a redelivered month appears once per
delivery.

What a micro-batch adds is a partition of the output table under its number.
After a restart, Spark does a micro-batch that was cut off anew with the same
files, and it overwrites its own partition, so every file counts exactly once.
Running totals work alike: each micro-batch stores the totals of the one before
plus its own, and the last partition is the result.  No lateness bound drops
rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.operators import cleaning, facts, factors, reports
from fleetcarbon.schema import FACT_COLUMNS, FLEETS, RAW_COLUMNS, Fleet
from fleetcarbon.session import workspace
from fleetcarbon.sources import landing, sinks, tables

log = logging.getLogger("fleetcarbon")

FILES_PER_TRIGGER = 16
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
UNREADABLE_SCHEMA = "file string, error string, batch_id bigint"
BATCH = ("batch_id",)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output: the table
    ``rows`` and the files left out, ``unreadable``."""
    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> "StreamPaths":
        base = workspace(spark, job)
        return StreamPaths(f"{base}/checkpoint", f"{base}/output")


def _fleet_of(file: str) -> Fleet:
    """The fleet whose table the file is, or is a part of."""
    return max(FLEETS, key=lambda f: file.rfind(f"/{f.table}"))


def take_landed_files(spark: SparkSession, d: str, paths: StreamPaths, keep: Callable[[DataFrame], DataFrame],
                      total: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Take in the files landed in ``d`` since the last run, and return what
    ``keep`` makes of the conformed rows of every file so far.

    With ``total``, which sums up such rows under the same columns, only the
    running totals are stored and returned.  A file that can't be opened is
    logged and left out; it is taken in when delivered again under a new name.
    """
    catalog = landing.delivery_catalog(tables.read_listing(spark, d))

    def kept(rows: DataFrame, fleet: Fleet) -> DataFrame:
        return keep(landing.conform_fleet(rows, fleet, catalog, keep=()))

    first = FLEETS[0]
    nothing = kept(spark.createDataFrame([], f"{first.pickup_col} timestamp_ntz, {first.dropoff_col} timestamp_ntz, source_file string"), first)
    nothing = nothing.withColumn("batch_id", F.lit(0).cast("bigint"))

    def stored() -> DataFrame:
        return sinks.read_stored(spark, f"{paths.output}/rows", nothing.schema)

    def last_totals(batches: DataFrame) -> DataFrame:
        last = batches.agg(F.max("batch_id")).first()[0]
        return batches.where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def take(batch: DataFrame, batch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]  # FILES_PER_TRIGGER names at most
        alike, unreadable = landing.files_by_schema(spark, files, _fleet_of)
        rows = nothing.drop("batch_id")
        for (fleet, schema), names in alike.items():
            rows = rows.unionByName(kept(spark.read.schema(schema).parquet(*names), fleet))
        if total:
            rows = total(rows.unionByName(last_totals(stored().where(F.col("batch_id") < batch_id))))
        sinks.overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{paths.output}/rows", BATCH)
        for file, error in unreadable.items():
            log.warning("skipped unreadable file %s: %s", file, error)
        if unreadable:
            entries = spark.createDataFrame([(*entry, batch_id) for entry in unreadable.items()], UNREADABLE_SCHEMA)
            sinks.overwrite_partitions(entries.coalesce(1), f"{paths.output}/unreadable", BATCH)

    # A landed table may be one file or a folder of part files.
    names = ",".join(f"{f.table}*.parquet" for f in FLEETS)
    (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.parquet")
     .option("maxFilesPerTrigger", FILES_PER_TRIGGER).load(f"{d.rstrip('/')}/{{{names}}}").select("path")
     .writeStream.foreachBatch(take).option("checkpointLocation", paths.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return last_totals(stored()) if total else stored().drop("batch_id")


def unreadable_files(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The landed files that could not be opened, each with its ``error``."""
    return sinks.read_stored(spark, f"{paths.output}/unreadable", UNREADABLE_SCHEMA)


def report_unreadable(listing: DataFrame, path: str) -> None:
    """Write the files that the listing calls unreadable."""
    bad = listing.where(~F.col("readable")).select("file_name", "fleet", "data_month", "delivered_at")
    sinks.write_table(bad, path)
    for r in sinks.read_path(listing.sparkSession, path).collect():
        log.warning("skipped unreadable delivery %s", r["file_name"])


# ---------------------------------------------------------------- jobs

def raw_ingest(spark: SparkSession, d: str, paths: StreamPaths | None = None) -> DataFrame:
    """Ingest landed trip files into the raw table, exactly once per row."""
    paths = paths or StreamPaths.fresh(spark, "streaming_raw_ingest")
    report_unreadable(tables.read_listing(spark, d), f"{workspace(spark, 'streaming_raw_ingest_report')}/unreadable_files")
    return take_landed_files(spark, d, paths, lambda rows: rows.select(*RAW_COLUMNS))


def _enriched(spark: SparkSession, d: str) -> Callable[[DataFrame], DataFrame]:
    lookup = factors.emission_factors(tables.read_factor_sheet(spark, d))
    return lambda rows: facts.build_fact(cleaning.clean_trips(rows), lookup).select(*FACT_COLUMNS)


def clean_append(spark: SparkSession, d: str, paths: StreamPaths | None = None) -> DataFrame:
    """Clean, stage and enrich landed rows continuously into the fact table."""
    return take_landed_files(spark, d, paths or StreamPaths.fresh(spark, "streaming_clean_append"), _enriched(spark, d))


def monthly_totals(spark: SparkSession, d: str, paths: StreamPaths | None = None) -> DataFrame:
    """Trips and CO2 per fleet and pickup month over the landed rows."""
    enriched = _enriched(spark, d)

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("taxi_type", "month").agg(
            F.sum("n_trips").alias("n_trips"), F.sum("total_co2_kg").alias("total_co2_kg"))

    return take_landed_files(spark, d, paths or StreamPaths.fresh(spark, "streaming_monthly_totals"),
                             lambda rows: reports.monthly_counts_and_totals(enriched(rows)), total)


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Rejection funnel steps from (fleet, rule, n) counts, rule NULL for
    kept rows: a start step, then each rule in order with its removals."""
    aggs = [F.sum("n").alias("_start")] + [
        F.sum(F.when(F.col("rule") == r.name, F.col("n")).otherwise(F.lit(0))).alias(f"_r{i}")
        for i, r in enumerate(cleaning.RULES, 1)]
    per_fleet = counts.groupBy("fleet").agg(*aggs)
    steps = [F.struct(F.lit(0).alias("step_no"), F.lit("start").alias("step"),
                      F.lit(0).cast("bigint").alias("removed"), F.col("_start").alias("remaining"))]
    remaining = F.col("_start")
    for i, r in enumerate(cleaning.RULES, 1):
        remaining = remaining - F.col(f"_r{i}")
        steps.append(F.struct(F.lit(i).alias("step_no"), F.lit(r.name).alias("step"),
                              F.col(f"_r{i}").alias("removed"), remaining.alias("remaining")))
    return per_fleet.select("fleet", F.inline(F.array(*steps))).select(
        "fleet", F.col("step_no").cast("int"), "step", F.col("removed").cast("bigint"),
        F.col("remaining").cast("bigint"))


def rejection_funnel(spark: SparkSession, d: str, paths: StreamPaths | None = None) -> DataFrame:
    """Running per-rule rejection counts over the landed rows."""
    def counts(rows: DataFrame) -> DataFrame:
        return (rows.select("fleet", cleaning.first_failing_rule().alias("rule"))
                .groupBy("fleet", "rule").agg(F.count(F.lit(1)).alias("n")))

    def total(counted: DataFrame) -> DataFrame:
        return counted.groupBy("fleet", "rule").agg(F.sum("n").alias("n"))

    return funnel_from_counts(take_landed_files(
        spark, d, paths or StreamPaths.fresh(spark, "streaming_rejection_funnel"), counts, total))
