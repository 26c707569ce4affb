"""Jobs that write tables: load, clean, build the fact, publish reports.

Each job takes ``(spark, tables_dir)`` plus optional settings, writes its
tables under a fresh folder of the session's shared checkpoint directory
(see :func:`fleetcarbon.session.workspace`) and returns its main table read
back from storage, which also cuts the lineage of what follows.

Side outputs that only need counts (rejection funnel, not-null tests, fleet
audit) are gathered with ``DataFrame.observe`` during the pass that writes
the main table, so a job reads its input once.  Observed counts live in
the final, shuffle-free stage of the write, whose task results count once
even when tasks are retried; only sets are observed before a shuffle.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.operators import cleaning, dedup, facts, factors, loading, quality, reports
from fleetcarbon.operators.joins import bounded_broadcast
from fleetcarbon.schema import DROPOFF, FLEETS, KEPT_COLUMNS, PICKUP, RAW_COLUMNS
from fleetcarbon.session import workspace
from fleetcarbon.sources import landing, sinks, tables

log = logging.getLogger("fleetcarbon")

PARTITIONS = ("fleet", "source_month")
STORED_TRIPS = ", ".join([f"{PICKUP} timestamp_ntz", f"{DROPOFF} timestamp_ntz", *[f"{n} {t.simpleString()}" for n, t in KEPT_COLUMNS],
                          "source_file string", "fleet string", "source_month string"])

TOTALS_BY = ("taxi_type", "month")
STORED_TOTALS = "n_trips bigint, total_co2_kg double, taxi_type string, month string"


def _read_raw(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return sinks.read_path(spark, path).select(*RAW_COLUMNS, *extra)


def _lookup(spark: SparkSession, d: str) -> DataFrame:
    return factors.emission_factors(tables.read_factor_sheet(spark, d))


# ---------------------------------------------------------------- loading

def _report_months(status: DataFrame) -> None:
    """Log the requested months that can't be loaded."""
    for r in status.where("status <> 'loaded'").orderBy("fleet", "month").collect():
        log.warning("%s %s: %s (%d files)", r["fleet"], r["month"], r["status"], r["n_files"])


def load_emission_factors(spark: SparkSession, d: str) -> DataFrame:
    """Write the per-fleet factor lookup and test both columns for NULL."""
    base = workspace(spark, "load_emission_factors")
    path = sinks.write_table(_lookup(spark, d), f"{base}/vehicle_emissions")
    lookup = sinks.read_path(spark, path)
    nulls = lookup.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c)
                         for c in quality.LOOKUP_NOT_NULL]).first()
    for c in quality.LOOKUP_NOT_NULL:
        log.info("vehicle_emissions.%s not_null: %s (%d NULL)", c, "pass" if nulls[c] == 0 else "FAIL", nulls[c])
    return lookup


def load_raw_trips(spark: SparkSession, d: str,
                   first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Load the readable files delivered for a range of months into one raw
    table per fleet.

    Logs requested months that are missing or unreadable (and fails when none
    can be loaded), replays month replacements in delivery order, writes
    ``raw_<fleet>_all`` partitioned by source month and logs the raw and lookup
    row counts.  Files of other months are neither read nor replace anything.
    """
    base = workspace(spark, "load_raw_trips")
    listing = tables.read_listing(spark, d)
    _report_months(loading.month_status(spark, listing, first_month, last_month))
    catalog = landing.delivery_catalog(loading.month_range(listing, first_month, last_month))
    loaded = loading.survivors(landing.conform_all(loading.trips_by_fleet(spark, d), catalog, some_files=True), catalog)
    paths = {}
    for f in FLEETS:
        rows = loaded.where(F.col("fleet") == f.name).select(*RAW_COLUMNS, F.col("data_month").alias("source_month"))
        paths[f.name] = sinks.write_table(rows, f"{base}/raw_{f.name}_all", ("source_month",))
    lookup_path = sinks.write_table(_lookup(spark, d), f"{base}/vehicle_emissions")
    for f in FLEETS:
        log.info("raw_%s_all: %d rows", f.name, sinks.read_path(spark, paths[f.name]).count())
    log.info("vehicle_emissions: %d rows", sinks.read_path(spark, lookup_path).count())
    out_df = None
    for f in FLEETS:
        part = _read_raw(spark, paths[f.name])
        out_df = part if out_df is None else out_df.unionByName(part)
    return out_df


def tolerant_load(spark: SparkSession, d: str, first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Store the rows of every readable file for a range of months, and report
    for each fleet and month whether it was loaded, missing or unreadable.

    Rows are counted in the stored table by its partitions, from file footers.
    Fails if months were requested and none can be loaded.
    """
    table = f"{workspace(spark, 'tolerant_load')}/raw_trips"
    status = loading.month_status(spark, tables.read_listing(spark, d), first_month, last_month)
    rows = loading.month_range_rows(spark, d, first_month, last_month)
    stored = spark.read.schema(rows.schema).parquet(sinks.write_table(rows, table, PARTITIONS))
    counts = stored.groupBy("fleet", F.col("source_month").alias("month")).agg(F.count("*").alias("n_rows"))
    return status.join(bounded_broadcast(counts), ["fleet", "month"], "left").fillna(0, ["n_rows"])


def extend_raw_table(spark: SparkSession, listing: DataFrame, folder: str, table: str,
                     first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Load the files delivered for a range of months into ``table``, on top of
    what earlier runs stored there, and return all of it.

    ``folder`` holds the files under their listed names; they may differ in
    columns and types, and those of other months are not opened.  Each file
    replaces its month, in delivery order.  The table is partitioned by fleet
    and source month, and only months that lose or gain trips are written.
    Requested months without a readable file are logged.  One run at a time may
    write a table.
    """
    _report_months(loading.month_status(spark, listing, first_month, last_month))
    files = loading.month_range(listing, first_month, last_month)
    catalog = landing.delivery_catalog(files)
    stored = sinks.read_stored(spark, table, STORED_TRIPS).withColumn("load_seq", F.lit(0).cast("bigint"))
    start, end = F.lit(f"{first_month}-01").cast("date"), F.lit(f"{last_month}-01").cast("date")
    dated = (F.col(PICKUP) >= start.cast("timestamp_ntz")) & (F.col(PICKUP) < F.add_months(end, 1).cast("timestamp_ntz"))
    erased = loading.survival_flag(stored.where(dated), catalog).where(~F.col("kept"))
    # At most one per fleet and calendar month.
    changed = {tuple(r) for r in erased.select(*PARTITIONS).union(
        catalog.where("readable").select("fleet", F.col("data_month").cast("string"))).distinct().collect()}
    rows = stored.where(sinks.within(PARTITIONS, changed))
    new = landing.conform_delivered(files, folder)
    if new is not None:
        rows = rows.unionByName(new.withColumn("source_month", F.col("data_month").cast("string")).drop("data_month"))
    # A table can't be overwritten while it is read.
    staged = f"{table}-staged-{uuid.uuid4().hex}"
    sinks.write_table(loading.survivors(rows, catalog).select(*RAW_COLUMNS, "source_month"), staged, PARTITIONS)
    sinks.replace_partitions(sinks.read_stored(spark, staged, STORED_TRIPS), table, PARTITIONS, changed, gather=False)
    sinks.remove_folder(spark, staged)
    return sinks.read_stored(spark, table, STORED_TRIPS).select(*RAW_COLUMNS)


def append_batch(spark: SparkSession, d: str) -> DataFrame:
    """Append every readable file's rows, unfiltered, to the fleet's raw
    table partitioned by source month; ``load_seq`` records delivery order."""
    base = workspace(spark, "append_batch")
    catalog = loading.catalog_of(spark, d)
    rows = landing.conform_all(loading.trips_by_fleet(spark, d), catalog)
    for f in FLEETS:
        part = rows.where(F.col("fleet") == f.name).select(
            *RAW_COLUMNS, "load_seq", F.col("data_month").alias("source_month"))
        sinks.write_table(part, f"{base}/raw_{f.name}_all", ("source_month",), mode="append")
    out_df = None
    for f in FLEETS:
        part = _read_raw(spark, f"{base}/raw_{f.name}_all", ("load_seq",))
        out_df = part if out_df is None else out_df.unionByName(part)
    return out_df


def overwrite_month_partitions(spark: SparkSession, d: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Idempotent partitioned load: each (fleet, source month) partition holds
    the rows of that month's latest readable delivery.

    Deliveries up to ``cutoff`` are loaded first; later ones are then
    written with dynamic partition overwrite, which replaces only the
    partitions they hold rows for.
    """
    base = workspace(spark, "overwrite_month_partitions")
    table = f"{base}/raw_by_source_month"
    catalog = loading.catalog_of(spark, d)
    trips = loading.trips_by_fleet(spark, d)
    at = F.lit(cutoff).cast("timestamp_ntz")
    for batch in (catalog.where(F.col("delivered_at") < at), catalog.where(F.col("delivered_at") >= at)):
        winners = loading.latest_delivery_per_month(batch)
        rows = landing.conform_all(trips, winners, some_files=True).select(*RAW_COLUMNS, F.col("data_month").alias("source_month"))
        sinks.overwrite_partitions(sinks.gathered(rows, PARTITIONS), table, PARTITIONS)
    return _read_raw(spark, table, ("source_month",))


def _replace_months(spark: SparkSession, table: str, batch_files: DataFrame, batch_rows: DataFrame,
                    staging: str) -> None:
    """Apply batch files to a stored raw table as month replacements,
    rewriting only the partitions they touch.  Batch files without rows, which
    leave their month empty, are logged.

    Touched partitions are those holding rows the batch erases (pickup in a
    batch file's month) and those of the batch files' own months.  Batch
    months and touched partitions are few (bounded by fleets times months),
    so they are gathered on the driver and turned into predicates: pickup
    ranges that skip row groups when looking for erased rows, and partition
    filters that read only the touched partitions.  New contents are staged
    first, because a table cannot be overwritten while it is being read.
    """
    stored = sinks.read_path(spark, table)
    months = [tuple(r) for r in batch_files.select("fleet", "data_month").distinct().collect()]
    if not months:
        return
    erased_parts = stored.where(_pickup_in_months([(f.upper(), m) for f, m in months])).select(*PARTITIONS)
    own_parts = batch_files.select("fleet", F.col("data_month").alias("source_month"))
    touched = [tuple(r) for r in erased_parts.unionByName(own_parts).distinct().collect()]
    in_touched = None
    for fleet, month in touched:
        one = (F.col("fleet") == F.lit(fleet)) & (F.col("source_month") == F.lit(month))
        in_touched = one if in_touched is None else in_touched | one
    old = stored.where(in_touched).withColumn("load_seq", F.lit(0).cast("bigint"))
    filled = Observation()
    new = (batch_rows.observe(filled, F.array_join(F.collect_set("source_file"), "\n").alias("files"))
           .select(*RAW_COLUMNS, F.col("data_month").alias("source_month"), "load_seq"))
    result = loading.survivors(old.select(*RAW_COLUMNS, "source_month", "load_seq").unionByName(new), batch_files)
    result = result.select(*RAW_COLUMNS, "source_month")
    sinks.write_table(result, staging, PARTITIONS)
    for r in batch_files.where(~F.col("file_name").isin(filled.get["files"].split("\n"))).orderBy("fleet", "data_month").collect():
        log.warning("%s %s: %s has no rows", r["fleet"], r["data_month"], r["file_name"])
    staged = spark.read.schema(result.schema).parquet(staging)
    sinks.overwrite_partitions(sinks.gathered(staged, PARTITIONS), table, PARTITIONS)
    # Dynamic overwrite leaves a partition alone when it gets no rows; a
    # touched partition whose rows were all erased is emptied explicitly.
    refilled = {tuple(r) for r in staged.select(*PARTITIONS).distinct().collect()}
    data_columns = [c for c in RAW_COLUMNS if c not in PARTITIONS]
    for fleet, month in sorted(set(touched) - refilled):
        empty = stored.select(*data_columns).limit(0)
        sinks.write_table(empty, f"{table}/fleet={fleet}/source_month={month.isoformat()}", mode="overwrite")


def replace_month(spark: SparkSession, d: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Load deliveries before ``cutoff``, then apply later deliveries as month
    replacements, rewriting only the touched partitions."""
    base = workspace(spark, "replace_month")
    table = f"{base}/raw"
    catalog = loading.catalog_of(spark, d)
    trips = loading.trips_by_fleet(spark, d)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = catalog.where(F.col("delivered_at") < at)
    after = catalog.where(F.col("delivered_at") >= at)
    first = loading.survivors(landing.conform_all(trips, before), before)
    sinks.write_table(first.select(*RAW_COLUMNS, F.col("data_month").alias("source_month")), table, PARTITIONS)
    _replace_months(spark, table, after, landing.conform_all(trips, after, some_files=True), f"{base}/staging")
    return _read_raw(spark, table)


def resume_load(spark: SparkSession, d: str, resume: dict[str, str] | None = None) -> DataFrame:
    """Restart a load from a resume month per fleet over existing raw tables.

    The stored tables are taken to be a finished load.  Files for the resume
    month and later are applied again in delivery order, each replacing its
    month; files before it are not read.  Missing and unreadable months of
    the resumed range are reported.
    """
    resume = resume or {f.name: "2020-01" for f in FLEETS}
    base = workspace(spark, "resume_load")
    table = f"{base}/raw"
    listing = tables.read_listing(spark, d)
    catalog = landing.delivery_catalog(listing)
    trips = loading.trips_by_fleet(spark, d)
    finished = loading.survivors(landing.conform_all(trips, catalog), catalog)
    sinks.write_table(finished.select(*RAW_COLUMNS, F.col("data_month").alias("source_month")), table, PARTITIONS)
    chosen = None
    for f in FLEETS:
        if f.name not in resume:
            continue
        start = F.to_date(F.lit(f"{resume[f.name]}-01"))
        part = catalog.where((F.col("fleet") == f.name) & (F.col("data_month") >= start))
        chosen = part if chosen is None else chosen.unionByName(part)
        status = loading.month_status(spark, listing.where(F.col("fleet") == f.name), resume[f.name], "2024-12")
        _report_months(status.where(F.col("fleet") == f.name))
    if chosen is not None:
        _replace_months(spark, table, chosen, landing.conform_all(trips, chosen, some_files=True), f"{base}/staging")
    return _read_raw(spark, table)


# ---------------------------------------------------------------- cleaning

def clean_fleet_trips(spark: SparkSession, d: str) -> DataFrame:
    """Write the clean tables, the rejection funnel and the verification
    verdict; the raw rows are read, never removed.

    The funnel is observed while the clean tables are written, so the
    loaded rows are read once.
    """
    base = workspace(spark, "clean_fleet_trips")
    loaded = loading.loaded_rows(spark, d)
    first = cleaning.first_failing_rule()
    funnel_rows = []
    paths = {}
    for f in FLEETS:
        tagged = loaded.where(F.col("fleet") == f.name).withColumn("_rule", first)
        obs = Observation(f"funnel_{f.name}")
        metrics = [F.count(F.lit(1)).alias("start")] + [
            F.count(F.when(F.col("_rule") == r.name, F.lit(1))).alias(r.name) for r in cleaning.RULES]
        kept = tagged.observe(obs, *metrics).where(F.col("_rule").isNull()).select(*RAW_COLUMNS)
        paths[f.name] = sinks.write_table(kept, f"{base}/{f.name}_clean")
        got = obs.get
        remaining = got["start"]
        funnel_rows.append((f.name, 0, "start", 0, remaining))
        for i, r in enumerate(cleaning.RULES, 1):
            remaining -= got[r.name]
            funnel_rows.append((f.name, i, r.name, got[r.name], remaining))
    funnel = spark.createDataFrame(funnel_rows, "fleet string, step_no int, step string, removed bigint, remaining bigint")
    sinks.write_table(funnel, f"{base}/rejection_funnel")
    clean = None
    for f in FLEETS:
        part = sinks.read_path(spark, paths[f.name])
        clean = part if clean is None else clean.unionByName(part)
    verdict_path = sinks.write_table(cleaning.verify_clean(clean), f"{base}/verify_clean")
    for r in sinks.read_path(spark, verdict_path).collect():
        log.info("%s %s: %d violations (%s)", r["fleet"], r["check"], r["violations"],
                 "pass" if r["passed"] else "FAIL")
    return clean


def dedup_trips(spark: SparkSession, d: str) -> DataFrame:
    """Store the loaded rows and return one row per distinct trip.  Later jobs
    take repeated trips as they are unless they are given these rows."""
    path = sinks.write_table(loading.loaded_rows(spark, d), f"{workspace(spark, 'dedup_trips')}/raw_trips")
    return dedup.dedup_trips(sinks.read_path(spark, path))


def quarantine_rejected_trips(spark: SparkSession, d: str) -> DataFrame:
    """Keep rejected trips: one pass writes every loaded row into a table
    partitioned by fleet and disposition ('kept' or the first failing
    rule).  The clean tables are its 'kept' partitions, the quarantine the
    others.  Checks that kept plus quarantined equals the rows read."""
    base = workspace(spark, "quarantine_rejected_trips")
    root = f"{base}/trips_by_disposition"
    loaded = loading.loaded_rows(spark, d)
    obs = Observation("quarantine_input")
    tagged = (loaded.observe(obs, F.count(F.lit(1)).alias("rows"))
              .withColumn("rejected_by", cleaning.first_failing_rule())
              .withColumn("disposition", F.coalesce(F.col("rejected_by"), F.lit("kept"))))
    # Without a shuffle, so that a repeated task can't count its rows twice.
    sinks.write_table(tagged, root, ("fleet", "disposition"), gather=False)
    stored = sinks.read_path(spark, root)
    for f in FLEETS:
        sinks.publish_view(stored.where((F.col("fleet") == f.name) & (F.col("disposition") == "kept"))
                           .select(*RAW_COLUMNS), f"{f.name}_clean")
    quarantined = stored.where(F.col("disposition") != "kept").select(*RAW_COLUMNS, "rejected_by")
    sinks.publish_view(quarantined, "quarantined_trips")
    n_stored = stored.count()
    if n_stored != obs.get["rows"]:
        raise RuntimeError(f"kept plus quarantined rows ({n_stored}) differ from rows read ({obs.get['rows']})")
    return quarantined


# ---------------------------------------------------------------- fact

def _fleet_metric(label: str, agg, expr):
    return agg(F.when(F.col("taxi_type") == label, expr))


def build_trip_facts(spark: SparkSession, d: str,
                     sample_day: str = "2015-01-01", sample_size: int = 1000) -> DataFrame:
    """Stage, union and enrich the clean trips into the fact table.

    Publishes ``stg_yellow``, ``stg_green`` and ``fct_trips`` as views,
    writes ``fct_trips_enriched``, the not-null and accepted-value test
    results, the fleet audit and the one-day sample.  Staged not-null
    counts and the audit are observed during the fact write.
    """
    base = workspace(spark, "build_trip_facts")
    clean = cleaning.clean_trips(loading.loaded_rows(spark, d))
    staged = facts.stage_fleet(clean)
    models = {}
    for f in FLEETS:
        models[f"stg_{f.name}"] = sinks.publish_view(staged.where(F.col("taxi_type") == f.label), f"stg_{f.name}")
    staged_obs = Observation("staged_not_null")
    staged_metrics = [
        F.count(F.when((F.col("taxi_type") == f.label) & F.col(c).isNull(), F.lit(1))).alias(f"stg_{f.name}.{c}")
        for f in FLEETS for c in quality.STAGED_NOT_NULL]
    unioned = facts.union_fleets(staged.observe(staged_obs, *staged_metrics))
    sinks.publish_view(facts.union_fleets(staged), "fct_trips")
    audit_obs = Observation("fleet_audit")
    year = F.trunc(F.col("pickup_ts").cast("date"), "year").cast("timestamp_ntz")
    audit_metrics = []
    for f in FLEETS:
        audit_metrics += [_fleet_metric(f.label, F.count, F.lit(1)).alias(f"{f.label}.n"),
                          _fleet_metric(f.label, F.min, year).alias(f"{f.label}.first"),
                          _fleet_metric(f.label, F.max, year).alias(f"{f.label}.last")]
    lookup = _lookup(spark, d)
    fact = facts.enrich_trips(facts.join_emission_factor(unioned.observe(audit_obs, *audit_metrics), lookup))
    fact_path = sinks.write_table(fact, f"{base}/fct_trips_enriched")
    stored = sinks.read_path(spark, fact_path)
    sinks.publish_view(stored, "fct_trips_enriched")

    counts = staged_obs.get
    staged_rows = [(m, c, counts[f"{m}.{c}"]) for m in models for c in quality.STAGED_NOT_NULL]
    staged_nulls = spark.createDataFrame(staged_rows, "model string, column_name string, null_count bigint")
    fact_nulls = quality.null_counts(stored, "fct_trips_enriched", quality.FACT_NOT_NULL)
    lookup_nulls = quality.null_counts(lookup, "vehicle_emissions", quality.LOOKUP_NOT_NULL)
    not_null = (staged_nulls.unionByName(fact_nulls).unionByName(lookup_nulls)
                .withColumn("passed", F.col("null_count") == 0))
    sinks.write_table(not_null, f"{base}/test_not_null")
    models["fct_trips_enriched"] = stored
    sinks.write_table(quality.check_accepted_values(models), f"{base}/test_accepted_values")

    a = audit_obs.get
    audit_rows = [(f.label, a[f"{f.label}.n"], a[f"{f.label}.first"], a[f"{f.label}.last"])
                  for f in FLEETS if a[f"{f.label}.n"]]
    audit = spark.createDataFrame(audit_rows, "taxi_type string, n_trips bigint, first_year_seen timestamp_ntz, "
                                              "last_year_seen timestamp_ntz")
    sinks.write_table(audit, f"{base}/distinct_taxi_types")
    sinks.write_table(reports.day_sample(stored, sample_day, sample_size), f"{base}/fct_trips_enriched_sample")
    return stored


def fleet_audit(spark: SparkSession, d: str) -> DataFrame:
    """Write the fleet audit (trips, first and last year per fleet)."""
    base = workspace(spark, "fleet_audit")
    unioned = facts.union_fleets(facts.stage_fleet(cleaning.clean_trips(loading.loaded_rows(spark, d))))
    return sinks.read_path(spark, sinks.write_table(reports.fleet_audit(unioned), f"{base}/distinct_taxi_types"))


def day_sample(spark: SparkSession, d: str, day: str = "2015-01-01", n: int = 1000) -> DataFrame:
    """Write up to ``n`` fact rows picked up on ``day`` for inspection."""
    base = workspace(spark, "day_sample")
    fact = facts.build_fact(cleaning.clean_trips(loading.loaded_rows(spark, d)), _lookup(spark, d))
    return sinks.read_path(spark, sinks.write_table(reports.day_sample(fact, day, n),
                                                    f"{base}/fct_trips_enriched_sample"))


def materialize(spark: SparkSession, d: str, view: str = "fct_trips_enriched") -> DataFrame:
    """Store a fresh fact table and publish it, and the query behind it, as
    views; the view name then refers to this table only.

    An earlier table of the same name is replaced whole, see
    :func:`fleetcarbon.sources.sinks.replace_table`.
    """
    path = f"{workspace(spark, 'materialize')}/{view}"
    fact = facts.build_fact(cleaning.clean_trips(loading.loaded_rows(spark, d)), _lookup(spark, d))
    sinks.publish_view(fact, f"{view}_query")
    return sinks.replace_table(fact, path, view)


def data_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Write one table holding every quality check and return it."""
    base = workspace(spark, "data_quality_report")
    report = quality.quality_report(cleaning.clean_trips(loading.loaded_rows(spark, d)), _lookup(spark, d))
    return sinks.read_path(spark, sinks.write_table(report, f"{base}/data_quality_report"))


def merge_monthly_totals(spark: SparkSession, d: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Keep monthly fleet totals current after redeliveries.

    Totals are first stored from the deliveries before ``cutoff``, partitioned
    by fleet and month.  The later deliveries are applied as month replacements;
    only the months they touch - their own and the pickup months of their rows -
    are recomputed from the updated trips, and only their partitions are written.
    Months left without trips lose their totals.
    """
    base = workspace(spark, "merge_monthly_totals")
    catalog = loading.catalog_of(spark, d)
    trips = loading.trips_by_fleet(spark, d)
    lookup = _lookup(spark, d)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = catalog.where(F.col("delivered_at") < at)
    after = catalog.where(F.col("delivered_at") >= at)

    def totals_of(loaded: DataFrame) -> DataFrame:
        totals = reports.monthly_counts_and_totals(facts.build_fact(cleaning.clean_trips(loaded), lookup))
        return totals.withColumn("month", F.date_format("month", "yyyy-MM"))

    base_loaded = loading.survivors(landing.conform_all(trips, before), before)
    # One row per fleet and month.
    table = sinks.write_table(totals_of(base_loaded).coalesce(1), f"{base}/monthly_totals", TOTALS_BY)

    batch_rows = landing.conform_all(trips, after, some_files=True)
    touched = (after.select(F.upper("fleet").alias("taxi_type"), F.col("data_month").cast("timestamp_ntz").alias("month"))
               .unionByName(batch_rows.select(F.upper("fleet").alias("taxi_type"),
                                              loading.pickup_month().cast("timestamp_ntz").alias("month")))
               .where(facts.in_window("month")).distinct())
    # The touched (fleet, month) pairs are few - bounded by fleets times
    # calendar months - so they become pickup ranges that reach the Parquet
    # scan: only row groups of touched months are read again.
    pairs = [tuple(r) for r in touched.collect()]
    if pairs:
        in_touched = loading.replay_after(base_loaded, batch_rows, after).where(_pickup_in_months(pairs))
        changed = [(taxi_type, f"{month:%Y-%m}") for taxi_type, month in pairs]
        sinks.replace_partitions(totals_of(in_touched).coalesce(1), table, TOTALS_BY, changed)
    return sinks.read_stored(spark, table, STORED_TOTALS).select(
        "taxi_type", F.to_date("month", "yyyy-MM").cast("timestamp_ntz").alias("month"), "n_trips", "total_co2_kg")


def _pickup_in_months(pairs) -> Column:
    """Rows whose fleet and pickup month are one of ``pairs``, as ranges."""
    cond = None
    for taxi_type, month in pairs:
        start = F.lit(month).cast("timestamp_ntz")
        nxt = F.add_months(F.lit(month).cast("date"), 1).cast("timestamp_ntz")
        one = ((F.upper(F.col("fleet")) == F.lit(taxi_type))
               & (F.col(PICKUP) >= start) & (F.col(PICKUP) < nxt))
        cond = one if cond is None else cond | one
    return cond


def store_by_schema(listing: DataFrame, trips: dict[str, DataFrame], table: str) -> DataFrame:
    """Store each schema group's rows with only the columns its files have, in
    month order, and return the table widened to all columns: older rows read
    NULL for those added later.  A group's scan skips the files of the others."""
    spark, catalog = listing.sparkSession, landing.delivery_catalog(listing)
    for i, g in enumerate(landing.schema_groups(listing).orderBy("first_month").collect()):
        alike = listing.where((F.col("fleet") == g["fleet"]) & (F.col("column_names") == F.array(*map(F.lit, g["column_names"])))
                              & (F.col("column_types") == F.array(*map(F.lit, g["column_types"]))))
        files = catalog.join(alike.select("file_name"), "file_name", "left_semi")
        rows = landing.conform_all({g["fleet"]: trips[g["fleet"]]}, files, keep=(), some_files=True)
        held = {name.lower() for name in g["column_names"]} | {"fleet", "source_file", PICKUP, DROPOFF}
        sinks.write_table(rows.select(*[c for c in rows.columns if c.lower() in held]), f"{table}/schema_group={i}")
    return sinks.read_path(spark, table, merge_schema=True).drop("schema_group")


def evolve_schema(spark: SparkSession, d: str) -> DataFrame:
    """Store the trips in a table that gains columns as the files do, and report
    per fleet and target column when it appeared and how many readable files lack it."""
    listing = tables.read_listing(spark, d)
    widened = store_by_schema(listing, loading.trips_by_fleet(spark, d), f"{workspace(spark, 'evolve_schema')}/raw_trips")
    missing = [c for c in RAW_COLUMNS if c not in widened.columns]
    if missing:
        log.warning("stored table lacks columns no file carries: %s", missing)
    return landing.column_history(listing)


REPORTS = ("largest_trip", "bucket_extremes", "monthly_totals", "monthly_pivot", "fleet_monthly_kpis")


def publish_reports(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    """Files to reports in one call: build and store the fact once, then
    derive every report from the stored fact.

    The stored fact is read with only the columns each report needs, and
    the four calendar units' extremes come from one aggregation.  Returns
    each report read back from its table, by name.
    """
    base = workspace(spark, "publish_reports")
    fact = build_trip_facts(spark, d)
    core = facts.report_core(fact)
    totals = reports.monthly_totals(core)
    produced = {
        "largest_trip": reports.largest_trip(core),
        "bucket_extremes": reports.all_bucket_extremes(core),
        "monthly_totals": totals,
        "monthly_pivot": reports.monthly_pivot(totals),
        "fleet_monthly_kpis": reports.fleet_monthly_kpis(fact),
    }
    out = {}
    for name in REPORTS:
        out[name] = sinks.read_path(spark, sinks.write_table(produced[name], f"{base}/{name}"))
    return out
