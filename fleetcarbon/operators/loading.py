"""Replaying deliveries: month replacement, resumes, partition overwrites.

The load applies a fleet's readable files in delivery order.  A file first
removes the stored rows of its fleet whose pickup lies in the file's month,
then appends all of its rows (including rows dated in other months).  So a
row survives unless a file of its fleet delivered later is for the row's
pickup month; rows with a NULL pickup always survive.

Rather than replaying files one at a time, the replay is one narrow pass:
each row carries its file's position (``load_seq``), and a broadcast lookup
of the last position per (fleet, month) decides survival.  No shuffle, no
per-file loop, and every file of every month is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcarbon.operators.joins import bounded_broadcast, fits_broadcast
from fleetcarbon.schema import FLEETS, PICKUP, RAW_COLUMNS
from fleetcarbon.sources import landing, tables


def pickup_month(ts: Column | str = PICKUP) -> Column:
    """First day (date) of the pickup's calendar month."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def month_last_delivery(catalog: DataFrame) -> DataFrame:
    """Per fleet and data month, the replay position of its last file."""
    return catalog.groupBy("fleet", "data_month").agg(F.max("load_seq").alias("last_seq"))


def survival_flag(rows: DataFrame, replacing_files: DataFrame) -> DataFrame:
    """``rows`` plus ``kept``: whether the row survives the replay.

    ``rows`` carries ``fleet``, ``pickup_datetime`` and ``load_seq``;
    ``replacing_files`` are the catalog rows (``fleet``, ``data_month``,
    ``load_seq``) whose month replacement applies to them.  A row is erased
    when a replacing file of its fleet with a larger ``load_seq`` is for its
    pickup month.  The lookup has one row per fleet and calendar month, however
    many files there are, so it is always broadcast.
    """
    last = month_last_delivery(replacing_files).select(
        F.col("fleet").alias("_r_fleet"), F.col("data_month").alias("_r_month"), "last_seq")
    cond = (F.col("fleet") == F.col("_r_fleet")) & (pickup_month() == F.col("_r_month"))
    joined = rows.join(F.broadcast(last), cond, "left")
    kept = F.col("last_seq").isNull() | (F.col("last_seq") <= F.col("load_seq"))
    return joined.withColumn("kept", kept).drop("_r_fleet", "_r_month", "last_seq")


def survivors(rows: DataFrame, replacing_files: DataFrame) -> DataFrame:
    """Rows not erased by a later replacement (see :func:`survival_flag`)."""
    return survival_flag(rows, replacing_files).where(F.col("kept")).drop("kept")


def trips_by_fleet(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {f.name: tables.read_trips(spark, base_dir, f) for f in FLEETS}


def catalog_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.delivery_catalog(tables.read_listing(spark, base_dir))


def conformed_rows(spark: SparkSession, base_dir: str, catalog: DataFrame | None = None,
                   keep: tuple[str, ...] = ("load_seq", "data_month"), small: bool | None = None) -> DataFrame:
    """Conformed rows of every readable delivered file, no replacement."""
    catalog = catalog if catalog is not None else catalog_of(spark, base_dir)
    return landing.conform_all(trips_by_fleet(spark, base_dir), catalog, keep, small)


def loaded_rows(spark: SparkSession, base_dir: str, keep_seq: bool = False) -> DataFrame:
    """The raw tables after replaying every readable delivery (the loaded rows).

    The delivery list is size-checked once; every lookup derived from it
    (per-fleet file flags, last delivery per month) is then broadcast.
    """
    catalog = catalog_of(spark, base_dir)
    small = fits_broadcast(catalog)
    rows = survivors(conformed_rows(spark, base_dir, catalog, small=small), catalog)
    return rows.select(*RAW_COLUMNS, *(["load_seq"] if keep_seq else []))


def month_range(catalog: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Catalog rows whose data month lies in [first_month, last_month] (YYYY-MM)."""
    lo = F.to_date(F.lit(f"{first_month}-01"))
    hi = F.to_date(F.lit(f"{last_month}-01"))
    return catalog.where((F.col("data_month") >= lo) & (F.col("data_month") <= hi))


def month_range_rows(spark: SparkSession, base_dir: str, first_month: str = "2015-01",
                     last_month: str = "2024-12") -> DataFrame:
    """Conformed rows of the readable files for a range of months, labelled
    with ``source_month``; no replacement, so redeliveries appear each time."""
    catalog = month_range(catalog_of(spark, base_dir), first_month, last_month)
    rows = landing.conform_all(trips_by_fleet(spark, base_dir), catalog, keep=("data_month",), some_files=True)
    return rows.select(*RAW_COLUMNS, F.col("data_month").alias("source_month"))


def latest_delivery_per_month(catalog: DataFrame) -> DataFrame:
    """Per fleet and data month, the readable file delivered last (ties: the
    larger file name).  The catalog is small, so the window is cheap."""
    w = Window.partitionBy("fleet", "data_month").orderBy(F.col("delivered_at").desc(),
                                                          F.col("file_name").desc())
    return catalog.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def replay_after(base: DataFrame, batch_rows: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Apply a batch of files, in their delivery order, over an existing table.

    ``base`` rows must sort before every batch file (``load_seq`` smaller, or
    0); each batch file removes the current rows of its month, then appends.
    """
    return survivors(base.unionByName(batch_rows), batch_files)


def resumed_rows(spark: SparkSession, base_dir: str, resume: dict[str, str]) -> DataFrame:
    """A finished load, then every file from each fleet's resume month on
    applied again.  Rows a reloaded file holds for an earlier, not reloaded
    month are therefore present twice."""
    catalog = catalog_of(spark, base_dir)
    base = survivors(conformed_rows(spark, base_dir, catalog), catalog).withColumn(
        "load_seq", F.lit(0).cast("bigint"))
    chosen = None
    for f in FLEETS:
        month = resume.get(f.name)
        if month is None:
            continue
        part = catalog.where((F.col("fleet") == f.name)
                             & (F.col("data_month") >= F.to_date(F.lit(f"{month}-01"))))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return base.select(*RAW_COLUMNS)
    batch_rows = landing.conform_all(trips_by_fleet(spark, base_dir), chosen)
    return replay_after(base, batch_rows, chosen).select(*RAW_COLUMNS)


def replaced_rows(spark: SparkSession, base_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """The load of files delivered before ``cutoff``, then the later files
    applied as month replacements."""
    catalog = catalog_of(spark, base_dir)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = catalog.where(F.col("delivered_at") < at)
    after = catalog.where(F.col("delivered_at") >= at)
    conformed = conformed_rows(spark, base_dir, catalog)
    base = survivors(conformed.join(before.select(F.col("file_name").alias("source_file")),
                                    "source_file", "left_semi"), before)
    batch = conformed.join(after.select(F.col("file_name").alias("source_file")),
                           "source_file", "left_semi")
    return replay_after(base, batch, after).select(*RAW_COLUMNS)


def load_history(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per readable file, in replay order: rows its month replacement removed,
    rows it added and the fleet's row count after it.

    A row is removed by the first file after its own (in the fleet's order)
    that is for its pickup month.  Each row finds that file through a
    broadcast lookup of the sorted positions per month; counting removals
    per file is then a small aggregation.
    """
    positions = (catalog.groupBy("fleet", "data_month")
                 .agg(F.array_sort(F.collect_list("load_seq")).alias("_seqs"))
                 .select(F.col("fleet").alias("_r_fleet"), F.col("data_month").alias("_r_month"), "_seqs"))
    cond = (F.col("fleet") == F.col("_r_fleet")) & (pickup_month() == F.col("_r_month"))
    rows = conformed.join(bounded_broadcast(positions), cond, "left")
    removed = (rows.select("fleet", F.try_element_at(F.filter("_seqs", lambda s: s > F.col("load_seq")),
                                                     F.lit(1)).alias("removed_by"))
               .where(F.col("removed_by").isNotNull())
               .groupBy("fleet", "removed_by").agg(F.count(F.lit(1)).alias("n_removed")))
    added = conformed.groupBy(F.col("fleet").alias("_a_fleet"), F.col("load_seq").alias("_a_seq")).agg(
        F.count(F.lit(1)).alias("n_added"))
    removed = removed.select(F.col("fleet").alias("_d_fleet"), F.col("removed_by").alias("_d_seq"),
                             "n_removed")
    files = catalog.select("fleet", "file_name", F.col("load_seq").alias("seq"))
    hist = (files
            .join(added, (F.col("fleet") == F.col("_a_fleet")) & (F.col("seq") == F.col("_a_seq")), "left")
            .join(removed, (F.col("fleet") == F.col("_d_fleet")) & (F.col("seq") == F.col("_d_seq")), "left")
            .select("fleet", "file_name", "seq",
                    F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
                    F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added")))
    w = Window.partitionBy("fleet").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("n_after", F.sum(F.col("n_added") - F.col("n_removed")).over(w).cast("bigint"))


def reload_erasures(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per readable file: its rows, how many survive the replay, how many a
    later delivery erases."""
    flagged = survival_flag(conformed, catalog)
    per_file = (flagged.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count(F.when(F.col("kept"), F.lit(1))).alias("n_kept")))
    files = catalog.select("file_name", "fleet", "data_month")
    out = files.join(per_file, files.file_name == per_file.source_file, "left").select(
        "file_name", "fleet", "data_month",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"))
    return out.withColumn("n_erased", F.col("n_rows") - F.col("n_kept"))


def late_rows(trips_by: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Per readable file: rows, rows dated before its month, on or after the
    next month, and rows without pickup (before any replacement)."""
    parts = []
    for f in FLEETS:
        if f.name not in trips_by:
            continue
        t = trips_by[f.name].select(F.col(f.pickup_col).alias("p"), "source_file")
        files = catalog.where(F.col("fleet") == f.name).select(
            F.col("file_name").alias("_file"), F.col("data_month").alias("_month"))
        j = t.join(bounded_broadcast(files), t.source_file == files._file, "inner")
        start = F.col("_month").cast("timestamp_ntz")
        nxt = F.add_months(F.col("_month"), 1).cast("timestamp_ntz")
        parts.append(j.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("p") < start, F.lit(1))).alias("n_before"),
            F.count(F.when(F.col("p") >= nxt, F.lit(1))).alias("n_after"),
            F.count(F.when(F.col("p").isNull(), F.lit(1))).alias("n_null_pickup")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    files = catalog.select("file_name", "fleet", "data_month")
    out = files.join(counts, files.file_name == counts.source_file, "left")
    return out.select("file_name", "fleet", "data_month",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_rows", "n_before", "n_after", "n_null_pickup")])


def requested_months(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """One row per fleet and month of the requested range (first day)."""
    months = F.explode(F.sequence(F.to_date(F.lit(f"{first_month}-01")),
                                  F.to_date(F.lit(f"{last_month}-01")),
                                  F.expr("INTERVAL 1 MONTH"))).alias("month")
    fleets = spark.createDataFrame([(f.name,) for f in FLEETS], "fleet string")
    return fleets.select("fleet", months)


class NoMonthLoaded(RuntimeError):
    """Months were requested and not one of them had a readable file."""


def month_status(spark: SparkSession, listing: DataFrame, first_month: str = "2015-01", last_month: str = "2024-12") -> DataFrame:
    """Per requested fleet-month: 'loaded', 'unreadable' or 'missing', and the
    number of files delivered for it.

    Raises :class:`NoMonthLoaded` when months were requested and none has a
    readable file (checked on the listing, which is small).
    """
    wanted = requested_months(spark, first_month, last_month)
    per_month = listing.groupBy("fleet", F.col("data_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("readable"), F.lit(1))).alias("n_readable"))
    found = wanted.join(per_month, ["fleet", "month"], "left")
    if wanted.limit(1).count() > 0 and found.where(F.col("n_readable") > 0).limit(1).count() == 0:
        raise NoMonthLoaded(f"no readable file for any month {first_month}..{last_month}")
    status = (F.when(F.col("n_readable") > 0, F.lit("loaded"))
              .when(F.col("n_files") > 0, F.lit("unreadable"))
              .otherwise(F.lit("missing")))
    return found.select("fleet", "month", status.alias("status"), F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"))
