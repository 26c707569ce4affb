"""The delivery listing and conforming delivered rows to the target schema.

Each listing row describes one delivered monthly file: its fleet, the month
it is for, when it arrived, whether it could be read and its own column
names and types.  Loads replay the readable files of a fleet in arrival
order (ties by file name); ``delivery_catalog`` numbers them.

Conforming projects a file's rows onto the fleet's 19 kept columns: a
target column is taken from the file's column of the same name ignoring
case, a column the file lacks is a typed NULL, other columns are dropped,
and doubles going to integer columns are rounded half to even.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcarbon.functions.columns import round_to_int
from fleetcarbon.operators.joins import bounded_broadcast, broadcast_if, fits_broadcast
from fleetcarbon.schema import (DROPOFF, FLEET_BY_NAME, FLEETS, KEPT_COLUMNS, PICKUP, RAW_COLUMNS, Fleet,
                                target_names)


# What Spark says of a file that is not there or no readable Parquet.
UNREADABLE = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA", "is not a Parquet file")
FOOTERS_AT_ONCE = 8
MAX_LISTED_NAMES = 1000


def _has_column_flag(name: str) -> str:
    return f"has_{name.lower()}"


def _file_has(name: str) -> Column:
    """Does the file's column list hold ``name``, ignoring case?"""
    return F.exists(F.col("column_names"), lambda x: F.lower(x) == F.lit(name.lower()))


def delivery_catalog(listing: DataFrame, readable_only: bool = True) -> DataFrame:
    """One row per delivered file with its replay position and column flags.

    ``load_seq`` is the 1-based position of a file in its fleet's delivery
    order (``delivered_at``, ties by ``file_name``), counted over readable
    files.  ``has_<column>`` tells whether the file carries each kept column.
    The listing is small (one row per file), so the window is cheap.
    """
    files = listing.where(F.col("readable")) if readable_only else listing
    order = Window.partitionBy("fleet").orderBy("delivered_at", "file_name")
    return files.select(
        "file_name",
        "fleet",
        "data_month",
        "delivered_at",
        "readable",
        F.row_number().over(order).cast("bigint").alias("load_seq"),
        *[_file_has(n).alias(_has_column_flag(n)) for n, _ in KEPT_COLUMNS],
    )


def only_files(trips: DataFrame, fleet: Fleet, catalog: DataFrame) -> DataFrame:
    """The rows of a fleet's files in ``catalog``, which is one of few files.

    The names become a literal filter, which reaches the Parquet scan: it skips
    row groups that hold other files only.  A long list is given as a range of
    names, for the match with the catalog to narrow down.
    """
    names = sorted(r["file_name"] for r in catalog.where(F.col("fleet") == fleet.name).select("file_name").collect())
    if not names:
        return trips.where(F.lit(False))
    within = trips.where(F.col("source_file").between(names[0], names[-1]))
    return within.where(F.col("source_file").isin(names)) if len(names) <= MAX_LISTED_NAMES else within


def conform_fleet(trips: DataFrame, fleet: Fleet, catalog: DataFrame,
                  keep: tuple[str, ...] = ("load_seq", "data_month"), small: bool | None = None) -> DataFrame:
    """Conformed rows of one fleet's readable files.

    ``trips`` is the fleet's trip data with a ``source_file`` column;
    ``catalog`` comes from :func:`delivery_catalog`.  Rows of files that are
    not in the catalog (unreadable or unlisted) are dropped by the inner
    match.  Catalog columns named in ``keep`` ride along.  ``small`` is the
    result of a size check of the catalog, made here when not given.
    """
    small = fits_broadcast(catalog) if small is None else small
    # The whole catalog is broadcast once and shared by every fleet's scan;
    # the fleet is part of the match key.
    files = catalog.select(
        F.col("file_name").alias("_file"), F.col("fleet").alias("_file_fleet"), *keep,
        *[_has_column_flag(n) for n, _ in KEPT_COLUMNS])
    present = {c.lower(): c for c in trips.columns}  # a file may spell Airport_fee
    match = (trips["source_file"] == files["_file"]) & (files["_file_fleet"] == F.lit(fleet.name))
    joined = trips.join(broadcast_if(files, small), match, "inner")

    def kept(name: str, dtype: T.DataType) -> Column:
        if name.lower() not in present:
            return F.lit(None).cast(dtype).alias(name)
        raw = F.col(name)
        value = round_to_int(raw) if isinstance(dtype, T.IntegerType) and isinstance(
            trips.schema[present[name.lower()]].dataType, (T.DoubleType, T.FloatType)) else raw.cast(dtype)
        return F.when(F.col(_has_column_flag(name)), value).alias(name)

    return joined.select(
        F.lit(fleet.name).alias("fleet"),
        F.col(fleet.pickup_col).cast("timestamp_ntz").alias(PICKUP),
        F.col(fleet.dropoff_col).cast("timestamp_ntz").alias(DROPOFF),
        *[kept(n, t) for n, t in KEPT_COLUMNS],
        F.col("source_file"),
        *keep,
    )


def conform_all(trips_by_fleet: dict[str, DataFrame], catalog: DataFrame,
                keep: tuple[str, ...] = ("load_seq", "data_month"), small: bool | None = None, some_files: bool = False) -> DataFrame:
    """Conformed rows of every fleet, as one bag (fleet order: yellow, green).
    ``some_files`` says that the catalog holds a part of the files only; the scan
    then skips the others."""
    small = fits_broadcast(catalog) if small is None else small
    if some_files and small:
        trips_by_fleet = {name: only_files(trips, FLEET_BY_NAME[name], catalog) for name, trips in trips_by_fleet.items()}
    parts = [conform_fleet(trips_by_fleet[f.name], f, catalog, keep, small) for f in FLEETS
             if f.name in trips_by_fleet]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _delivered_name(folder: str) -> Column:
    """The listed name of the file in ``folder`` that a row is read from."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    below = F.substring_index(path, urlsplit(folder).path.rstrip("/") + "/", -1)
    return F.regexp_extract(below, r"^.*?\.parquet", 0)


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | str:
    """The schema of a Parquet file, or why it can't be opened."""
    try:
        return spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError) as failure:
        if not any(sign in str(failure) for sign in UNREADABLE):
            raise
        return str(failure).splitlines()[0]


def files_by_schema(spark: SparkSession, paths: list[str], fleet_of: Callable[[str], Fleet]
                    ) -> tuple[dict[tuple[Fleet, T.StructType], list[str]], dict[str, str]]:
    """The files at ``paths`` that can be read together, by fleet and schema, and
    those that can't be opened, with the reason.  Meant for few files at a time."""
    alike, unreadable = defaultdict(list), {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for path, schema in zip(paths, pool.map(lambda path: _stored_schema(spark, path), paths)):
            if isinstance(schema, str):
                unreadable[path] = schema
            else:
                alike[fleet_of(path), schema].append(path)
    return dict(alike), unreadable


def find_damaged(files: DataFrame, folder: str) -> set[str]:
    """Names of those ``files`` (rows of the listing) that can't be read from
    ``folder``, whatever the listing says: damaged, cut off or not there.

    Tasks open all footers in one pass, which reads no column.  Only files that
    seem to have no rows are then looked at one by one, to tell the empty ones.
    """
    spark, folder = files.sparkSession, folder.rstrip("/")
    names = {r["file_name"] for r in files.select("file_name").distinct().collect()}
    # No schema is asked for, so that a damaged file can't spoil the others.
    rows = (spark.read.schema("source_file string").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .option("ignoreCorruptFiles", True).parquet(folder))
    filled = {r["name"] for r in rows.select(_delivered_name(folder).alias("name")).distinct().collect()}

    def opens(name: str) -> bool:
        schema = _stored_schema(spark, f"{folder}/{name}")
        return not isinstance(schema, str) and len(schema) > 0

    doubtful = sorted(names - filled)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return {name for name, readable in zip(doubtful, pool.map(opens, doubtful)) if not readable}


def conform_delivered(files: DataFrame, folder: str, keep: tuple[str, ...] = ("load_seq", "data_month")) -> DataFrame:
    """Conformed rows of the readable ones of ``files`` (rows of the listing),
    which lie in ``folder`` under their listed names.

    Files with the same columns and types are read together, others apart, so
    they need no common schema.  Only the given files are opened.  A delivered
    file may also be a folder of part files.
    """
    catalog, spark = delivery_catalog(files), files.sparkSession
    small = fits_broadcast(catalog)
    groups = (files.where("readable").groupBy("fleet", "column_names", "column_types")
              .agg(F.collect_set("file_name").alias("names")).collect())
    rows = None
    for group in groups:
        trips = spark.read.parquet(*[f"{folder.rstrip('/')}/{name}" for name in group["names"]])
        named = trips.withColumn("source_file", _delivered_name(folder))
        part = conform_fleet(named, FLEET_BY_NAME[group["fleet"]], catalog, keep, small)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def raw_projection(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


def _target_array(fleet_col: Column) -> Column:
    """The 19 target names of the row's fleet as an array."""
    expr = None
    for f in FLEETS:
        arr = F.array(*[F.lit(n) for n in target_names(f)])
        expr = F.when(fleet_col == f.name, arr) if expr is None else expr.when(fleet_col == f.name, arr)
    return expr


def schema_drift(listing: DataFrame) -> DataFrame:
    """Per delivered file: target columns it lacks, columns outside the
    target, and columns matching a target name only when case is ignored.
    Lists are sorted by code point."""
    target = _target_array(F.col("fleet"))
    names = F.col("column_names")
    missing = F.filter(target, lambda t: ~F.exists(names, lambda n: F.lower(n) == F.lower(t)))
    extra = F.filter(names, lambda n: ~F.exists(target, lambda t: F.lower(n) == F.lower(t)))
    case_mismatch = F.filter(names, lambda n: ~F.array_contains(target, n)
                             & F.exists(target, lambda t: F.lower(n) == F.lower(t)))
    return listing.select(
        "file_name", "fleet", "data_month",
        F.array_sort(missing).alias("missing_columns"),
        F.array_sort(extra).alias("extra_columns"),
        F.array_sort(case_mismatch).alias("case_mismatch"),
    )


def schema_groups(listing: DataFrame) -> DataFrame:
    """Readable files grouped by exact column names and types per fleet."""
    return (listing.where(F.col("readable"))
            .groupBy("fleet", "column_names", "column_types")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.min("data_month").alias("first_month"),
                 F.max("data_month").alias("last_month")))


def column_history(listing: DataFrame) -> DataFrame:
    """Per fleet and target column: first data month of a readable file
    carrying it (names ignoring case) and how many readable files lack it.

    The target grid comes from the fleet specs, one row per fleet and
    column, and is matched to the listing per fleet.
    """
    files = listing.where(F.col("readable"))
    rows = []
    for f in FLEETS:
        for pos, name in enumerate(target_names(f)):
            rows.append((f.name, name, pos))
    spark = listing.sparkSession
    grid = spark.createDataFrame(rows, "fleet string, column_name string, position int")
    per_file = files.select("fleet", "data_month", F.transform("column_names", F.lower).alias("lnames"))
    joined = grid.join(bounded_broadcast(per_file), "fleet", "left")
    has = F.array_contains(F.col("lnames"), F.lower(F.col("column_name")))
    return (joined.groupBy("fleet", "column_name", "position")
            .agg(F.min(F.when(has, F.col("data_month"))).alias("first_month"),
                 F.count(F.when(~has, F.lit(1))).alias("n_files_missing"))
            .drop("position"))
