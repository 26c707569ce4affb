"""Writers of the job tables (Parquet folders) and published views.

Tables are folders of Parquet files under a job's workspace.  Partitioned
tables use Hive-style folders; replacing some partitions uses dynamic
partition overwrite, so partitions a batch does not write are untouched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Upper bound on rows per written file, so a hot partition (one month may
# hold far more trips than another) is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000
# Up to so many shuffle partitions, Spark deals rows out as they come, without
# holding them in memory.
GATHERED_PARTITIONS = 200
# A task writes up to so many table partitions side by side.
OPEN_FILES = 40


def gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """``df`` with the rows of each table partition brought together, as the input
    of a partitioned write.

    A writing task keeps the files of its partitions open, and sorts its rows if
    these are many.  A task that reads a well compressed file would hold gigabytes
    for that; here large partitions are split and small ones put together, so that
    tasks get about equally little.
    """
    return df.hint("rebalance", GATHERED_PARTITIONS, *partition_by)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, tasks keep a file open for each table partition they have rows
    of, and sort only what is left when these are too many.  Encoded columns take
    a fraction of the memory that sorted rows do.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists", gather: bool = True) -> str:
    """Write a new table (by default the path must not exist yet).  Rows of a
    partitioned one are gathered first, unless ``gather`` is false."""
    if partition_by and gather:
        df = gathered(df, partition_by)
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession) if partition_by and gather else nullcontext():
        writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> str:
    """Replace only the partitions ``df`` has rows for; others stay as they are.

    A partition with no rows in ``df`` is left untouched, so an empty batch
    never clears stored data.  Jobs use it only on tables they created in
    the same run.
    """
    with unsorted_writes(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(path))
    return path


def read_path(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or no rows if none is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def within(partition_by: tuple[str, ...], values: Iterable[tuple[str, ...]]) -> Column:
    """Rows of some partitions, whose columns are strings; Spark opens no others."""
    return F.concat_ws("/", *partition_by).isin(["/".join(v) for v in sorted(values)])


def replace_partitions(rows: DataFrame, path: str, partition_by: tuple[str, ...], changed: Iterable[tuple[str, ...]],
                       gather: bool = True) -> None:
    """Make ``rows`` all there is of the partitions ``changed``; others stay.

    Partition columns are strings without ``/`` or ``,``.  ``rows`` must not read
    the table itself; they are gathered first, unless ``gather`` is false because
    they are stored by partition already.  A changed partition that was stored and has no rows now is
    overwritten with an empty file, since dynamic overwriting would leave it.
    """
    spark, written = rows.sparkSession, Observation()
    filled = F.array_join(F.collect_set(F.concat_ws("/", *partition_by)), ",").alias("filled")
    before = {tuple(r) for r in read_stored(spark, path, rows.schema).select(*partition_by).distinct().collect()}
    rows = rows.observe(written, filled)
    overwrite_partitions(gathered(rows, partition_by) if gather else rows, path, partition_by)
    emptied = before & set(changed) - {tuple(names.split("/")) for names in written.get["filled"].split(",")}
    nothing = spark.createDataFrame([], rows.drop(*partition_by).schema).coalesce(1)
    for values in sorted(emptied):
        folder = "/".join(f"{column}={value}" for column, value in zip(partition_by, values))
        write_table(nothing, f"{path}/{folder}", mode="overwrite")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# The folder behind each view that replace_table has made, by session.
_stored_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def replace_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Store ``df`` in the new folder ``path`` and let the view ``name`` refer to it.

    If this session has stored a table for that view before, its files are
    removed once the new ones are complete, so that one copy is left.  ``df`` may
    read the earlier table; results still to be computed from it can't be
    afterwards.  Tables of other runs stay.
    """
    stored = publish_view(read_path(df.sparkSession, write_table(df, path)), name)
    views = _stored_views.setdefault(df.sparkSession, {})
    earlier, views[name] = views.get(name), path
    if earlier:
        remove_folder(df.sparkSession, earlier)
    return stored
