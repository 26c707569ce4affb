"""Exact and approximate duplicate handling of loaded rows.

Two loaded rows are the same trip when the fleet and all 19 kept columns
are equal (NULL equals NULL, NaN equals NaN); the file a row came from is
not compared.  Deduplication is opt-in: the other jobs keep repeats.

Where exact operators compare whole trips, they are hash aggregations: each
task first collapses the copies it holds, so even a trip repeated in a third of
all rows reaches the shuffle as at most one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.operators.joins import suspected_rows
from fleetcarbon.schema import TRIP_IDENTITY

DEDUP_KEY = ("fleet", *TRIP_IDENTITY)


def _fingerprint() -> Column:
    """A 64-bit hash of the trip.  A hash leaves out NULLs, so this one also
    covers which columns are NULL."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in TRIP_IDENTITY])
    return F.xxhash64(nulls, *DEDUP_KEY)


def dedup_trips(loaded: DataFrame) -> DataFrame:
    """One row per distinct trip, ``source_file`` dropped.

    Fingerprints are counted first.  Only trips whose fingerprint may be there
    more than once, by a filter of fixed size, are shuffled and compared in
    full; the others pass straight on.  ``loaded`` is read three times,
    so it should be a stored table.
    """
    trips = loaded.select(*DEDUP_KEY, _fingerprint().alias("_trip"))
    repeated = trips.groupBy("_trip").count().where("count > 1").select("_trip")
    rows, suspected = suspected_rows(trips, repeated, "_trip")
    return (rows.where(~suspected).select(*DEDUP_KEY)
            .unionByName(rows.where(suspected).select(*DEDUP_KEY).dropDuplicates(list(DEDUP_KEY))))


def duplicate_summary(loaded: DataFrame) -> DataFrame:
    """Per fleet: rows, distinct trips, repeated rows and repeated trips."""
    groups = loaded.groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.groupBy("fleet").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("_copies") > 1, F.lit(1))).alias("n_groups"),
    ).select("fleet", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
             "n_groups")


def approx_distinct_trips(loaded: DataFrame, log_buckets: int = 16) -> DataFrame:
    """Per fleet: exact rows and a HyperLogLog estimate of distinct trips.

    No shuffle of trip rows: each task keeps one fixed-size sketch per fleet of
    a 64-bit hash of the trip.  With 2^16 buckets the standard error is 0.4%.
    """
    return loaded.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_fingerprint(), log_buckets)).alias("approx_distinct"))
