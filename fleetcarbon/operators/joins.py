"""Size-checked broadcasting of lookup sides.

A lookup side (the delivery listing, month bounds, fleet factors) is sent to
every task only after its row count is checked against a bound.  Beyond the
bound the side is left to the planner, which shuffles both sides (and, with
adaptive execution on, may still broadcast if the runtime size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast.  The listing has one
# row per delivered file (a few hundred per decade and fleet), so this bound
# leaves room for per-day deliveries over a century.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Does ``side`` hold at most ``max_rows`` rows?  Counting stops after
    ``max_rows + 1`` rows, so the check is cheap even when it does not."""
    return side.limit(max_rows + 1).count() <= max_rows


def broadcast_if(side: DataFrame, small: bool) -> DataFrame:
    """``broadcast(side)`` when a size check passed for it (or for a table it
    was filtered or aggregated from, which bounds it), else ``side``."""
    return F.broadcast(side) if small else side


def bounded_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(side)`` if it holds at most ``max_rows`` rows, else ``side``."""
    return broadcast_if(side, fits_broadcast(side, max_rows))


# A key filter has at most so many rows of 64 bits each, whatever the keys.
FILTER_ROWS = 1 << 20


def suspected_rows(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``rows`` with the bits that a Bloom filter of ``keys`` holds for them, and
    a condition that is true for all rows whose key is there, and for few others."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int"))
    bits = keys.groupBy(place.alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.join(F.broadcast(bits), place == F.col("_place"), "left").drop("_place")
    return found, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``, a table of that column alone.

    For wide rows few of which match: a filter of fixed size goes to every task,
    and only rows that pass it are shuffled for the exact join.
    """
    found, suspected = suspected_rows(rows, keys, key)
    return found.where(suspected).drop("_bits").join(keys, key, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is not among ``keys``; like :func:`with_keys`,
    only suspected rows are shuffled, and the others pass straight on.  ``rows``
    are read twice."""
    found, suspected = suspected_rows(rows, keys, key)
    cleared, doubtful = found.where(~suspected).drop("_bits"), found.where(suspected).drop("_bits")
    return cleared.unionByName(doubtful.join(keys, key, "left_anti"))
