"""Sharding by jump consistent hashing.

A key follows a sequence of ever larger shard numbers that depends on the key
alone; with n shards it belongs to the last number below n.  No table of
shards is kept, and one more shard takes rows from all others but moves none
between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in cells of about this many rows.
CELL_ROWS = 100_000
FEWEST_JUMPS = 4
_DRAWS = 1 << 52


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``, which may be null.

    From shard b the key jumps to floor((b + 1) / r), where r is drawn evenly
    from (0, 1] by a hash of the key and b.  A jump always goes up, so there are
    fewer than ``shards`` of them, and about log(``shards``) on average.  They are
    made in stretches of doubling length until the key has reached its shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.pmod(F.xxhash64(key, at["next"]), F.lit(_DRAWS)) + 1) / F.lit(float(_DRAWS))
        up = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards).cast("bigint"))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("last"), up.alias("next"))).otherwise(at)

    def jumps(at: Column, most: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.when(at["next"] < shards, most).otherwise(F.lit(1))), at, jump)

    start = F.struct(F.lit(0).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("next"))
    stretches = [FEWEST_JUMPS << i for i in range(shards.bit_length())]
    return F.aggregate(F.array(*map(F.lit, stretches)), start, jumps, lambda at: at["last"].cast("int"))


def number_rows(placed: DataFrame, key: str, order: tuple[str, ...] = (), shard: str = "shard") -> DataFrame:
    """``placed`` with ``slot``, the row's place in its shard, from 0 without gaps.

    Rows are numbered in cells of keys by hash, within a cell by ``key`` and
    ``order``.  Each cell is numbered alone and starts where the cells before it
    end, so no task holds a whole shard.  ``slot`` is replaced if present.
    """
    shards = placed.agg(F.count("*").alias("rows"), F.max(shard).alias("last")).first()
    cells = max(1, -(-shards["rows"] // (CELL_ROWS * ((shards["last"] or 0) + 1))))
    rows = placed.drop("slot").withColumn("_cell", F.pmod(F.xxhash64(F.col(key), F.lit(-1)), F.lit(cells)))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_cell").count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    in_cell = Window.partitionBy(shard, "_cell").orderBy(key, *order)
    return (rows.withColumn("_place", F.row_number().over(in_cell) - 1).join(starts, [shard, "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_cell", "_place", "_start"))
