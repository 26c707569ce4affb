"""Mixing sources to target weights.

Each source's words are counted, its target share follows from the weights,
and the ratio of the two is how often each of its documents is taken: the
whole part for certain, and once more with a probability equal to the rest.

A few long documents can hold most of a source's words, and whether they are
drawn would then decide how many words it gives.  So the longest documents are
drawn first, and the shorter ones with the probability that makes up for them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcarbon.operators.joins import bounded_broadcast
from fleetcarbon.session import checkpoint_root

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Words are summed by cells of the numbers drawn, to tell what a probability gives.
# Cell i begins at (i / CELLS) squared, so small probabilities span several cells too.
CELLS = 512
# From this cell on, an edge is within 3% of any probability near it.
EXACT_CELLS = 32


def word_count(text: Column | str) -> Column:
    """Words of a text: runs of other characters than space, tab and line
    breaks.  0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sizes`` with ``weight``: the sources by name (bytewise, null last) take
    the ``weights`` in turn.  Works on one row per source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (one row per source: ``source``, ``source_size``, ``weight``)
    with ``target``, the words the mix takes of it.

    The targets share the total of all sizes by weight.  None exceeds
    ``max_repeats`` times its source's size; what that leaves over is shared
    again by weight among the others.  So every target is the smaller of its
    limit and weight x level.  With the sources in the order in which they reach
    their limits, the level is the largest of: what is left of the total when all
    sources before one are full, divided by the remaining weight.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    in_order = Window.orderBy(limit / F.col("weight"), "source")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(limit).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("_level", (F.sum("source_size").over(everything) - full_before) / weight_left)
    return (levels.withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("_level"))).drop("_level"))


def drawn_rates(classes: pd.DataFrame) -> pd.DataFrame:
    """``classes`` of one source with ``sure``, the copies each document gets,
    and ``below``: those that drew a smaller number (0 to 1) get one more.

    A row is one size class: ``size_class``, ``words`` (for each cell of numbers,
    the words of its documents), ``source_size`` and ``target``.  The first class
    is drawn at the fraction of the source's rate, each later one at what is still
    missing, divided by the words still to come.  A probability moves to the next
    edge of a cell, so that its words are known exactly; one too small for that
    stays as it is, and the words of the cell it ends in count in part.
    """
    classes = classes.sort_values("size_class", ascending=False)
    to_come, target = int(classes["source_size"].iloc[0]), classes["target"].iloc[0]
    sure = math.floor(target / to_come) if to_come else 0
    missing, below = target - sure * to_come, []
    edges = (np.arange(CELLS + 1) / CELLS) ** 2
    for words in classes["words"]:
        chance = min(max(missing / to_come, 0.0), 1.0) if to_come else 0.0
        edge = round(math.sqrt(chance) * CELLS)
        chance = float(edges[edge]) if edge >= EXACT_CELLS else chance
        below.append(chance)
        missing -= float(np.interp(chance, edges, np.concatenate([[0], np.cumsum(words)])))
        to_come -= int(np.sum(words))
    return classes.drop(columns="words").assign(sure=sure, below=below)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and
    ``repeats``, the number of copies the mix takes of the row.

    Rows without a source form a source of their own; rows without a text have
    size 0.  Draws are hashes of ``key`` and ``seed``: rows with equal keys draw
    alike, and so do reruns.  A source without any word has the target 0 and is
    taken 0 times.  Columns of these names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.drop("source_size", "target", "repeats").withColumn("size", word_count(text)).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1)).cast("int"),
        "_draw": F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))})
    cell = F.floor(F.sqrt("_draw") * CELLS).cast("int")
    drawn = (sized.groupBy(F.col(source).alias("source"), F.col("_class").alias("size_class"), F.least(cell, F.lit(CELLS - 1)).alias("_cell"))
             .agg(F.sum("size").alias("words")))
    by_number = F.map_from_entries(F.collect_list(F.struct("_cell", "words")))
    classes = (drawn.groupBy("source", "size_class").agg(by_number.alias("_words"), F.sum("words").alias("class_size"))
               .select("source", "size_class", "class_size", F.transform(
                   F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda n: F.coalesce(F.col("_words")[n], F.lit(0))).alias("words")).checkpoint())

    sizes = classes.groupBy("source").agg(F.sum("class_size").alias("source_size"))
    targets = source_targets(cycled_weights(sizes, weights), max_repeats).select(F.col("source").alias("_source"), "source_size", "target")
    schema = T.StructType([classes.schema["source"], *[T.StructField(name, kind) for name, kind in (
        ("size_class", T.IntegerType()), ("source_size", T.LongType()), ("target", T.DoubleType()), ("sure", T.IntegerType()), ("below", T.DoubleType()))]])
    rates = (classes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "class_size")
             .groupBy("source").applyInPandas(drawn_rates, schema).withColumnsRenamed({n: f"_{n}" for n in ("source", "size_class", "sure", "below")}))
    own = F.col(source).eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_size_class"))
    return (sized.join(bounded_broadcast(rates), own)
            .withColumn("repeats", F.col("_sure") + (F.col("_draw") < F.col("_below")).cast("int"))
            .drop("_source", "_size_class", "_class", "_draw", "_sure", "_below"))


def repeat_rows(docs: DataFrame, repeats: str = "repeats") -> DataFrame:
    """Each row as often as its column ``repeats`` says, without that column."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(repeats)))
    return docs.withColumn("_copy", copies).drop("_copy", repeats)
