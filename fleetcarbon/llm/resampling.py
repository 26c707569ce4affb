"""Importance resampling towards a target distribution, with bit-sliced sums.

Word n-grams are hashed into buckets.  A bucket's gain is the logarithm of how
much more frequent it is in the target texts than in the documents, in whole
thousandths; a document's weight is the sum of the gains of its n-grams.
Documents are then drawn without replacement with probabilities that follow
their weights: each weight gets a Gumbel-distributed addition that depends on
the document's key alone, and the highest scores are drawn.

The sums are bit-sliced.  A document's bucket counts are kept as planes of one
bit per bucket, one plane for each binary digit, and so are the gains in two's
complement.  The digits that a plane of counts and a plane of gains have in
common are counted by AND and popcount, and weighed with a power of two.  This
gives the exact sum without multiplying any bucket.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcarbon.operators.joins import bounded_broadcast
from fleetcarbon.session import checkpoint_root

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
# Documents whose counts are held as a table of buckets at once.
ROWS_AT_ONCE = 64

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
# ASCII letters and digits, and every byte of other characters.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features_of(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of each run of 1 to ``longest`` words of a text, and its number
    of words."""
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    runs = chain(words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1)))
    return np.fromiter(map(crc32, runs), np.int64) % buckets, len(words)


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Each task sends on
    one count per bucket, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(features_of(value.as_py(), longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "features"])

    partial = docs.select(text).mapInArrow(count, "bucket bigint, features bigint")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down.  One is added to every
    count, so that empty buckets have a gain as well."""
    n, s, t = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)))) for a, b in zip(documents, target)], np.int64)


def bit_planes(values: np.ndarray, digits: int) -> np.ndarray:
    """The binary digits of ``values`` (two's complement), lowest first, each as
    bits packed into 64-bit words along the last axis."""
    planes = np.stack([np.packbits(values >> k & 1, axis=-1) for k in range(digits)])
    missing = -planes.shape[-1] % 8
    return np.pad(planes, [(0, 0)] * (planes.ndim - 1) + [(0, missing)]).view(np.uint64)


def weigh(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each row of bucket counts, the sum of counts times gains; ``gains`` are
    planes whose last one holds the signs."""
    weights = np.zeros(len(counts), np.int64)
    for k, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length() or 1)):
        for j, gain in enumerate(gains):
            shared = np.bitwise_count(plane & gain).sum(axis=-1, dtype=np.int64) << (k + j)
            weights += -shared if j == len(gains) - 1 else shared
    return weights


def importance_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1, into: str = "importance") -> DataFrame:
    """``docs`` with the column ``into``: (n_words, n_features, weight) of each
    whole text.  A null text, or one without words, has 0 in all three.  A column
    already named ``into`` is replaced."""
    buckets = len(gains)
    planes = bit_planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def score(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for start in range(0, len(texts), ROWS_AT_ONCE):
            part = [features_of(t.as_py(), longest, buckets) for t in texts[start:start + ROWS_AT_ONCE]]
            counts = np.stack([np.bincount(features, minlength=buckets) for features, _ in part])
            found[:, start:start + len(part)] = [n for _, n in part], [len(features) for features, _ in part], weigh(counts, planes)
        return pa.StructArray.from_arrays([pa.array(values) for values in found], ["n_words", "n_features", "weight"])

    return docs.withColumn(into, score(text))


def gumbel_thousandths(key: Column, seed: int) -> Column:
    """A Gumbel-distributed number in thousandths that depends on key and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(even)))


def rank_highest(scored: DataFrame, key: str, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the highest ``percent`` of all rows
    with ``eligible``, by ``score``, ties to the smaller ``key``; null for others.

    Rows are dealt out by ranges of the score and stored so.  Each range is
    numbered alone and starts where the ranges before it end.
    """
    order = [F.desc("score"), F.asc(key)]
    dealt = scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("_range").agg(F.count_if("eligible").alias("_rows"))
    upwards = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_rows").over(upwards), F.lit(0)).alias("_start"),
                           F.floor(F.sum("_rows").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    place = F.col("_start") + F.count_if("eligible").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ranked = dealt.join(bounded_broadcast(starts), "_range").withColumn("_place", place)
    return ranked.withColumn("rank", F.when(F.col("eligible") & (F.col("_place") <= F.col("_drawn")), F.col("_place"))).drop(
        "_range", "_start", "_drawn", "_place")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", longest: int = 1,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT_DRAWN, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` words so that they
    resemble the target texts.

    Returns one row per document: ``key``, n_features, weight, score, and its rank
    among those drawn (null if it was not).  Rows that repeat a key and its text
    have equal scores and take successive ranks; a null key is drawn like an empty
    one.  Other columns of ``docs`` are neither read nor returned.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key), F.col(text))
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    found = importance_weights(docs.withColumnRenamed(text, "_text"), gains, "_text", longest, "_found")
    scored = found.select(key, "_found.n_features", "_found.weight", (F.col("_found.weight") + gumbel_thousandths(F.col(key), seed)).alias("score"),
                          (F.col("_found.n_words") >= min_words).alias("eligible"))
    # Dealing rows out by ranges reads them twice, so the texts are done with before.
    return rank_highest(scored.checkpoint(), key, percent).select(key, "n_features", "weight", "score", "rank")
