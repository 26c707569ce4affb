"""Texts whose word n-grams overlap: a Jaccard join by MinHash banding.

1. Every text becomes a set of n-gram hashes.  Equal sets are one class, which
   is compared once however many copies it has.
2. A class gets a MinHash signature, cut into bands.  Classes that agree in a
   whole band meet in a bucket.  Bands and rows are chosen so that a pair at the
   threshold meets with the wanted probability.
3. Buckets with the same members are compared once.  Large ones are cut into
   parts of one row each, and each pair of parts is compared on its own.
4. Within a task the full n-gram sets decide.  A task returns one row per class
   with a partner: how many documents it is linked to there, and the smallest
   document of its linked group.  Pairs are never written out.
5. Linked groups that share a class are merged over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.words import mix, ngrams, text_blocks
from fleetcarbon.operators.joins import with_keys
from fleetcarbon.session import checkpoint_root

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
HASHES = 128

# A part of a bucket holds about so many classes, and n-grams, at most.
PART_CLASSES = 256
PART_NGRAMS = 1_000_000


@cache
def choose_bands(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most rows, and so the fewest chance meetings,
    with which ``hashes`` values find a pair at ``threshold`` with probability
    ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    raise ValueError("too few hashes for this recall")


@cache
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    flips, factors = random.integers(0, 2**32, (2, n), dtype=np.uint32)
    return flips[:, None], factors[:, None] | np.uint32(1)


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text.  A text of fewer than ``n`` words
    has one n-gram, all of its words; one without words has none."""
    for block in text_blocks(texts):
        starts, ends = block.words()
        words, rows = block.span_hashes(starts, ends), block.row_of(starts)
        grams, first = ngrams(words, rows, n)
        word_at = np.searchsorted(rows, np.arange(len(block) + 1))
        gram_at = np.searchsorted(first, word_at)
        for i in range(len(block)):
            own = words[word_at[i]:word_at[i + 1]]
            if 0 < len(own) < n:
                yield ngrams(own, np.zeros(len(own), np.int64), len(own))[0]
            else:
                found = np.sort(grams[gram_at[i]:gram_at[i + 1]])
                yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]


def _set_key(grams: np.ndarray) -> bytes:
    """128 bits that equal sets, and no others, share."""
    return np.array([grams.sum(), (grams * grams).sum()], np.uint64).tobytes()


def _half(grams: np.ndarray) -> np.ndarray:
    """The upper 32 bits of a set's hashes, which halve what is shuffled.  Two
    different n-grams of a pair of 600-word texts coincide once in 10,000 pairs,
    and then change the similarity by a thousandth."""
    return np.unique((grams >> np.uint64(32)).astype(np.uint32))


def _band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    flips, factors = _permutations(bands * rows)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(bands * rows, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 1024):
        permuted = values[start:start + 1024] ^ flips
        permuted *= factors
        np.minimum(lowest, permuted.min(axis=1), out=lowest)
    places = mix(np.arange(1, rows + 1, dtype=np.uint64))
    return mix((lowest.reshape(bands, rows) * places).sum(axis=1)).view(np.int64)


def _shared(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``one`` shares with each set of ``two``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.cumsum(np.diff(grams, prepend=grams[:1]) != 0)
    several = np.bincount(column)[column] > 1  # what one set alone holds is shared by none
    owner, column = owner[several], np.unique(column[several], return_inverse=True)[1]
    counts = np.zeros((len(one), len(two)))
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        own = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((len(sets), int(column[own][-1]) - start + 1), np.float32)
        holds[owner[own], column[own] - start] = 1
        counts += holds[one] @ holds[two].T
    return counts


def _compare(part: pa.Table, threshold: float) -> pa.Table:
    """The links between the classes of one part of a bucket, or between those
    of two parts."""
    packed = part["classes"].combine_chunks()
    side = np.repeat(part["side"].to_numpy(), pc.list_value_length(packed).to_numpy())
    classes = pa.Table.from_struct_array(packed.flatten())
    _, first = np.unique([k.hex() for k in classes["key"].to_pylist()], return_index=True)
    side, classes = side[first], classes.take(pa.array(first))
    ids, copies = classes["id"].to_numpy(), classes["copies"].to_numpy()
    sets = [np.frombuffer(g, np.uint32) for g in classes["grams"].to_pylist()]
    bands = np.stack([np.frombuffer(b, np.int64) for b in classes["bands"].to_pylist()])
    within = part["low"][0] == part["high"][0]
    one, two = (np.arange(len(ids)),) * 2 if within else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    sizes, shared = np.array([len(s) for s in sets]), _shared(sets, one, two)
    # The tolerance is for rounding: unions are whole numbers.
    linked = shared + 1e-6 >= threshold * (sizes[one][:, None] + sizes[two][None, :] - shared)
    if within:
        np.fill_diagonal(linked, False)
    # A pair may meet in several buckets; it counts in the first band it agrees in.
    earlier = np.zeros_like(linked)
    for band in range(part["band"][0].as_py()):
        earlier |= bands[one, band][:, None] == bands[two, band][None, :]
    counted = (linked & ~earlier).astype(np.int64)
    links = np.zeros(len(ids), np.int64)
    links[one] += counted @ copies[two]
    if not within:
        links[two] += counted.T @ copies[one]
    # The smallest document that links lead to.
    group = ids.copy()
    while True:
        before = group.copy()
        for a, b, link in ((one, two, linked), (two, one, linked.T)):
            near = np.where(link, group[b][None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            group[a] = np.minimum(group[a], near)
        if (group == before).all():
            break
    has = np.zeros(len(ids), bool)
    has[one] |= linked.any(axis=1)
    has[two] |= linked.any(axis=0)
    return pa.table({"id": ids[has], "links": links[has], "nearest": group[has]})


def _merged_groups(edges: DataFrame) -> DataFrame:
    """(id, group): the smallest id that each id of ``edges`` (id, nearest) is
    connected with.  Ids in no edge are left out.

    Every round hangs an id's neighbours on the smallest among them, first the
    larger ones, then the smaller; the rounds grow with the logarithm of the
    longest chain.
    """
    edges = edges.select(F.greatest("id", "nearest").alias("a"), F.least("id", "nearest").alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = (larger.join(smallest, "a").where("b > m").select("b", "m").union(smallest)).toDF("a", "b").distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
        seen = state


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM_WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of ``n`` successive words have a Jaccard
    similarity of at least ``threshold``.  ``class_id`` is the smallest key that
    links lead to, directly or over other texts; ``n_links`` counts the other
    documents linked directly, copies included.  Keys are whole numbers.

    A null text or one without words is linked to nothing; a text of fewer than
    ``n`` words only to texts of the same words.  Rows that repeat a key count as
    documents of the same class.
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, sizes, signatures = batch["id"], [], [], []
            for grams in _ngram_sets(batch["text"], n):
                keys.append(_set_key(grams) if len(grams) else None)
                sizes.append(len(grams))
                signatures.append(_band_hashes(grams, bands, rows).tobytes() if len(grams) else None)
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                                             names=["id", "key", "size", "bands"])

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = list(_ngram_sets(batch["text"].slice(start, 500), n))
                yield pa.RecordBatch.from_pydict({"key": pa.array([_set_key(s) for s in sets], pa.binary()), "grams": pa.array([_half(s).tobytes() for s in sets], pa.binary())})

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = texts.mapInArrow(sign, "id bigint, key binary, size bigint, bands binary").checkpoint()
    classes = (signed.where("key is not null").groupBy("key", "size", "bands")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())

    places = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.substring("bands", b * 8 + 1, F.lit(8))))
    met = classes.select("key", "size", places.alias("band", "value"))
    # Of the buckets with the same members, the one of the first band stays.
    member = F.xxhash64("key")
    buckets = (met.groupBy("band", "value")
               .agg(F.count("*").alias("members"), F.sum("size").alias("grams"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y"))
               .where("members > 1").groupBy("members", "grams", "x", "y").agg(F.min(F.struct("band", "value")).alias("bucket"))
               .select("bucket.*", F.ceil(F.greatest(F.col("members") / PART_CLASSES, F.col("grams") / PART_NGRAMS)).cast("int").alias("parts")))
    members = met.join(buckets, ["band", "value"]).select(
        "band", "value", "parts", F.pmod(F.xxhash64("key", F.lit(2)), F.col("parts")).cast("int").alias("part"), "key").checkpoint()

    wanted = classes.join(members.select("key").distinct(), "key", "left_semi")
    sets = (with_keys(texts, wanted.select("id").distinct(), "id")
            .mapInArrow(collect_sets, "key binary, grams binary"))
    full = members.join(wanted.drop("size"), "key").join(sets, "key")
    packed = (full.groupBy("band", "value", "parts", "part").agg(F.collect_list(F.struct("id", "copies", "key", "grams", "bands")).alias("classes"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    meetings = packed.select("band", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                             (F.col("part") > F.col("other")).cast("int").alias("side"), "classes")
    found = (meetings.groupBy("band", "value", "low", "high")
             .applyInArrow(lambda part: _compare(part, threshold), "id bigint, links bigint, nearest bigint").checkpoint())

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = _merged_groups(found.select("id", "nearest"))
    linked = links.join(groups, "id", "left").select(F.col("id").alias("class"), "links", F.coalesce("group", "id").alias("group"))
    named = classes.join(linked, F.col("id") == F.col("class"), "left").select(
        "key", F.coalesce("group", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("id", "key").join(named, "key", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
