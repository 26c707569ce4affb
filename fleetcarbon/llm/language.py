"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is its three
letters' vectors, each rotated by its place, multiplied element by element
(bound).  A text is the sum of its trigrams (bundled), and so is a language:
the sum of its training texts, each scaled to length 1.  A text gets the
language whose profile has the largest cosine with it.

Texts are compared in lower case; whatever is no letter counts as one gap
between words, so digits and punctuation carry no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.words import mix

UNKNOWN = "und"
DIMENSIONS = 1024
# Profiles are learned from about this many texts of a language at most.
MAX_TRAINING_TEXTS = 10_000
# Profiles are held by every task: languages x DIMENSIONS numbers.
MAX_LANGUAGES = 5_000

_GRAM_BLOCK = 4096
_PLACES = 1 << 20  # of texts, by hash
_TEXTS_AT_ONCE = 512
_FIXED_POINT = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """One +1/-1 vector per code point, the same in every process."""
    words = -(-dimensions // 64)
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(words, dtype=np.uint64) + np.uint64(1)
    bits = np.unpackbits(mix(seeds * np.uint64(0x9E3779B97F4A7C15)).view(np.uint8), axis=1)[:, :dimensions]
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def _gram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    places = np.stack([grams >> 42, (grams >> 21) & 0x1FFFFF, grams & 0x1FFFFF])
    letters, at = np.unique(places, return_inverse=True)
    vectors, at = _letter_vectors(letters, dimensions), at.reshape(places.shape)
    bound = np.roll(vectors, 2, axis=1)[at[0]]
    bound *= np.roll(vectors, 1, axis=1)[at[1]]
    bound *= vectors[at[2]]
    return bound.astype(np.float32)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of a gap, its first character
    body = np.where(letter, points, 0)[keep].astype(np.int64)
    padded = np.concatenate([[0], body, [0]] if body[-1] else [[0], body])
    if len(padded) < 3:
        padded = np.append(padded, 0)
    return np.unique((padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:], return_counts=True)


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The bundled vector of each text, scaled to length 1; zeros for a text
    without letters."""
    return _bundled([_grams(t or "") for t in texts], dimensions)


def _bundled(found: list[tuple[np.ndarray, np.ndarray]], dimensions: int) -> np.ndarray:
    out = np.zeros((len(found), dimensions), np.float32)
    row = np.repeat(np.arange(len(found)), [len(g) for g, _ in found])
    grams = np.concatenate([g for g, _ in found]) if found else np.zeros(0, np.int64)
    counts = np.concatenate([c for _, c in found]) if found else grams
    distinct, column = np.unique(grams, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column, counts = row[order], column[order], counts[order]
    for start in range(0, len(distinct), _GRAM_BLOCK):
        vectors = _gram_vectors(distinct[start:start + _GRAM_BLOCK], dimensions)
        own = slice(*np.searchsorted(column, [start, start + _GRAM_BLOCK]))
        weights = np.zeros((len(found), len(vectors)), np.float32)
        weights[row[own], column[own] - start] = counts[own]
        out += weights @ vectors
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, lengths, out=np.zeros_like(out), where=lengths > 0)


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
        yield batch.slice(start, _TEXTS_AT_ONCE)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = DIMENSIONS,
                   max_texts: int = MAX_TRAINING_TEXTS) -> pd.DataFrame:
    """One row per language: its name and its profile, an array of
    ``dimensions`` numbers scaled to length 1.

    Rows without a text or a language teach nothing.  Of a language with more
    than ``max_texts`` rows, a share chosen by a hash of the text is used, so
    that about ``max_texts`` remain.  The text with the smallest hash is always
    used, so no language is lost if its rows repeat a few texts.  Partial profiles are summed as whole
    numbers: the result doesn't depend on how the rows are spread.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(_PLACES))
    sizes = {r["lang"]: r for r in rows.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("first")).limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang}")
    if not sizes:
        return pd.DataFrame({"lang": [], "profile": []})
    ends = {name: max(min(1.0, max_texts / r["rows"]) * _PLACES, r["first"] + 1.0) for name, r in sizes.items()}
    sample = rows.where(place < F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[F.col("lang")])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _in_parts(batch):
                vectors = np.rint(text_vectors(part["text"].to_pylist(), dimensions) * _FIXED_POINT).astype(np.int64)
                names = np.array(part["lang"].to_pylist(), object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * dimensions, "place": np.arange(dimensions, dtype=np.int32), "value": total})

    summed = (sample.mapInArrow(bundle, "lang string, place int, value bigint")
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    profiles = []
    for name, own in summed.sort_values(["lang", "place"]).groupby("lang"):
        profile = own["value"].to_numpy(np.float64)
        profiles.append((name, profile / max(np.linalg.norm(profile), 1.0)))
    return pd.DataFrame(profiles, columns=["lang", "profile"])


def identify_language(docs: DataFrame, profiles: pd.DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the cosine (0 to 1) with that
    language's profile, and ``n_trigrams``, how many different ones the text has
    (0: no letters).  Columns of these names are replaced.

    A null text, one without any letter, and every text if no profile was
    learned get ``und`` and 0.  Of equally near languages the first by name wins.
    """
    names = np.array([*profiles["lang"], UNKNOWN], object)
    weights = np.stack([*profiles["profile"]]).astype(np.float32) if len(profiles) else np.zeros((0, DIMENSIONS), np.float32)

    @F.arrow_udf("struct<lang: string, score: double, trigrams: int>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score, trigrams = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), np.int32)
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            grams = [_grams(t or "") for t in texts.slice(start, _TEXTS_AT_ONCE).to_pylist()]
            trigrams[start:start + len(grams)] = [len(g) for g, _ in grams]
            if not len(weights):
                continue
            vectors = _bundled(grams, weights.shape[1])
            cosines, own = vectors @ weights.T, start + np.flatnonzero(vectors.any(axis=1))
            best[own], score[own] = cosines.argmax(axis=1)[own - start], cosines.max(axis=1)[own - start]
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1), pa.float64()), pa.array(trigrams)],
                                          ["lang", "score", "trigrams"])

    found = docs.drop("lang_pred", "score", "n_trigrams").withColumn("_nearest", nearest(text))
    return found.withColumns({"lang_pred": F.col("_nearest.lang"), "score": F.col("_nearest.score"), "n_trigrams": F.col("_nearest.trigrams")}).drop("_nearest")
