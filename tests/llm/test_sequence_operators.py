"""Subword encoding, periodic runs and importance resampling against plain
restatements, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fleetcarbon.llm import repetitions, resampling, subwords
from fleetcarbon.llm.queries import repetition_digests

ODD_TEXTS = [None, "", " ", "\n\t", "a", "a" * 5000, " " * 300 + "x", "the in er on", "<0x41></s> ▁▁x▁", "\x00\x01", "漢字 \U0001F600 é",
             "no spaces" * 400, "Same text", "Same text"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_pieces_equal_the_library(model):
    encoder, library = subwords.MergeEncoder(model), SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    rng = random.Random(11)
    texts = [t or "" for t in ODD_TEXTS]
    for letters in ("abcdefgh ", "  \t\n▁a", "thein er ion", "aaab", "éü漢字か\U0001F600 "):
        texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text), repr(text)


def test_texts_encoded_together_equal_the_library(model, monkeypatch):
    # So little is remembered that words are forgotten and met again.
    monkeypatch.setattr(subwords, "CHARS_AT_ONCE", 100)
    monkeypatch.setattr(subwords, "CACHED_RESULTS", 16)
    rng = random.Random(12)
    texts = ["".join(rng.choices(["th", "tion", "er", "é", "漢", "\U0001F600", "\x00", " ", "  ", ".", "7"], k=rng.randint(0, 40))) for _ in range(500)]
    texts += [t or "" for t in ODD_TEXTS]
    encoded = subwords.MergeEncoder(model).encode_all(texts)
    assert [ids.tolist() for ids in encoded] == SentencePieceProcessor(model_proto=model).encode(texts)


def test_encoding_round_trip_in_spark(spark, model):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, ids string").repartition(3)
    rows = subwords.decode_ids(subwords.encode_texts(docs, model), model).collect()
    library = SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == library.decode(r["ids"]) == (r["text"] or "").replace("▁", " ")
    assert subwords.encode_texts(docs.limit(0), model).collect() == []


def plain_runs(words: list[str], min_length: int) -> tuple[list[tuple[int, int, int]], str]:
    """Runs as (start, length, period) and the words left, by comparing each word
    with the one a period before it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    runs = sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_texts(count: int) -> list[str | None]:
    rng, texts = random.Random(5), [None, "", " \n ", "one", "a " * 500, "a b " * 20 + "c " * 20]
    for _ in range(count):
        words = rng.choices(["a", "b", "é", "dd"][:rng.randint(1, 4)], k=rng.randint(1, 90))
        at = rng.randrange(len(words))
        period = rng.randint(1, 1 + (len(words) - at) // 3)
        words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return texts


@pytest.mark.parametrize("min_length", [2, 12])
def test_runs_equal_plain_search(spark, min_length):
    texts = repetitive_texts(150)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, repetitions bigint").repartition(3)
    rows = repetitions.collapse_repetitions(docs, min_length=min_length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        runs, left = plain_runs(re.findall(r"[^ \t-\r]+", r["text"] or ""), min_length)
        assert [tuple(run) for run in r["repetitions"]["runs"]] == runs
        assert r["repetitions"]["collapsed"] == left
    assert repetitions.collapse_repetitions(docs.limit(0)).collect() == []


def test_extension_reaches_across_levels():
    words = np.random.default_rng(3).integers(0, 3, 700)
    symbols = np.concatenate([[9], np.tile(words, 3), [10]])
    runs = repetitions.find_runs(symbols, 1050, 12)
    assert (1, 2100, 700) in {tuple(r) for r in runs.T.tolist()}


def test_longest_run_and_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 8 + "y " + "c " * 16), (2, "no run here"), (3, None)], "doc_id bigint, text string")
    one, two, three = repetition_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 16, 2, 8000)
    assert one.runs_sha256 == sha256(b"1,16,2\n18,16,1\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"x a b y c").hexdigest()
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.collapsed_sha256 == sha256(b"no run here").hexdigest()
    assert three.runs_sha256 == three.collapsed_sha256 == sha256(b"").hexdigest()


def plain_resampling(docs, target, longest: int, buckets: int, min_words: int, percent: int, seed: int):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    have, want = [0] * buckets, [0] * buckets
    for counts, texts in ((have, [t for _, t in docs]), (want, target)):
        for text in texts:
            for b in features(text)[1]:
                counts[b] += 1
    s, t = sum(have), sum(want)
    gains = [math.floor(1000 * math.log((want[b] + 1) * (s + buckets) / ((have[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for key, text in docs:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found)
        h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= min_words])
    eligible = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(eligible[:percent * len(eligible) // 100])}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (2, 100, 35)])
def test_resampling_equals_plain_sums(spark, longest, buckets, percent):
    rng = random.Random(7)
    vocabulary = ["Ab", "cd", "x1", "été", "zz", "w"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "cd " * 5000), (303, "--"), (304, docs[0][1])]
    target = ["cd x1 cd", None, "zz, new words"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(4)
    result = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=buckets, percent=percent)
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in result.collect()}
    assert found == plain_resampling(docs, target, longest, buckets, 20, percent, 2024)


def test_resampling_of_few_rows(spark):
    schema = "doc_id bigint, text string"
    nothing = spark.createDataFrame([], schema)
    assert resampling.resample(nothing, nothing).collect() == []
    # Repeated rows take successive ranks, a null key is a key like any other.
    rows = [(None, "a " * 20), (None, "a " * 20), (5, "a " * 20), (5, "a " * 20), (6, "short")]
    ranks = [r["rank"] for r in resampling.resample(spark.createDataFrame(rows, schema), nothing, percent=100).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and ranks.count(None) == 1
