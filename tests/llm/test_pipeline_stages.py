"""The stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, target string, "
          "repeats string, _row string, row string, doc string, shard string")


def made_up_documents(count: int) -> list[tuple]:
    """Documents whose further columns are named like those that operators add."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = " ".join(rng.choices(words, k=80))
        rows.append((i, text, "one", f"source{i % 3}", len(text), *[f"{name}{i}" for name in "abcdefgh"]))
    return rows


@pytest.fixture()
def tables(spark, tmp_path):
    def store(rows: list[tuple], item: str) -> str:
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return store


def test_columns_pass_through_all_stages(spark, tables):
    rows = made_up_documents(60)
    copy = (100, *rows[7][1:])
    leak = rows[9][1]
    result = corpus_pipeline.run(spark, tables([*rows, copy, (None, None, *rows[0][2:])], leak))
    assert result.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "shard_"]
    kept = [tuple(r) for r in result.collect()]
    assert {r[:-1] for r in kept} <= {*rows} and all(0 <= r[-1] < corpus_pipeline.SHARDS for r in kept)
    assert 100 not in {r[0] for r in kept} and 9 not in {r[0] for r in kept}
    assert len({r[0] for r in kept}) > 40


def test_filtering_stages_keep_the_rest(spark, tables):
    rows = made_up_documents(30)
    folder = tables([*rows, (50, *rows[3][1:]), rows[5], rows[5]], rows[9][1])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for given in (docs, spark.createDataFrame(docs.collect(), docs.schema)):  # from files, and not
        known = corpus_pipeline.keep_known_languages(spark, given, folder)
        assert known.count() == 33
        distinct = corpus_pipeline.drop_near_duplicates(spark, given, folder)
        assert sorted(tuple(r) for r in distinct.collect()) == sorted(rows)
        clean = corpus_pipeline.drop_benchmark_leaks(spark, given, folder)
        assert clean.count() == 32 and clean.where("doc_id = 9").isEmpty()


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], "an item of the benchmark")).collect() == []
