"""Joins of wide rows with a few keys."""

from __future__ import annotations

from fleetcarbon.operators.joins import with_keys, without_keys


def test_filtered_joins_equal_plain_ones(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("if(id % 97 = 0, null, id % 1500) AS k", "id")
    keys = spark.range(0, 1500, 7).selectExpr("id AS k")
    for size in (1 << 20, 2):  # with a filter that is full, too
        monkeypatch.setattr("fleetcarbon.operators.joins.FILTER_ROWS", size)
        for own, kind in ((with_keys, "left_semi"), (without_keys, "left_anti")):
            got, plain = own(rows, keys, "k"), rows.join(keys, "k", kind)
            assert got.columns == rows.columns and sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)
        assert without_keys(rows, keys.limit(0), "k").count() == 3000 and with_keys(rows, keys.limit(0), "k").count() == 0
