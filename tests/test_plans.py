"""Physical plan checks: broadcast lookups, pruned and filtered scans, no
Python in the hot path, no sort of trip rows by fleet."""

from __future__ import annotations

import contextlib
import io
import re

from fleetcarbon.plans import queries as Q


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_joins_are_broadcast_and_scan_is_pruned(spark, small_dir):
    text = _formatted(Q.hour_extremes(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    trip_scan = [s for s in scans if "tpep_pickup_datetime" in s][0]
    assert "fare_amount" not in trip_scan and "zone_toll_fee" not in trip_scan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2015-01-01T00:00)" in text


def test_no_python_udf_in_reports(spark, small_dir):
    for df in (Q.all_bucket_extremes(spark, small_dir), Q.largest_trip(spark, small_dir),
               Q.rejection_funnel(spark, small_dir), Q.monthly_totals(spark, small_dir)):
        text = _formatted(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    text = _formatted(Q.monthly_totals(spark, small_dir))
    assert text.count("HashAggregate") >= 2


def test_largest_trip_does_not_rank_trip_rows(spark, small_dir):
    text = _formatted(Q.largest_trip(spark, small_dir))
    assert not re.search(r"windowspecdefinition\(taxi_type", text)


def test_month_range_skips_other_files(spark, small_dir, tmp_path):
    for name in ("yellow_trips", "green_trips", "trip_files"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name != "trip_files":  # a table in file order, in many parts
            table = table.repartitionByRange(20, "source_file")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = Q.month_range_scan(spark, str(tmp_path), "2018-01", "2018-12")
    pushed = re.findall(r"PushedFilters: \[.*", _formatted(rows))
    assert sum("In(source_file, [landing/201" in filters for filters in pushed) == 2
    every = Q.month_range_scan(spark, small_dir)
    year = every.where("source_month between '2018-01-01' and '2018-12-01'")
    assert rows.count() == year.count() > 0 and rows.exceptAll(year).isEmpty()
