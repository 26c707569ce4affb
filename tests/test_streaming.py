"""Landed files that differ in types and columns, or can't be read."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetcarbon.plans import jobs
from fleetcarbon.sources import sinks
from fleetcarbon.sources.tables import LISTING_SCHEMA
from fleetcarbon.streaming import pipelines


def test_every_readable_row_arrives_once(spark, tmp_path):
    # Made-up deliveries: an int64 file, a later double file with a new column
    # under another spelling, and a file cut off in the middle.
    landed = tmp_path / "landing"
    landed.mkdir()
    at = dt.datetime(2022, 5, 1, 8)
    common = {"tpep_pickup_datetime": pa.array([at] * 2, pa.timestamp("us")), "tpep_dropoff_datetime": pa.array([at] * 2, pa.timestamp("us"))}
    early = pa.table({**common, "passenger_count": pa.array([1, 2], pa.int64()), "source_file": ["early"] * 2})
    late = pa.table({**common, "passenger_count": [0.6, 2.5], "Airport_fee": [1.25, None], "source_file": ["late"] * 2})
    listing = [(name, "yellow", dt.date(2022, month, 1), at, 1, True, columns, []) for name, month, columns in (
        ("early", 4, early.column_names), ("late", 5, late.column_names), ("cut", 6, late.column_names))]
    spark.createDataFrame(listing, LISTING_SCHEMA).write.parquet(str(landed / "trip_files.parquet"))

    pq.write_table(early, landed / "yellow_trips_1.parquet")
    paths = pipelines.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    assert pipelines.raw_ingest(spark, str(landed), paths).count() == 2

    pq.write_table(late, landed / "yellow_trips_2.parquet")
    whole = (landed / "yellow_trips_2.parquet").read_bytes()
    (landed / "yellow_trips_3.parquet").write_bytes(whole[:len(whole) // 2])
    for _ in range(2):  # also after a restart
        rows = pipelines.raw_ingest(spark, str(landed), paths).collect()
        assert sorted((r["passenger_count"], r["airport_fee"] or 0) for r in rows) == [(1, 0), (1, 1.25), (2, 0), (2, 0)]
    failed = pipelines.unreadable_files(spark, paths).collect()
    assert [r["file"].rpartition("/")[2] for r in failed] == ["yellow_trips_3.parquet"]


def test_tables_of_part_files_arrive_like_single_files(spark, small_dir, tmp_path):
    for name in ("yellow_trips", "green_trips", "trip_files"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    paths = pipelines.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))
    for _ in range(2):  # also after a restart
        rows = pipelines.raw_ingest(spark, str(tmp_path), paths)
        loaded = jobs.append_batch(spark, small_dir).drop("load_seq")
        assert rows.count() == loaded.count() and rows.exceptAll(loaded).isEmpty()


def test_a_batch_cut_off_after_writing_counts_once(spark, small_dir, tmp_path, monkeypatch):
    write, whole = sinks.overwrite_partitions, pipelines.monthly_totals(spark, small_dir)
    for name in ("yellow_trips", "green_trips", "trip_files", "vehicle_emission_sheet"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(pipelines, "FILES_PER_TRIGGER", 2)
    paths = pipelines.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))

    def write_and_stop(rows, path, partition_by):
        write(rows, path, partition_by)
        if "batch_id=1" in {p.name for p in (tmp_path / "output/rows").iterdir()}:
            raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", write_and_stop)
    with pytest.raises(StreamingQueryException):
        pipelines.monthly_totals(spark, str(tmp_path), paths)
    monkeypatch.setattr(sinks, "overwrite_partitions", write)
    for _ in range(2):
        totals = {(r["taxi_type"], r["month"]): r for r in pipelines.monthly_totals(spark, str(tmp_path), paths).collect()}
        expected = whole.collect()
        assert len(totals) == len(expected) > 0
        for r in expected:
            found = totals[r["taxi_type"], r["month"]]
            assert found["n_trips"] == r["n_trips"] and found["total_co2_kg"] == pytest.approx(r["total_co2_kg"])
