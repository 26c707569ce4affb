"""Stored tables kept up to date with files that land between runs."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetcarbon.plans import refresh
from fleetcarbon.sources import landing, sinks
from fleetcarbon.sources.tables import LISTING_SCHEMA

TABLES = ("raw_trips", "clean_trips", "fct_trips_enriched", "monthly_report", "delivered_files")


def deliver(folder, month: int, number: int, miles: dict, cut: bool = False, **columns) -> tuple:
    """Write a made-up yellow file of 2020 whose trips are {distance: pickup} and
    return its row of the listing, which calls every file readable."""
    at = [p and dt.datetime(2020, *p) for p in miles.values()]
    rows = pa.table({**{f"tpep_{end}_datetime": pa.array(at, pa.timestamp("us")) for end in ("pickup", "dropoff")},
                     "passenger_count": pa.array([1] * len(at), pa.int64()), "trip_distance": pa.array(list(miles), pa.float64()), **columns})
    name = f"landing/{number}/yellow_tripdata_2020-{month:02}.parquet"
    path = folder / name
    path.parent.mkdir(parents=True)
    pq.write_table(rows, path)
    if cut:
        path.write_bytes(path.read_bytes()[:path.stat().st_size // 2])
    return name, "yellow", dt.date(2020, month, 1), dt.datetime(2021, 1, number), 1, True, rows.column_names, [str(t) for t in rows.schema.types]


def stored_files(store) -> dict[str, int]:
    return {str(p.relative_to(store)): p.stat().st_mtime_ns for p in store.rglob("*.parquet") if not p.name.startswith(".")}


def test_a_run_that_was_cut_off_is_repeated(spark, tmp_path, monkeypatch):
    folder, store = tmp_path / "files", str(tmp_path / "store")
    factors = spark.createDataFrame([("yellow", 1000.0)], "taxi_type string, co2_grams_per_mile double")
    files = spark.createDataFrame([deliver(folder, 1, 1, {1.0: (1, 5), 2.0: (2, 5), 3.0: None})], LISTING_SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(refresh, "rebuild_months", stop)
        refresh.refresh_store(spark, files, str(folder), factors, store)
    refresh.refresh_store(spark, files, str(folder), factors, store)
    assert sinks.read_path(spark, f"{store}/raw_trips").count() == 3


def test_damaged_files_are_found_by_opening_them(spark, tmp_path):
    listing = [deliver(tmp_path, 1, 1, {1.0: (1, 5)}), deliver(tmp_path, 2, 2, {}), deliver(tmp_path, 3, 3, {1.0: (3, 5)}, cut=True)]
    listing.append(("landing/4/never_came.parquet", *listing[0][1:]))
    files = spark.createDataFrame(listing, LISTING_SCHEMA)
    assert landing.find_damaged(files, str(tmp_path)) == {listing[2][0], listing[3][0]}
