"""Loading separate files into a table that earlier loads stored."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from fleetcarbon.plans import jobs
from fleetcarbon.sources.tables import LISTING_SCHEMA


def test_a_second_load_extends_the_first(spark, tmp_path):
    # Made-up deliveries. January holds a trip of its own and one of February;
    # February likewise one of January, and a trip without a pickup.
    jan, feb = dt.datetime(2020, 1, 5, 8), dt.datetime(2020, 2, 5, 8)
    stamps = lambda *at: {f"tpep_{end}_datetime": pa.array(at, pa.timestamp("us")) for end in ("pickup", "dropoff")}
    files = {
        1: pa.table({**stamps(jan, feb), "passenger_count": pa.array([1, 2], pa.int64()), "trip_distance": [1.0, 2.0]}),
        2: pa.table({**stamps(feb, jan, None), "passenger_count": [0.6, 2.5, None], "trip_distance": [3.0, 4.0, 5.0], "Airport_fee": [1.25, None, None]}),
    }
    listing = []
    for month, rows in files.items():
        name = f"landing/{month}/yellow_tripdata_2020-{month:02}.parquet"
        (tmp_path / name).parent.mkdir(parents=True)
        pq.write_table(rows, tmp_path / name)
        listing.append((name, "yellow", dt.date(2020, month, 1), dt.datetime(2020, month + 1, 1), 1, True, rows.column_names, [str(t) for t in rows.schema.types]))
    listing.append(("landing/3/none.parquet", "yellow", dt.date(2020, 3, 1), dt.datetime(2020, 4, 1), 1, False, [], []))
    listing, table = spark.createDataFrame(listing, LISTING_SCHEMA), str(tmp_path / "raw")

    def load(first: str, last: str) -> list:
        rows = jobs.extend_raw_table(spark, listing, str(tmp_path), table, first, last).collect()
        return sorted((r["trip_distance"], r["passenger_count"], r["airport_fee"]) for r in rows)

    def written() -> dict[str, set[str]]:
        return {month.name: {part.name for part in month.glob("part-*")} for month in (tmp_path / "raw/fleet=yellow").iterdir()}

    assert load("2020-01", "2020-01") == [(1.0, 1, None), (2.0, 2, None)]
    # February removes the stray trip of January's file, so both months change.
    assert load("2020-02", "2020-03") == [(1.0, 1, None), (3.0, 1, 1.25), (4.0, 2, None), (5.0, None, None)]
    # Loaded again, what lies outside the file's own month is there twice.
    before = written()
    again = load("2020-02", "2020-02")
    assert [distance for distance, _, _ in again] == [1.0, 3.0, 4.0, 4.0, 5.0, 5.0]
    after = written()
    assert {month for month in after if after[month] != before[month]} == {"source_month=2020-02-01"}
    assert not list(tmp_path.glob("raw-staged*"))
