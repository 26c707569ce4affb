"""Readers and load status on inputs the tests write themselves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetcarbon.operators import loading
from fleetcarbon.sources import landing, sinks, tables


def test_factor_csv_round_trip_keeps_text_untouched(spark, tmp_path):
    # A made-up factor sheet with padding, junk factors and an empty field.
    path = tmp_path / "vehicle_emissions.csv"
    path.write_text("vehicle_type,fuel_type,mpg_city,mpg_highway,co2_grams_per_mile,vehicle_year_avg\n"
                    "yellow_taxi,gasoline,24,31, 380 ,2017\n"
                    "GREEN-LIVERY,diesel,23,30,12d,2015\n"
                    "ev_rideshare,electric,,,0,2024\n")
    rows = tables.read_factor_csv(spark, str(path)).collect()
    assert [r["co2_grams_per_mile"] for r in rows] == [" 380 ", "12d", "0"]
    assert rows[2]["mpg_city"] is None
    assert all(isinstance(v, str) or v is None for r in rows for v in r)


def test_lines_with_too_few_or_many_fields_are_reported(spark, tmp_path):
    # A made-up sheet with two broken lines.
    path = tmp_path / "factors.csv"
    path.write_text("vehicle_type,co2_grams_per_mile,year\nyellow,380,2017\ngreen,350\nev,0,,2024\nnone,,\n")
    assert sorted(r["malformed_line"] for r in tables.malformed_lines(spark, str(path)).collect()) == ["ev,0,,2024", "green,350"]
    with pytest.raises(Exception, match="MALFORMED"):
        tables.read_factor_csv(spark, str(path)).select("vehicle_type").collect()


def _listing(spark, rows):
    return spark.createDataFrame(rows, "file_name string, fleet string, data_month date, delivered_at timestamp_ntz, "
                                       "size_bytes bigint, readable boolean, column_names array<string>, "
                                       "column_types array<string>")


def test_load_fails_when_no_month_can_be_loaded(spark):
    # A made-up listing whose only file is unreadable.
    listing = _listing(spark, [("landing/x/yellow_tripdata_2015-01.parquet", "yellow", dt.date(2015, 1, 1),
                                dt.datetime(2015, 2, 1), 10, False, ["VendorID"], ["int64"])])
    with pytest.raises(loading.NoMonthLoaded):
        loading.month_status(spark, listing, "2015-01", "2015-03")


def test_schema_drift_lists_missing_extra_and_case(spark):
    # A made-up listing row: one yellow file spelling Airport_fee, lacking
    # congestion_surcharge and carrying an extra column.
    names = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
             "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
             "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
             "Airport_fee", "zone_toll_fee"]
    listing = _listing(spark, [("f.parquet", "yellow", dt.date(2023, 1, 1), dt.datetime(2023, 2, 1), 1, True,
                                names, ["x"] * len(names))])
    r = landing.schema_drift(listing).first()
    assert r["missing_columns"] == ["congestion_surcharge"]
    assert r["extra_columns"] == ["zone_toll_fee"]
    assert r["case_mismatch"] == ["Airport_fee"]


def test_a_partitioned_write_brings_the_rows_of_a_partition_together(spark, tmp_path):
    # Each of four tasks holds rows of every month.
    rows = spark.range(0, 1200, 1, 4).withColumn("month", F.concat(F.lit("2020-0"), F.col("id") % 3 + 1))
    stored = sinks.read_path(spark, sinks.write_table(rows, str(tmp_path / "table"), ("month",)))
    assert len(stored.inputFiles()) == 3
    assert sorted(r["id"] for r in stored.collect()) == list(range(1200))
    sinks.replace_partitions(rows, str(tmp_path / "table"), ("month",), [])
    assert len(sinks.read_path(spark, str(tmp_path / "table")).inputFiles()) == 3


def test_a_partitioned_write_keeps_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: seen.append(spark.conf.get(setting)) or write(writer, path))
    monkeypatch.setattr(sinks, "OPEN_FILES", 2)  # fewer than there are months
    before = spark.conf.get(setting)
    rows = spark.range(700).withColumn("month", F.concat(F.lit("2020-0"), F.col("id") % 7 + 1))
    table = sinks.write_table(rows, str(tmp_path / "table"), ("month",))
    sinks.overwrite_partitions(rows.where("month > '2020-03'"), table, ("month",))
    assert seen == ["2", "2"] and spark.conf.get(setting) == before
    assert sorted(map(tuple, sinks.read_stored(spark, table, rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_partitions_are_replaced_without_moving_stored_rows(spark, tmp_path):
    rows = spark.range(0, 1200, 1, 4).withColumn("month", F.concat(F.lit("2020-0"), F.col("id") % 3 + 1))
    table = sinks.write_table(rows, str(tmp_path / "table"), ("month",))
    sinks.replace_partitions(rows.where("month > '2020-01'"), table, ("month",), [("2020-01",), ("2020-02",)], gather=False)
    stored = sinks.read_stored(spark, table, rows.schema)
    assert len(stored.where("month = '2020-02'").inputFiles()) >= 4  # one from each task
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.where("month > '2020-01'").collect()))
