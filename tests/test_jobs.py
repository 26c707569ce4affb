"""Table-writing jobs and streams against their SQL statements, plus the
laws they promise (idempotence, kept plus quarantined equals loaded)."""

from __future__ import annotations

import logging
import os
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from fleetcarbon.operators import loading
from fleetcarbon.plans import equivalent_sql as S
from fleetcarbon.plans import jobs as J
from fleetcarbon.plans import queries as Q
from fleetcarbon.schema import RAW_COLUMNS
from fleetcarbon.sources import sinks, tables
from fleetcarbon.streaming import pipelines as P
from tests.compare import assert_same_bag, duck, duck_rows, spark_rows

JOB_CASES = {
    "load_raw_trips": (J.load_raw_trips, S.LOADED_ROWS_SQL),
    "append_batch": (J.append_batch, S.APPEND_BATCH_SQL),
    "overwrite_month_partitions": (J.overwrite_month_partitions, S.OVERWRITE_MONTH_PARTITIONS_SQL),
    "replace_month": (J.replace_month, S.LOADED_ROWS_SQL),
    "resume_load": (J.resume_load, S.RESUME_LOAD_SQL),
    "clean_fleet_trips": (J.clean_fleet_trips, S.CLEAN_TRIPS_SQL),
    "quarantine_rejected_trips": (J.quarantine_rejected_trips, S.QUARANTINE_SQL),
    "build_trip_facts": (J.build_trip_facts, S.ENRICH_TRIPS_SQL),
    "materialize": (J.materialize, S.ENRICH_TRIPS_SQL),
    "merge_monthly_totals": (J.merge_monthly_totals, S.MONTHLY_COUNTS_AND_TOTALS_SQL),
    "fleet_audit": (J.fleet_audit, S.FLEET_AUDIT_SQL),
    "load_emission_factors": (J.load_emission_factors, S.EMISSION_FACTORS_SQL),
    "streaming_raw_ingest": (P.raw_ingest, S.STREAMING_RAW_INGEST_SQL),
    "streaming_clean_append": (P.clean_append, S.STREAMING_CLEAN_APPEND_SQL),
    "streaming_monthly_totals": (P.monthly_totals, S.STREAMING_MONTHLY_TOTALS_SQL),
    "streaming_rejection_funnel": (P.rejection_funnel, S.STREAMING_REJECTION_FUNNEL_SQL),
    "tolerant_load": (J.tolerant_load, S.TOLERANT_LOAD_SQL),
    "dedup_trips": (J.dedup_trips, S.DEDUP_TRIPS_SQL),
    "evolve_schema": (J.evolve_schema, S.EVOLVE_SCHEMA_SQL),
    "data_quality_report": (J.data_quality_report, S.DATA_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_sql(spark, small_dir, name):
    fn, sql = JOB_CASES[name]
    df = fn(spark, small_dir)
    assert_same_bag(spark_rows(df), duck_rows(duck(small_dir), sql), df.columns)


def test_streams_resume_without_repeats(spark, small_dir):
    paths = P.StreamPaths.fresh(spark, "test_stream_restart")
    first = P.raw_ingest(spark, small_dir, paths).count()
    second = P.raw_ingest(spark, small_dir, paths).count()
    assert first == second > 0


def test_materialize_twice_keeps_one_copy(spark, small_dir):
    first = J.materialize(spark, small_dir).inputFiles()
    second = J.materialize(spark, small_dir)
    assert spark.table("fct_trips_enriched").count() == second.count() == Q.enrich_trips(spark, small_dir).count()
    stored = [urlsplit(file).path for file in (*first, *second.inputFiles())]
    assert [os.path.exists(file) for file in stored] == [False] * len(first) + [True] * (len(stored) - len(first))


def test_a_stored_table_can_be_replaced_by_one_made_from_it(spark, tmp_path):
    sinks.replace_table(spark.range(3), str(tmp_path / "a"), "counted_up")
    more = spark.table("counted_up").union(spark.range(3, 5))
    assert sinks.replace_table(more, str(tmp_path / "b"), "counted_up").count() == 5
    assert os.listdir(tmp_path) == ["b"]


def test_loading_some_months_reads_and_replaces_only_these(spark, small_dir):
    some = J.load_raw_trips(spark, small_dir, "2019-03", "2019-05")
    catalog = loading.month_range(loading.catalog_of(spark, small_dir), "2019-03", "2019-05")
    expected = loading.survivors(loading.conformed_rows(spark, small_dir, catalog), catalog).select(*RAW_COLUMNS)
    names = {r["file_name"] for r in catalog.collect()}
    assert {r["source_file"] for r in some.select("source_file").distinct().collect()} <= names
    assert_same_bag(spark_rows(some), spark_rows(expected))
    assert some.count() > 0


def test_merging_totals_writes_only_touched_months(spark, small_dir):
    files = J.merge_monthly_totals(spark, small_dir).inputFiles()
    # Part files are named after the write that made them.
    writes = {}
    for file in files:
        month, part = file.split("/")[-2:]
        writes.setdefault(part.split("-", 2)[2].split(".")[0], set()).add(month)
    late = loading.catalog_of(spark, small_dir).where("delivered_at >= '2025-01-01'")
    redelivered = {f"month={r['data_month']:%Y-%m}" for r in late.collect()}
    rewritten, kept = sorted(writes.values(), key=len)
    assert redelivered <= rewritten and len(rewritten) < len(kept)


def test_overwrite_month_partitions_is_idempotent(spark, small_dir):
    once = spark_rows(J.overwrite_month_partitions(spark, small_dir))
    twice = spark_rows(J.overwrite_month_partitions(spark, small_dir))
    assert_same_bag(twice, once)


def test_stream_aggregates_resume_from_their_state(spark, small_dir):
    paths = P.StreamPaths.fresh(spark, "test_totals_restart")
    first = spark_rows(P.monthly_totals(spark, small_dir, paths))
    again = spark_rows(P.monthly_totals(spark, small_dir, paths))
    assert_same_bag(again, first)


def test_quarantine_and_clean_partition_the_loaded_rows(spark, small_dir):
    loaded = Q.loaded(spark, small_dir).count()
    kept = Q.clean_trips(spark, small_dir).count()
    quarantined = J.quarantine_rejected_trips(spark, small_dir)
    assert kept + quarantined.count() == loaded
    per_rule = {r["rejected_by"]: r["count"] for r in quarantined.groupBy("rejected_by").count().collect()}
    funnel = {r["step"]: r["removed"] for r in Q.rejection_funnel(spark, small_dir)
              .groupBy("step").agg(F.sum("removed").alias("removed")).collect()}
    for step, removed in funnel.items():
        if step != "start":
            assert per_rule.get(step, 0) == removed


def test_clean_job_is_idempotent_and_verified(spark, small_dir):
    from fleetcarbon.operators import cleaning
    clean = J.clean_fleet_trips(spark, small_dir)
    assert cleaning.clean_trips(clean).count() == clean.count()
    assert all(r["passed"] for r in cleaning.verify_clean(clean).collect())


def test_data_quality_report_has_every_check(spark, small_dir):
    rows = J.data_quality_report(spark, small_dir).collect()
    assert len(rows) == 39
    checks = {(r["model"], r["check"]) for r in rows}
    assert ("yellow_clean", "drop_bad_years") in checks
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    verified = [r for r in rows if r["model"].endswith("_clean")]
    assert len(verified) == 12 and all(r["passed"] for r in verified)


def test_day_sample_is_a_sub_bag_of_the_day(spark, small_dir):
    day = "2015-01-01"
    sample = spark_rows(J.day_sample(spark, small_dir, day=day, n=3))
    fact = Q.enrich_trips(spark, small_dir).where(F.to_date("pickup_ts") == F.lit(day))
    pool = spark_rows(fact)
    assert len(sample) == min(3, len(pool))
    for row in sample:
        assert row in pool
        pool.remove(row)


def test_evolve_schema_reports_each_target_column(spark, small_dir):
    rows = J.evolve_schema(spark, small_dir).collect()
    assert len(rows) == 38
    by_key = {(r["fleet"], r["column_name"]): r for r in rows}
    assert by_key[("yellow", "tpep_pickup_datetime")]["n_files_missing"] == 0
    assert by_key[("green", "airport_fee")]["first_month"] is None


def test_stream_ingests_files_as_they_land(spark, small_dir, tmp_path):
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{small_dir}/trip_files.parquet", landing_dir / "trip_files.parquet")
    waves = {}
    for table in ("yellow_trips", "green_trips"):
        data = pq.read_table(f"{small_dir}/{table}.parquet")
        early = pc.less(pc.cast(data["source_file"], "string"), "landing/2020")
        waves[table] = (data.filter(early), data.filter(pc.invert(early)))
        pq.write_table(waves[table][0], landing_dir / f"{table}_wave1.parquet")
    paths = P.StreamPaths.fresh(spark, "test_stream_waves")
    first = P.raw_ingest(spark, str(landing_dir), paths).count()
    for table in ("yellow_trips", "green_trips"):
        pq.write_table(waves[table][1], landing_dir / f"{table}_wave2.parquet")
    both = P.raw_ingest(spark, str(landing_dir), paths)
    assert 0 < first < both.count()
    assert_same_bag(spark_rows(both), duck_rows(duck(small_dir), S.STREAMING_RAW_INGEST_SQL), both.columns)


def test_month_replacement_rewrites_only_touched_partitions(spark, small_dir, tmp_path):
    from fleetcarbon.sources import landing

    catalog = loading.catalog_of(spark, small_dir)
    trips = loading.trips_by_fleet(spark, small_dir)
    at = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    before, after = catalog.where(F.col("delivered_at") < at), catalog.where(F.col("delivered_at") >= at)
    table = str(tmp_path / "raw")
    base = loading.survivors(landing.conform_all(trips, before), before)
    sinks.write_table(base.select(*RAW_COLUMNS, F.col("data_month").alias("source_month")), table, J.PARTITIONS)

    def files_by_partition():
        out = {}
        for root, _, names in os.walk(table):
            parquet = sorted(n for n in names if n.endswith(".parquet"))
            if parquet:
                out[os.path.relpath(root, table)] = parquet
        return out

    old = files_by_partition()
    J._replace_months(spark, table, after, landing.conform_all(trips, after), str(tmp_path / "staging"))
    new = files_by_partition()
    changed = {p for p in new if old.get(p) != new[p]}
    batch_months = {f"fleet={r['fleet']}/source_month={r['data_month']}" for r in after.collect()}
    assert batch_months <= changed
    assert len(changed) < len(new)
    result = sinks.read_path(spark, table).select(*RAW_COLUMNS)
    assert_same_bag(spark_rows(result), duck_rows(duck(small_dir), S.LOADED_ROWS_SQL), result.columns)


def test_publish_reports_match_the_single_queries(spark, small_dir):
    published = J.publish_reports(spark, small_dir)
    assert set(published) == set(J.REPORTS)
    con = duck(small_dir)
    for name, sql in (("largest_trip", S.LARGEST_TRIP_SQL), ("bucket_extremes", S.ALL_BUCKET_EXTREMES_SQL),
                      ("monthly_totals", S.MONTHLY_TOTALS_SQL), ("monthly_pivot", S.MONTHLY_PIVOT_SQL),
                      ("fleet_monthly_kpis", S.FLEET_MONTHLY_KPIS_SQL)):
        df = published[name]
        assert_same_bag(spark_rows(df), duck_rows(con, sql), df.columns)


def test_monthly_totals_add_up_to_the_fact_total(spark, small_dir):
    fact_total = Q.report_core(spark, small_dir).agg(F.sum("trip_co2_kgs")).first()[0]
    months_total = Q.monthly_totals(spark, small_dir).agg(F.sum("total_co2_kg")).first()[0]
    assert abs(fact_total - months_total) <= 1e-9 * abs(fact_total)
    pivot = Q.monthly_pivot(spark, small_dir).agg(F.sum(F.coalesce("GREEN", F.lit(0.0)) + F.coalesce("YELLOW", F.lit(0.0)))).first()[0]
    assert abs(pivot - fact_total) <= 1e-9 * abs(fact_total)


def test_rows_stored_before_a_column_was_added_read_null(spark, odd_dir, tmp_path):
    trips, listing = loading.trips_by_fleet(spark, odd_dir), tables.read_listing(spark, odd_dir)
    widened = J.store_by_schema(listing, trips, str(tmp_path / "raw"))
    expected = loading.conformed_rows(spark, odd_dir).select(*RAW_COLUMNS)
    assert set(widened.columns) == set(RAW_COLUMNS) and widened.where("airport_fee is null").count() > 0
    widened = widened.select(*RAW_COLUMNS)
    assert widened.count() == expected.count() and widened.exceptAll(expected).isEmpty()
