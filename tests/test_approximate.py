"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetcarbon.operators import reports
from fleetcarbon.plans import queries as Q


def test_approx_distinct_within_two_percent(spark, odd_dir):
    approx = {r["fleet"]: r for r in Q.approx_distinct_trips(spark, odd_dir).collect()}
    exact = {r["fleet"]: r for r in Q.duplicate_summary(spark, odd_dir).collect()}
    for fleet, r in exact.items():
        assert approx[fleet]["n_rows"] == r["n_rows"]
        assert abs(approx[fleet]["approx_distinct"] - r["n_distinct"]) <= 0.02 * r["n_distinct"]


def _groups(core):
    by_group = {}
    rows = core.where(F.col("trip_co2_kgs").isNotNull()).select(
        "taxi_type", F.trunc(F.to_date("pickup_ts"), "month").alias("m"), "trip_co2_kgs").collect()
    for r in rows:
        by_group.setdefault((r["taxi_type"], r["m"]), []).append(r["trip_co2_kgs"])
    return by_group


def test_quantiles_are_values_of_the_right_rank(spark, small_dir):
    by_group = _groups(Q.core(spark, small_dir))
    rows = Q.co2_quantiles(spark, small_dir).collect()
    assert len(rows) == len(by_group)
    for r in rows:
        values = sorted(by_group[(r["taxi_type"], r["month"].date())])
        n = len(values)
        assert r["n_trips"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r, q)
            def within(k):
                return abs(k / n - q) <= 0.01 + 1e-12  # 1e-12 absorbs float rounding of k / n

            if any(within(k) for k in range(1, n + 1)):
                assert any(within(k) for k in ranks), (r, q)
            else:
                # No rank of a group this small lies within 1% of q; the
                # nearest-rank value (rank q * n rounded half up) is expected.
                assert min(max(math.floor(q * n + 0.5), 1), n) in ranks, (r, q)


def test_quantiles_meet_the_bound_in_large_groups(spark, odd_dir):
    core = Q.core(spark, odd_dir)
    by_group = _groups(core)
    rows = reports.co2_quantiles(core).collect()
    checked = 0
    for r in rows:
        values = sorted(by_group[(r["taxi_type"], r["month"].date())])
        n = len(values)
        if n < 110:
            continue
        checked += 1
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k / n - q) <= 0.01 + 1e-12 for k in ranks), (r, q)
    assert checked > 0
