"""The six ordered cleaning rules and everything derived from them.

A rule names the trips it removes.  Its ``violates`` predicate follows SQL
three-valued logic: a row is removed only when the predicate is TRUE, and a
NULL keeps the row.  ``keeps`` is the same decision as a two-valued
predicate (``NOT coalesce(violates, FALSE)``), written with ranges and NULL
tests so that the timestamp rules reach the Parquet scan as pushed filters.

One ordered rule list drives the cleaning filter, the rejection funnel (a
row counts for its first failing rule), the quarantine and the independent
per-rule verification.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions.columns import passengers_or_zero, year_between
from fleetcarbon.schema import DROPOFF, FIRST_YEAR, FLEETS, LAST_YEAR, PICKUP

ONE_DAY = "INTERVAL '1' DAY"
MAX_MILES = 100.0


@dataclass(frozen=True)
class Rule:
    name: str
    describe: str
    violates: Callable[[], Column]
    keeps: Callable[[], Column]


def _p() -> Column:
    return F.col(PICKUP)


def _d() -> Column:
    return F.col(DROPOFF)


def _miles() -> Column:
    return F.col("trip_distance")


RULES: tuple[Rule, ...] = (
    Rule("drop_bad_years",
         f"pickup or dropoff year outside {FIRST_YEAR}-{LAST_YEAR}",
         lambda: ~(year_between(_p(), FIRST_YEAR, LAST_YEAR) & year_between(_d(), FIRST_YEAR, LAST_YEAR)),
         lambda: ((_p().isNull() | year_between(_p(), FIRST_YEAR, LAST_YEAR))
                  & (_d().isNull() | year_between(_d(), FIRST_YEAR, LAST_YEAR)))),
    Rule("drop_no_passengers",
         "zero or unknown passengers (negative counts stay)",
         lambda: passengers_or_zero("passenger_count") == 0,
         lambda: F.col("passenger_count").isNotNull() & (F.col("passenger_count") != 0)),
    Rule("drop_nonpositive_distance",
         "distance of zero or less",
         lambda: _miles() <= 0,
         lambda: _miles().isNull() | (_miles() > 0)),
    Rule("drop_excess_distance",
         f"distance over {MAX_MILES:g} miles, NaN included",
         lambda: _miles() > MAX_MILES,
         lambda: _miles().isNull() | (_miles() <= MAX_MILES)),
    Rule("drop_negative_duration",
         "dropoff before pickup",
         lambda: _d() < _p(),
         lambda: _p().isNull() | _d().isNull() | (_d() >= _p())),
    Rule("drop_over_one_day",
         "more than 24 hours from pickup to dropoff",
         lambda: (_d() - _p()) > F.expr(ONE_DAY),
         lambda: _p().isNull() | _d().isNull() | ((_d() - _p()) <= F.expr(ONE_DAY))),
)
RULE_BY_NAME = {r.name: r for r in RULES}


def apply_rule(rows: DataFrame, rule: Rule | str) -> DataFrame:
    """Remove the rows one rule removes; other rules are not applied."""
    rule = RULE_BY_NAME[rule] if isinstance(rule, str) else rule
    return rows.where(rule.keeps())


def clean_trips(rows: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows no rule removes, columns unchanged, repeats kept (one filter)."""
    keep = None
    for r in rules:
        keep = r.keeps() if keep is None else keep & r.keeps()
    return rows.where(keep)


def first_failing_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """Name of the first rule that is TRUE for the row, NULL if none."""
    out = None
    for r in rules:
        hit = F.coalesce(r.violates(), F.lit(False))
        out = F.when(hit, F.lit(r.name)) if out is None else out.when(hit, F.lit(r.name))
    return out


def quarantine(rows: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows some rule removes, with ``rejected_by``, the first such rule."""
    keep = None
    for r in rules:
        keep = r.keeps() if keep is None else keep & r.keeps()
    return rows.where(~keep).withColumn("rejected_by", first_failing_rule(rules))


def rejection_funnel(rows: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per fleet: a 'start' step, then one step per rule in order with the
    rows it removes (first failing rule only) and the rows remaining.

    One pass: a conditional count per rule inside a single aggregation (a
    partial aggregate per task, two rows after the shuffle), then the steps
    are unfolded from those counts.
    """
    first = first_failing_rule(rules)
    aggs = [F.count(F.lit(1)).alias("_start")]
    aggs += [F.count(F.when(first == r.name, F.lit(1))).alias(f"_r{i}") for i, r in enumerate(rules, 1)]
    counts = rows.groupBy("fleet").agg(*aggs)
    steps = [F.struct(F.lit(0).alias("step_no"), F.lit("start").alias("step"),
                      F.lit(0).cast("bigint").alias("removed"), F.col("_start").alias("remaining"))]
    remaining = F.col("_start")
    for i, r in enumerate(rules, 1):
        remaining = remaining - F.col(f"_r{i}")
        steps.append(F.struct(F.lit(i).alias("step_no"), F.lit(r.name).alias("step"),
                              F.col(f"_r{i}").alias("removed"), remaining.alias("remaining")))
    return counts.select("fleet", F.inline(F.array(*steps))).select(
        "fleet", F.col("step_no").cast("int"), "step",
        F.col("removed").cast("bigint"), F.col("remaining").cast("bigint"))


def verify_clean(rows: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per fleet and rule: rows violating the rule, each rule counted on its
    own, and whether the check passes.  One aggregation pass of conditional
    counts, so a fleet without rows has its checks, too."""
    checks = [(f.name, r) for f in FLEETS for r in rules]
    counts = rows.agg(*[F.count(F.when((F.col("fleet") == fleet) & r.violates(), F.lit(1))).alias(f"_v{i}")
                        for i, (fleet, r) in enumerate(checks)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(fleet).alias("fleet"), F.lit(r.name).alias("check"), F.col(f"_v{i}").alias("violations"))
        for i, (fleet, r) in enumerate(checks)]))).withColumn("passed", F.col("violations") == 0)
