"""Declared data tests of the models, returned as data (nothing raises).

Declarations are data too: which model must have no NULL in which column,
and which values a column accepts.  Checks are conditional counts, so the
trip-level ones all run in one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.functions import columns as C
from fleetcarbon.operators.cleaning import RULES
from fleetcarbon.operators.facts import in_window
from fleetcarbon.schema import DROPOFF, FACT_COLUMNS, FLEETS, PICKUP

STAGED_NOT_NULL = ("pickup_ts", "dropoff_ts", "trip_distance", "passenger_count", "taxi_type")
FACT_NOT_NULL = tuple(c for c in FACT_COLUMNS if c != "trip_duration_hours")
LOOKUP_NOT_NULL = ("taxi_type", "co2_grams_per_mile")

# Accepted values of the fleet label per model.
ACCEPTED_TAXI_TYPES = (
    ("stg_yellow", ("YELLOW",)),
    ("stg_green", ("GREEN",)),
    ("fct_trips_enriched", ("YELLOW", "GREEN")),
)


def null_counts(df: DataFrame, model: str, columns: tuple[str, ...]) -> DataFrame:
    aggs = [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(columns)]
    structs = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").cast("bigint").alias("null_count")) for i, c in enumerate(columns)]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def check_accepted_values(models: dict[str, DataFrame], column: str = "taxi_type") -> DataFrame:
    """Non-NULL values outside each declared list, with the rows holding them."""
    parts = []
    for model, accepted in ACCEPTED_TAXI_TYPES:
        df = models[model]
        bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        parts.append(bad.groupBy(F.col(column).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                             "value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(clean: DataFrame, lookup: DataFrame, label: Column | None = None) -> DataFrame:
    """Rule verification of the clean rows, not-null tests and accepted-value
    tests in one result: model, check, column_name, failures, passed.

    Every trip-level check is a conditional count over the clean rows
    matched (left) to the fleet factor, so one aggregation pass computes
    all of them: the staged columns are the clean columns renamed, and a
    fact row is a clean row inside the study window with a factor.  The
    lookup's two tests are a second, tiny aggregation.  ``label`` is the fleet
    label that the models give a row; rows are assigned to models by ``fleet``.
    """
    factor = lookup.select(F.upper("taxi_type").alias("_key"), "co2_grams_per_mile")
    rows = clean.join(F.broadcast(factor), F.upper(F.col("fleet")) == F.col("_key"), "left")
    label = F.upper(F.col("fleet")) if label is None else label
    secs = C.trip_seconds(PICKUP, DROPOFF)
    staged_cols = {"pickup_ts": F.col(PICKUP), "dropoff_ts": F.col(DROPOFF),
                   "trip_distance": F.col("trip_distance"), "passenger_count": F.col("passenger_count"),
                   "taxi_type": label}
    fact_cols = dict(staged_cols)
    fact_cols.update({
        "trip_duration_minutes": C.duration_minutes(secs),
        "avg_mph": C.avg_mph("trip_distance", secs),
        "trip_co2_kgs": C.trip_co2_kgs("trip_distance", "co2_grams_per_mile"),
        "hour_of_day": C.hour_of_day(PICKUP),
        "day_of_week": C.day_of_week(PICKUP),
        "week_of_year": C.week_of_year(PICKUP),
        "month_of_year": C.month_of_year(PICKUP),
    })
    in_fact = in_window(PICKUP) & F.col("_key").isNotNull()
    checks = []  # (model, check, column_name, condition)
    for f in FLEETS:
        mine = F.col("fleet") == F.lit(f.name)
        checks += [(f"{f.name}_clean", r.name, None, mine & F.coalesce(r.violates(), F.lit(False)))
                   for r in RULES]
    for f in FLEETS:
        mine = F.col("fleet") == F.lit(f.name)
        checks += [(f"stg_{f.name}", "not_null", c, mine & staged_cols[c].isNull()) for c in STAGED_NOT_NULL]
    checks += [("fct_trips_enriched", "not_null", c, in_fact & fact_cols[c].isNull()) for c in FACT_NOT_NULL]
    scope = {f"stg_{f.name}": F.col("fleet") == F.lit(f.name) for f in FLEETS}
    scope["fct_trips_enriched"] = in_fact
    checks += [(model, "accepted_values", "taxi_type", scope[model] & label.isNotNull() & ~label.isin(*accepted))
               for model, accepted in ACCEPTED_TAXI_TYPES]
    counts = rows.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_c{i}") for i, (_, _, _, cond) in enumerate(checks)])
    trip_checks = counts.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.lit(k).alias("check"), F.lit(c).cast("string").alias("column_name"),
                 F.col(f"_c{i}").cast("bigint").alias("failures"))
        for i, (m, k, c, _) in enumerate(checks)])))
    lookup_checks = null_counts(lookup, "vehicle_emissions", LOOKUP_NOT_NULL).select(
        "model", F.lit("not_null").alias("check"), "column_name", F.col("null_count").alias("failures"))
    return trip_checks.unionByName(lookup_checks).withColumn("passed", F.col("failures") == 0)


def row_counts(loaded: DataFrame, clean_flag: Column, lookup: DataFrame) -> DataFrame:
    """Rows of the raw tables, the lookup and the clean tables: one pass over
    the loaded rows (``clean_flag`` marks the rows cleaning keeps) and one
    over the lookup; an empty table gives 0."""
    tables = (("raw_yellow_all", "yellow", F.lit(True)),
              ("raw_green_all", "green", F.lit(True)),
              ("yellow_clean", "yellow", clean_flag),
              ("green_clean", "green", clean_flag))
    counts = loaded.agg(*[F.count(F.when((F.col("fleet") == fleet) & cond, F.lit(1))).alias(name)
                          for name, fleet, cond in tables])
    trips = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(name).cast("bigint").alias("n_rows"))
        for name, _, _ in tables])))
    lookup_n = lookup.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit("vehicle_emissions").alias("table_name"), "n_rows")
    return trips.unionByName(lookup_n)
