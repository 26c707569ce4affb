"""Named queries over a folder holding the input tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame
built from the operators; ``tables_dir`` holds ``yellow_trips``,
``green_trips``, ``trip_files`` and ``vehicle_emission_sheet``.  The loaded
rows are the replay of every readable delivery; the fact is built from
their clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.functions import columns as C
from fleetcarbon.operators import cleaning, dedup, emissions, facts, factors, loading, quality, reports
from fleetcarbon.schema import (DROPOFF, FIRST_YEAR, FLEETS, KEPT_COLUMNS, LAST_YEAR, PICKUP, RAW_COLUMNS,
                                YELLOW)
from fleetcarbon.sources import landing, tables


# ---------------------------------------------------------------- building blocks

def loaded(spark: SparkSession, d: str) -> DataFrame:
    """The loaded rows: every readable delivery replayed with month replacement."""
    return loading.loaded_rows(spark, d)


def clean_rows(spark: SparkSession, d: str) -> DataFrame:
    """Loaded rows that no cleaning rule removes."""
    return cleaning.clean_trips(loaded(spark, d))


def factor_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Per-fleet CO2 grams per mile from the factor sheet."""
    return factors.emission_factors(tables.read_factor_sheet(spark, d))


def staged(spark: SparkSession, d: str) -> DataFrame:
    """Clean rows in the five canonical fact columns."""
    return facts.stage_fleet(clean_rows(spark, d))


def unioned(spark: SparkSession, d: str) -> DataFrame:
    """Staged rows of both fleets inside the study window."""
    return facts.union_fleets(staged(spark, d))


def fact(spark: SparkSession, d: str) -> DataFrame:
    """The 13-column enriched trip fact."""
    return facts.build_fact(clean_rows(spark, d), factor_lookup(spark, d))


def core(spark: SparkSession, d: str, fleet: str | None = None) -> DataFrame:
    """The nine report columns of the fact inside the study window."""
    return facts.report_core(fact(spark, d), fleet)


# ---------------------------------------------------------------- scans and loads

def parquet_scan(spark: SparkSession, d: str) -> DataFrame:
    """Yellow trips with the 19 kept columns, as stored."""
    trips = tables.read_trips(spark, d, YELLOW)
    return trips.select(YELLOW.pickup_col, YELLOW.dropoff_col, *[n for n, _ in KEPT_COLUMNS])


def month_range_scan(spark: SparkSession, d: str, first_month: str = "2015-01",
                     last_month: str = "2024-12") -> DataFrame:
    """Conformed rows of the files for a range of months, labelled with their month."""
    return loading.month_range_rows(spark, d, first_month, last_month)


def conform_schema(spark: SparkSession, d: str) -> DataFrame:
    """Every readable file's rows conformed to the 19-column target."""
    return loading.conformed_rows(spark, d, keep=()).select(*RAW_COLUMNS)


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """The factor sheet as text columns."""
    return tables.read_factor_sheet(spark, d)


def schema_drift_report(spark: SparkSession, d: str) -> DataFrame:
    """Per delivered file, missing, extra and case-mismatched columns."""
    return landing.schema_drift(tables.read_listing(spark, d))


def schema_groups(spark: SparkSession, d: str) -> DataFrame:
    """Readable files grouped by identical column names and types."""
    return landing.schema_groups(tables.read_listing(spark, d))


def load_raw_trips_rows(spark: SparkSession, d: str) -> DataFrame:
    """The loaded rows as a lazy plan (the load job writes them)."""
    return loaded(spark, d)


def late_row_report(spark: SparkSession, d: str) -> DataFrame:
    """Per readable file, rows dated before, after or without a pickup month."""
    catalog = loading.catalog_of(spark, d)
    return loading.late_rows(loading.trips_by_fleet(spark, d), catalog)


def reload_erasures(spark: SparkSession, d: str) -> DataFrame:
    """Per readable file, rows kept and rows later deliveries erase."""
    catalog = loading.catalog_of(spark, d)
    return loading.reload_erasures(loading.conformed_rows(spark, d, catalog), catalog)


def load_history(spark: SparkSession, d: str) -> DataFrame:
    """Per readable file in replay order, rows removed and added, and the count after."""
    catalog = loading.catalog_of(spark, d)
    return loading.load_history(loading.conformed_rows(spark, d, catalog), catalog)


# ---------------------------------------------------------------- cleaning

def _single_rule(name: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return cleaning.apply_rule(loaded(spark, d), name)
    run.__name__ = name
    run.__doc__ = f"Loaded rows without those {cleaning.RULE_BY_NAME[name].describe}."
    return run


drop_bad_years = _single_rule("drop_bad_years")
drop_no_passengers = _single_rule("drop_no_passengers")
drop_nonpositive_distance = _single_rule("drop_nonpositive_distance")
drop_excess_distance = _single_rule("drop_excess_distance")
drop_negative_duration = _single_rule("drop_negative_duration")
drop_over_one_day = _single_rule("drop_over_one_day")


def clean_trips(spark: SparkSession, d: str) -> DataFrame:
    """Loaded rows that no cleaning rule removes."""
    return clean_rows(spark, d)


def rejection_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Per fleet, rows each rule removes in order and rows remaining."""
    return cleaning.rejection_funnel(loaded(spark, d))


def verify_clean(spark: SparkSession, d: str) -> DataFrame:
    """Per fleet and rule, violations counted independently."""
    return cleaning.verify_clean(loaded(spark, d))


def quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    """Rejected rows with the first rule they fail."""
    return cleaning.quarantine(loaded(spark, d))


def duplicate_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per fleet, rows, distinct trips, repeated rows and repeated trips."""
    return dedup.duplicate_summary(loaded(spark, d))


def approx_distinct_trips(spark: SparkSession, d: str) -> DataFrame:
    """Per fleet, rows and an estimate of distinct trips."""
    return dedup.approx_distinct_trips(loaded(spark, d))


def time_window(spark: SparkSession, d: str) -> DataFrame:
    """Loaded rows picked up in the study decade."""
    return facts.time_window(loaded(spark, d))


# ---------------------------------------------------------------- per-row functions

def _per_row(spark: SparkSession, d: str, *cols) -> DataFrame:
    return loaded(spark, d).select(*cols)


def year_between(spark, d):
    """Whether both pickup and dropoff years lie in the study decade (three-valued)."""
    ok = (C.year_between(PICKUP, FIRST_YEAR, LAST_YEAR) & C.year_between(DROPOFF, FIRST_YEAR, LAST_YEAR))
    return _per_row(spark, d, "fleet", PICKUP, DROPOFF, ok.alias("years_ok"))


def truncate_time(spark, d):
    """Start of the pickup's month and year."""
    return _per_row(spark, d, "fleet", PICKUP, C.month_start(PICKUP).alias("month_start"),
                    C.year_start(PICKUP).alias("year_start"))


def null_default(spark, d):
    """Passenger count with NULL read as zero."""
    return _per_row(spark, d, "fleet", "passenger_count",
                    C.passengers_or_zero("passenger_count").alias("passengers_or_zero"))


def trip_seconds(spark, d):
    """Whole seconds from pickup to dropoff, never negative."""
    return _per_row(spark, d, "fleet", PICKUP, DROPOFF, C.trip_seconds(PICKUP, DROPOFF).alias("trip_seconds"))


def trip_duration(spark, d):
    """Trip duration in minutes and hours."""
    s = C.trip_seconds(PICKUP, DROPOFF)
    return _per_row(spark, d, "fleet", PICKUP, DROPOFF, C.duration_minutes(s).alias("trip_duration_minutes"),
                    C.duration_hours(s).alias("trip_duration_hours"))


def avg_mph(spark, d):
    """Average speed, zero for trips shorter than a second."""
    s = C.trip_seconds(PICKUP, DROPOFF)
    return _per_row(spark, d, "fleet", "trip_distance", s.alias("trip_seconds"),
                    C.avg_mph("trip_distance", s).alias("avg_mph"))


def hour_of_day(spark, d):
    """Pickup hour, 0-23."""
    return _per_row(spark, d, "fleet", PICKUP, C.hour_of_day(PICKUP).alias("hour_of_day"))


def day_of_week(spark, d):
    """Pickup weekday, Sunday 0 to Saturday 6."""
    return _per_row(spark, d, "fleet", PICKUP, C.day_of_week(PICKUP).alias("day_of_week"))


def week_of_year(spark, d):
    """ISO week of the pickup."""
    return _per_row(spark, d, "fleet", PICKUP, C.week_of_year(PICKUP).alias("week_of_year"))


def month_of_year(spark, d):
    """Pickup month, 1-12."""
    return _per_row(spark, d, "fleet", PICKUP, C.month_of_year(PICKUP).alias("month_of_year"))


def trip_co2(spark, d):
    """CO2 per loaded trip from distance and the fleet factor."""
    rows = loaded(spark, d).select("fleet", "trip_distance")
    lookup = factor_lookup(spark, d).select(F.col("taxi_type").alias("_fleet"), "co2_grams_per_mile")
    joined = rows.join(F.broadcast(lookup), F.upper(rows.fleet) == F.upper(lookup._fleet), "inner")
    return joined.select("fleet", "trip_distance", "co2_grams_per_mile",
                         C.trip_co2_kgs("trip_distance", "co2_grams_per_mile").alias("trip_co2_kgs"))


INT_CODES = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type")


def _as_int(trips: DataFrame, name: str):
    """A raw code or count as int: doubles rounded half to even first."""
    if name not in trips.columns:
        return F.lit(None).cast("int").alias(name)
    if trips.schema[name].dataType.simpleString() in ("double", "float"):
        return C.round_to_int(name).alias(name)
    return F.col(name).try_cast("int").alias(name)


def typed_casts(spark, d):
    """Every trip row's codes and counts as ints, and the airport fee as a
    double (NULL where the fleet has none)."""
    parts = []
    for f in FLEETS:
        t = tables.read_trips(spark, d, f)
        fee = F.col("airport_fee").cast("double") if "airport_fee" in t.columns else F.lit(None).cast("double")
        parts.append(t.select(F.lit(f.name).alias("fleet"), "source_file", *[_as_int(t, n) for n in INT_CODES],
                              fee.alias("airport_fee")))
    return parts[0].unionByName(parts[1])


def interval_math(spark, d):
    """Each delivered file's month bounds as zone-free timestamps."""
    listing = tables.read_listing(spark, d)
    return listing.select("file_name", F.col("data_month").cast("timestamp_ntz").alias("month_start"),
                          C.next_month_start("data_month").alias("next_month_start"))


def normalize_key(spark, d):
    """Each delivered file's fleet upper-cased."""
    return tables.read_listing(spark, d).select("file_name", C.normalize_key("fleet").alias("taxi_type"))


def classify_vehicle(spark, d):
    """Each sheet line's fleet class."""
    return factors.classified_lines(tables.read_factor_sheet(spark, d))


def lenient_number(spark, d):
    """Each sheet line's factor text and its number, if it is one."""
    return factors.parsed_factors(tables.read_factor_sheet(spark, d))


def emission_factors(spark, d):
    """Per-fleet CO2 grams per mile."""
    return factor_lookup(spark, d)


# ---------------------------------------------------------------- fact

def stage_fleet(spark, d):
    """Clean rows in the five canonical fact columns."""
    return staged(spark, d)


def union_fleets(spark, d):
    """Both fleets' staged rows inside the study window."""
    return unioned(spark, d)


def join_emission_factor(spark, d):
    """Unioned trips with their fleet's factor."""
    return facts.join_emission_factor(unioned(spark, d), factor_lookup(spark, d))


def enrich_trips(spark, d):
    """The 13-column enriched trip fact."""
    return fact(spark, d)


def report_core(spark, d, fleet: str | None = None):
    """The nine report columns inside the study window, optionally for one fleet."""
    return core(spark, d, fleet)


def fleet_audit(spark, d):
    """Per fleet, trips and first and last pickup year."""
    return reports.fleet_audit(unioned(spark, d))


# ---------------------------------------------------------------- reports

def bucket_average(spark, d, bucket: str = "hour_of_day"):
    """Trips and mean CO2 per fleet and calendar bucket."""
    return reports.bucket_average(core(spark, d), bucket)


def rank_buckets(spark, d, bucket: str = "hour_of_day"):
    """Buckets ranked by mean CO2, both directions."""
    return reports.rank_buckets(reports.bucket_average(core(spark, d), bucket))


def hour_extremes(spark, d):
    """Per fleet, the heaviest and lightest pickup hour."""
    return reports.bucket_extremes(core(spark, d), "hour_of_day")


def weekday_extremes(spark, d):
    """Per fleet, the heaviest and lightest weekday."""
    return reports.bucket_extremes(core(spark, d), "day_of_week")


def week_extremes(spark, d):
    """Per fleet, the heaviest and lightest ISO week."""
    return reports.bucket_extremes(core(spark, d), "week_of_year")


def month_extremes(spark, d):
    """Per fleet, the heaviest and lightest month."""
    return reports.bucket_extremes(core(spark, d), "month_of_year")


def all_bucket_extremes(spark, d):
    """Heavy and light buckets of all four calendar units."""
    return reports.all_bucket_extremes(core(spark, d))


def flagship_hour_extremes(spark, d):
    """From the raw trip files and the factor sheet to each fleet's most and
    least carbon-heavy pickup hour, as one lazy plan."""
    return hour_extremes(spark, d)


def monthly_totals(spark, d):
    """Total CO2 per fleet and pickup month."""
    return reports.monthly_totals(core(spark, d))


def monthly_pivot(spark, d):
    """Monthly totals with one column per fleet."""
    return reports.monthly_pivot(reports.monthly_totals(core(spark, d)))


def ordered_report(spark, d):
    """Monthly totals numbered by month, then fleet."""
    return reports.ordered_report(reports.monthly_totals(core(spark, d)))


def largest_trip(spark, d):
    """Per fleet, the highest-CO2 trip, earliest pickup on ties."""
    return reports.largest_trip(core(spark, d))


def day_sample_rows(spark, d, day: str = "2015-01-01", n: int = 1000):
    """Up to n fact rows picked up on one day."""
    return reports.day_sample(fact(spark, d), day, n)


def co2_quantiles(spark, d):
    """Median, 90th and 99th percentile of trip CO2 per fleet and month."""
    return reports.co2_quantiles(core(spark, d))


def fleet_monthly_kpis(spark, d):
    """Monthly trips, miles, CO2, mean speed and mean duration per fleet."""
    return reports.fleet_monthly_kpis(fact(spark, d))


def hour_weekday_profile(spark, d):
    """Trips and CO2 per fleet, weekday and hour."""
    return reports.hour_weekday_profile(core(spark, d))


def zone_emissions(spark, d):
    """Trips and CO2 per fleet, pickup zone and month."""
    return reports.zone_emissions(clean_rows(spark, d), factor_lookup(spark, d))


def payment_mix(spark, d):
    """Trips and CO2 per fleet, month and payment type, refunds apart."""
    return reports.payment_mix(clean_rows(spark, d), factor_lookup(spark, d))


def congestion_exposure(spark, d):
    """Trips and CO2 per month with and without a congestion surcharge."""
    return reports.congestion_exposure(clean_rows(spark, d), factor_lookup(spark, d))


def hourly_emission_inventory(spark, d):
    """Trips and CO2 per fleet and clock hour, trips spread over their hours."""
    return emissions.hourly_inventory(fact(spark, d))


def monthly_trend(spark, d, first_month: str = "2015-01", last_month: str = "2024-12"):
    """Monthly CO2 per fleet against the year before and over twelve months."""
    months = loading.requested_months(spark, first_month, last_month)
    return emissions.monthly_trend(monthly_totals(spark, d), months, tables.read_listing(spark, d))


def half_co2_routes(spark, d):
    """The fewest routes that cause half of each fleet's CO2."""
    return emissions.half_co2_routes(clean_rows(spark, d), factor_lookup(spark, d))


def fleet_switch_scenarios(spark, d, factor_csv: str):
    """Yearly CO2 per fleet, had it used another vehicle; all factors come from
    the CSV file ``factor_csv``."""
    sheet = tables.read_factor_csv(spark, factor_csv)
    trips = facts.build_fact(clean_rows(spark, d), factors.emission_factors(sheet))
    return emissions.vehicle_scenarios(trips, sheet)


def weekday_label(spark, d):
    """Each fleet's weekday numbers with three-letter names."""
    return reports.weekday_labels(fact(spark, d))


# ---------------------------------------------------------------- quality

def _staged_models(spark, d):
    """Each fleet's staged rows, chosen by the fleet they were loaded for."""
    clean = clean_rows(spark, d)
    return {f"stg_{f.name}": facts.stage_fleet(clean.where(F.col("fleet") == f.name)) for f in FLEETS}


def check_not_null(spark, d):
    """The 24 declared not-null tests (one aggregation pass over the trips)."""
    report = quality.quality_report(clean_rows(spark, d), factor_lookup(spark, d))
    return report.where(F.col("check") == "not_null").select(
        "model", "column_name", F.col("failures").alias("null_count"), "passed")


def check_accepted_values(spark, d):
    """Fleet labels outside their declared lists."""
    models = _staged_models(spark, d)
    models["fct_trips_enriched"] = fact(spark, d)
    return quality.check_accepted_values(models)


def quality_report_rows(spark, d):
    """Every quality check in one result."""
    return quality.quality_report(clean_rows(spark, d), factor_lookup(spark, d))


def row_counts(spark, d):
    """Rows of the raw, lookup and clean tables."""
    keep = None
    for r in cleaning.RULES:
        keep = r.keeps() if keep is None else keep & r.keeps()
    return quality.row_counts(loaded(spark, d), keep, factor_lookup(spark, d))


def evolve_schema_report(spark, d):
    """Per fleet and target column, when it appeared and how many files lack it."""
    return landing.column_history(tables.read_listing(spark, d))
