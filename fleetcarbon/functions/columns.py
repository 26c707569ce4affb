"""Scalar column functions of the trip-emissions model.

Each function returns a ``Column`` built only from Spark built-ins, so it
stays inside whole-stage code generation.  Timestamps are wall-clock
``timestamp_ntz`` values; nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col",
    "round_to_int",
    "epoch_seconds",
    "trip_seconds",
    "duration_minutes",
    "duration_hours",
    "avg_mph",
    "trip_co2_kgs",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
    "year_between",
    "hour_start",
    "month_start",
    "year_start",
    "next_month_start",
    "in_month",
    "passengers_or_zero",
    "classify_vehicle",
    "lenient_number",
    "normalize_key",
    "weekday_label",
    "ntz",
]

# Day names for day_of_week 0-6 (Sunday first); 7 is read as Sunday too.
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  Text such as '12d' or '1,250' is not.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Fleet keywords, searched in this order: a name holding both is yellow.
FLEET_KEYWORDS = ("yellow", "green")

_EPOCH_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def round_to_int(c: Column | str) -> Column:
    """Round a double half to even, then make it an int; NULL (and values
    that do not fit) give NULL."""
    return F.rint(as_col(c)).try_cast("int")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 0001-01-01 of a wall-clock timestamp, floored.

    The interval from a fixed origin before every valid timestamp is never
    negative, so the cast to bigint floors; differences of two values count
    the second boundaries crossed between them.
    """
    return (as_col(ts) - F.expr(_EPOCH_ORIGIN)).cast("bigint")


def trip_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Second boundaries crossed from pickup to dropoff, at least 0; 0 when
    either timestamp is NULL."""
    diff = epoch_seconds(dropoff) - epoch_seconds(pickup)
    return F.coalesce(F.greatest(diff, F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def duration_minutes(seconds: Column | str) -> Column:
    return as_col(seconds).cast("double") / F.lit(60.0)


def duration_hours(seconds: Column | str) -> Column:
    return as_col(seconds).cast("double") / F.lit(3600.0)


def avg_mph(distance: Column | str, seconds: Column | str) -> Column:
    """Miles per hour; 0.0 when the trip lasts no whole second."""
    s = as_col(seconds)
    return F.when(s > 0, as_col(distance) / (s.cast("double") / F.lit(3600.0))).otherwise(F.lit(0.0))


def trip_co2_kgs(distance: Column | str, grams_per_mile: Column | str) -> Column:
    """Kilograms of CO2: miles times grams per mile, over 1000."""
    return (as_col(distance) * as_col(grams_per_mile)) / F.lit(1000.0)


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(as_col(ts)).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(as_col(ts)) - 1).cast("bigint")


def week_of_year(ts: Column | str) -> Column:
    """ISO 8601 week, 1-53."""
    return F.weekofyear(as_col(ts)).cast("bigint")


def month_of_year(ts: Column | str) -> Column:
    return F.month(as_col(ts)).cast("bigint")


def year_between(ts: Column | str, first: int, last: int) -> Column:
    """Three-valued: is the calendar year of ``ts`` within [first, last]?

    Written as a timestamp range so that Parquet can use it.
    """
    t = as_col(ts)
    return (t >= ntz(f"{first:04d}-01-01 00:00:00")) & (t < ntz(f"{last + 1:04d}-01-01 00:00:00"))


def hour_start(hours: Column | str) -> Column:
    """First instant, zone-free, of an hour counted from 0001-01-01 00:00."""
    return F.expr(_EPOCH_ORIGIN) + F.make_dt_interval(hours=as_col(hours).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First instant of the month, zone-free."""
    return F.trunc(as_col(ts).cast("date"), "month").cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    """January 1, 00:00 of the year, zone-free."""
    return F.trunc(as_col(ts).cast("date"), "year").cast("timestamp_ntz")


def next_month_start(month: Column | str) -> Column:
    """First instant of the following calendar month of a date."""
    return F.add_months(as_col(month).cast("date"), 1).cast("timestamp_ntz")


def in_month(ts: Column | str, month: Column | str) -> Column:
    """Three-valued: does ``ts`` lie in [month, month + 1 month)?"""
    t = as_col(ts)
    return (t >= as_col(month).cast("timestamp_ntz")) & (t < next_month_start(month))


def passengers_or_zero(c: Column | str) -> Column:
    return F.coalesce(as_col(c), F.lit(0))


def classify_vehicle(vehicle_type: Column | str) -> Column:
    """'yellow' or 'green' by case-insensitive substring, yellow first; else NULL."""
    low = F.lower(as_col(vehicle_type))
    out = None
    for key in FLEET_KEYWORDS:
        out = (F.when(low.contains(key), F.lit(key)) if out is None
               else out.when(low.contains(key), F.lit(key)))
    return out


def lenient_number(text: Column | str) -> Column:
    """Text to double when it is a plain decimal number after trimming white
    space; anything else is NULL."""
    trimmed = F.regexp_replace(as_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def normalize_key(c: Column | str) -> Column:
    return F.upper(as_col(c))


def weekday_label(day: Column | str) -> Column:
    """'Sun'..'Sat' for 0-6, 'Sun' for 7, otherwise the number as text."""
    d = as_col(day)
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.when(d.between(0, 7), F.get(labels, (d % 7).cast("int"))).otherwise(d.cast("string"))
