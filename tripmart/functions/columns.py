"""Column expressions shared by cleaning, marts and reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are wall-clock ``timestamp_ntz``; nothing here converts them to a
zoned type, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# High-volume for-hire licence codes and the company each one belongs to.
LICENCE_PROVIDERS = {
    "HV0002": "juno",
    "HV0003": "uber",
    "HV0004": "via",
    "HV0005": "lyft",
}
OTHER_PROVIDER = "other"

# Weekday numbers as Spark's dayofweek gives them (1 = Sunday) and their names.
DAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}
UNKNOWN_DAY = "?"

# Hours added to every trip's duration before dividing miles by it.
SPEED_TIME_PAD_HOURS = 0.001


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: str | Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts))


def day_of_week(ts: str | Column) -> Column:
    """Weekday of the timestamp, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def trip_date(ts: str | Column) -> Column:
    """Calendar date of the timestamp."""
    return F.to_date(_col(ts))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end``, each truncated to whole seconds first.

    08:00:00.9 to 08:01:00.1 is therefore exactly one minute.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds of wall-clock time from ``start`` to ``end``, with their fractions of a second."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def speed_mph(miles: str | Column, minutes: str | Column) -> Column:
    """Miles per hour with a small pad on the duration: miles / (h + 0.001)."""
    return _col(miles) / (_col(minutes) / 60 + F.lit(SPEED_TIME_PAD_HOURS))


def provider_from_licence(licence: str | Column) -> Column:
    """Company name of a licence code; any other value, null included, is 'other'.

    The comparison is exact: case and surrounding blanks matter.
    """
    lic = _col(licence)
    expr = None
    for code, name in LICENCE_PROVIDERS.items():
        expr = F.when(lic == code, name) if expr is None else expr.when(lic == code, name)
    return expr.otherwise(OTHER_PROVIDER)


def tip_or_zero(tip: str | Column) -> Column:
    """Tip as double with a missing tip counted as 0.0."""
    return F.coalesce(_col(tip).cast("double"), F.lit(0.0))


def day_name(dow: str | Column) -> Column:
    """Weekday name of a 1-7 weekday number, '?' for anything else."""
    d = _col(dow)
    expr = None
    for num, name in DAY_NAMES.items():
        expr = F.when(d == num, name) if expr is None else expr.when(d == num, name)
    return expr.otherwise(UNKNOWN_DAY)


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` places; NaN stays NaN."""
    return F.round(_col(x), digits)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null for a zero denominator instead of an error."""
    return F.try_divide(_col(num), _col(den))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as double, null for a zero whole."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100
