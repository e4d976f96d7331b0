"""Instants and local time.

Exports write instants as ISO 8601 text, in UTC with 'Z' or with an offset. Inside
the jobs every instant is a TIMESTAMP_NTZ holding UTC wall-clock time, so results do
not depend on the session time zone; local time is derived with convert_timezone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effortlens.config import LOCAL_TZ

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def utc_instant(text: Column) -> Column:
    """ISO 8601 instant text to a UTC TIMESTAMP_NTZ; null if absent or malformed.

    The text must have the date-'T'-time layout and end in 'Z' or a '+hh:mm' /
    '-hh:mm' offset (a LIKE pattern, cheaper than a regex); the cast checks the rest.
    """
    shaped = text.like("____-__-__T__:__:__%") & \
        (text.endswith("Z") | (F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")))
    parsed = F.when(shaped, text).try_cast("timestamp")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(parsed), epoch)


def iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a date; null if absent, malformed or not a real day."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def to_local(utc_ts: Column, tz: str = LOCAL_TZ) -> Column:
    """UTC wall-clock time to wall-clock time in `tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ts)


def local_midnight_utc(day: Column, tz: str = LOCAL_TZ) -> Column:
    """The UTC instant of 00:00 on `day` in `tz`."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz"))


def year_month(day: Column) -> Column:
    """'YYYY-MM' of a date (formatted from the date to avoid zone effects)."""
    return F.date_format(day.cast("date"), "yyyy-MM")
