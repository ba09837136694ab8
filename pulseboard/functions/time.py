"""Day and hour buckets of epoch-millisecond instants, always in UTC.

The buckets are computed with integer arithmetic on the epoch value, so
they do not depend on the session or JVM time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def utc_date(ms: Column) -> Column:
    """DATE of an epoch-ms instant in UTC."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day(ms: Column) -> Column:
    """'yyyy-MM-dd' of an epoch-ms instant in UTC."""
    return utc_date(ms).cast("string")


def utc_hour(ms: Column) -> Column:
    """Two-digit 'HH' of an epoch-ms instant in UTC."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def clock_seconds(text: Column) -> Column:
    """Seconds of a 'yyyy-MM-dd HH:mm:ss' clock time, counted without any time zone.

    NULL for text of another form and for times that do not exist.
    """
    form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    at = F.when(text.rlike(form), text).try_cast("timestamp_ntz")
    in_day = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return F.unix_date(at.cast("date")).cast("long") * 86_400 + in_day


def whole_years(born: Column, on: Column) -> Column:
    """Whole years from a birth DATE to a DATE (age on that day).

    A birthday counts once its month and day are reached; someone born on
    29 February turns a year older on 1 March in other years.
    """
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
