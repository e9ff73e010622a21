"""Date and time expressions for reviews. All arithmetic uses UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_part,
    floor,
    get,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    replace,
    rpad,
    second,
    split,
    timestamp_add,
    trim,
    unix_date,
    unix_micros,
    when,
    year,
)

HOUR = 3_600
DAY = 86_400
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check that epoch ``seconds`` fall in the years 1970 to 9999, which rejects millisecond timestamps."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def epoch_seconds(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to whole epoch seconds."""
    days = unix_date(utc_time.cast("date")).cast("bigint")
    return days * DAY + hour(utc_time) * HOUR + minute(utc_time) * 60 + second(utc_time)


def epoch_micros(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch microseconds."""
    fraction = date_part(lit("SECONDS"), utc_time) % 1
    return epoch_seconds(utc_time) * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def date_parts(review_time: Column) -> dict[str, Column]:
    """Split a date like ``09 5, 2013`` into unvalidated month, day and year strings. Missing parts are null."""
    parts = split(review_time, ",")
    month_and_day = split(get(parts, 0), " ")
    return {
        "date_month": get(month_and_day, 0),
        "date_day": get(month_and_day, 1),
        "date_year": trim(get(parts, 1)),
    }


def iso_timestamp(recorded_at: Column, seconds: Column) -> Column:
    """Format ``recorded_at`` as ISO 8601. If it is null, format epoch ``seconds`` with a UTC offset instead.

    Fractional seconds use six digits and are omitted when zero. Returns null for years outside 1 to 9999.
    """
    formatted = replace(recorded_at.cast("string"), lit(" "), lit("T"))
    padded = rpad(formatted, len("0001-01-01T00:00:00.000000"), "0")
    recorded_iso = when(formatted.contains("."), padded).otherwise(formatted)

    second_of_day = pmod(seconds, lit(DAY))
    time_parts = [
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / 60),
        second_of_day % 60,
    ]
    time_of_day = concat_ws(
        ":", *[lpad(part.cast("string"), 2, "0") for part in time_parts]
    )
    epoch_iso = concat(
        utc_date(seconds).cast("string"), lit("T"), time_of_day, lit("+00:00")
    )

    return when(year(recorded_at).between(1, 9999), recorded_iso).when(
        recorded_at.isNull() & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        epoch_iso,
    )
