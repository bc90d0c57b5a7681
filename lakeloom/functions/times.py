"""Duration, timestamp and business date helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import empty_to_null, is_full_match


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, preserving its wall-clock time."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def load_time(load_id: Column) -> Column:
    """Parse the timestamp encoded in a load ID."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    return F.regexp_replace(load_id, pattern, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )


def year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a ``yyyymm`` integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without a time zone to whole seconds since 1970-01-01 00:00:00."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * 86400
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def epoch_millis(timestamp: Column) -> Column:
    return epoch_seconds(timestamp) * 1000 + F.floor(
        F.extract(F.lit("second"), timestamp) % 1 * 1000
    ).cast("bigint")


def duration_minutes(text: Column) -> Column:
    """Convert an ``h:m:s`` or ``m:s`` duration to minutes, rounding up. Return null for other formats."""
    valid_text = F.when(
        is_full_match(text, r" *(?:[0-9]{1,6}:){1,2}[0-9]{1,6} *"), F.trim(text)
    )
    parts = F.reverse(F.split(valid_text, ":")).cast("array<int>")
    seconds, minutes, hours = (F.get(parts, index) for index in range(3))
    return F.coalesce(hours, F.lit(0)) * 60 + minutes + (seconds > 0).cast("int")


def millis_to_seconds(millis: Column) -> Column:
    """Truncate milliseconds to whole seconds. An input of zero means not measured and becomes null."""
    return F.call_function("div", F.nullif(millis, F.lit(0)), F.lit(1000))


def clean_time_text(text: Column) -> Column:
    """Normalize a manually entered time to ASCII colons and remove AM/PM. Return null if the result is empty."""
    return empty_to_null(
        F.trim(F.regexp_replace(F.translate(text, "：", ":"), "(?i)[AP]M", ""))
    )


def business_dates(utc_time: Column, zone: str) -> dict[str, Column]:
    """Return the local dates and UTC timestamps used for file names and extract windows, keyed by column name."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    local_date = local_time.cast("date")
    # Cast to string instead of formatting so that DST gaps in the session time zone cannot affect the result.
    return {
        "local_stamp": F.translate(
            F.substring(local_time.cast("string"), 1, 19), "-: ", ""
        ),
        "local_year": F.year(local_date),
        "local_month": F.month(local_date),
        "local_day": F.day(local_date),
        "local_yesterday": F.date_sub(local_date, 1),
        "local_year_back": F.date_sub(local_date, 366),
        "utc_date": utc_time.cast("date"),
        "utc_time": F.substring(utc_time.cast("string"), 12, 8),
        "epoch_seconds": epoch_seconds(utc_time),
    }
