"""Date and week expressions in UTC, independent of the session time zone. Weeks start on Monday."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.functions.numeric import as_column

SECONDS_PER_DAY = 86_400
_EPOCH_WEEKDAY = date(1970, 1, 1).weekday()


def utc_monday(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    days_since_monday = F.unix_seconds(timestamp) / SECONDS_PER_DAY + _EPOCH_WEEKDAY
    return F.date_from_unix_date(
        (F.floor(days_since_monday / 7) * 7 - _EPOCH_WEEKDAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def week_label(day: Column | str, *, iso_year: bool = False) -> Column:
    """Format an ISO week label such as ``2025-W02``, using the calendar year unless ``iso_year`` is set."""
    year = F.extract(F.lit("YEAROFWEEK"), as_column(day)) if iso_year else F.year(day)
    return F.concat(
        year.cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(day).cast("string"), 2, "0"),
    )


def parse_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, ignoring surrounding spaces. Invalid input returns null."""
    return F.regexp_extract(text, r"\A *((?!0000)\d{4}-\d\d-\d\d) *\z", 1).try_cast(
        "date"
    )


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no time zone. Invalid input returns null."""
    text = F.trim(text)
    text_with_zone = (
        F.when(text.endswith("Z"), text)
        .when(F.length(text) == len("YYYY-MM-DD"), F.concat(text, F.lit("T00:00:00Z")))
        .when(F.length(text) == len("YYYY-MM-DD hh:mm"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(r"\A.{11}[\d:.]+\z"), F.concat(text, F.lit("Z")))
        .otherwise(text)
    )
    # Require a date part, since Spark would parse a time-only string using the current date.
    return F.when(F.substring(text, 5, 1) == "-", text_with_zone.try_cast("timestamp"))
