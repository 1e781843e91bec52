"""Date and timestamp column expressions.

All business dates are in UTC. Timestamps are converted to dates only through ``to_utc_date``, so
results do not depend on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    extract,
    floor,
    format_string,
    lit,
    month,
    pmod,
    quarter,
    rpad,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

SECONDS_PER_DAY = 86_400
NAME_WIDTH = len("Wednesday")


def instant(moment: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def to_utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    second_of_day = pmod(unix_seconds(moment), lit(SECONDS_PER_DAY))
    midnight = to_utc_date(moment).cast("timestamp_ntz")
    return timestamp_add("SECOND", second_of_day, midnight).cast("string")


def format_iso_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as a microsecond-precision string that round-trips in any time zone."""
    micros = pmod(unix_micros(moment), lit(1_000_000))
    return concat(format_utc_timestamp(moment), format_string(".%06dZ", micros))


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def quarter_key(date_col: Column | str) -> Column:
    """Return the calendar quarter as a YYYYQ integer."""
    return year(date_col) * 10 + quarter(date_col)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    return iso_weekday(date_col) >= 6


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return extract(lit("YEAROFWEEK"), date_col)


def week_key(date_col: Column | str) -> Column:
    """Return ISO year * 100 + ISO week."""
    return iso_year(date_col) * 100 + weekofyear(date_col)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def day_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension columns. Names are in English and padded to a fixed width."""
    return {
        "date_key": date_key(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " "),
        "day": dayofmonth(date_col),
        "weekday": iso_weekday(date_col),
        "weekday_name": rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " "),
        "is_weekend": is_weekend(date_col),
    }


def week_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the week dimension columns for the ISO week containing the date."""
    return {
        "week_key": week_key(date_col),
        "week_start_date": week_start(date_col),
        "week_end_date": date_add(week_start(date_col), 6),
        "year": iso_year(date_col),
        "iso_week": weekofyear(date_col),
    }
