"""Calendar expressions, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    extract,
    format_string,
    lit,
    month,
    quarter,
    struct,
    to_date,
    trunc,
    weekofyear,
    year,
)

GRAINS = ("week", "month", "quarter", "year", "total")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in `_loaded_at`."""
    return datetime.now(UTC).replace(tzinfo=None)


def local_time(value: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal; a plain `F.lit` would shift it by the system time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that reverses the order of a `timestamp_ntz` column."""
    return local_time("1970-01-01") - col(timestamp_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    day = to_date(date_col)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(date_col), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from `start` to `end`."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def periods_of(day: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Return an array of `(grain, period_name)` with the periods that contain the day.

    Names look like `2020-W07` (ISO week in its ISO year), `2020-02`, `2020-Q1`, `2020` and `all`.
    """
    iso_year = extract(lit("YEAROFWEEK"), day)
    period_names = {
        "week": format_string("%04d-W%02d", iso_year, weekofyear(day)),
        "month": format_string("%04d-%02d", year(day), month(day)),
        "quarter": format_string("%04d-Q%d", year(day), quarter(day)),
        "year": format_string("%04d", year(day)),
        "total": lit("all"),
    }
    return array(
        *(
            struct(lit(g).alias("grain"), period_names[g].alias("period_name"))
            for g in grains
        )
    )
