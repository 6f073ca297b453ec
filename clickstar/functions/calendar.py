"""Calendar attributes of a wall-clock timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Their three-letter forms, same order.
WEEKDAY_SHORT_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _lookup(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """full_date, weekday names, day of month, month, year and hour of ``ts``.

    Works on the wall-clock fields directly, so no time zone is involved.
    """
    day = ts.cast("date")
    dow = F.dayofweek(day)
    return {
        "full_date": day,
        "day_of_week": _lookup(WEEKDAY_NAMES, dow),
        "day_of_week_short": _lookup(WEEKDAY_SHORT_NAMES, dow),
        "day_of_month": F.dayofmonth(day),
        "month": F.month(day),
        "year": F.year(day),
        "hour": F.hour(ts),
    }


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
