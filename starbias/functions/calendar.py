"""Calendar parts of a review day. Weekdays follow Spark: 1 = Sunday ... 7 = Saturday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = ("year", "month", "dayofweek", "dayofmonth")

_PART_FUNCS = {
    "year": F.year,
    "month": F.month,
    "dayofweek": F.dayofweek,
    "dayofmonth": F.dayofmonth,
}


def calendar_part(part: str, date: Column | str = "review_date") -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return _PART_FUNCS[part](d).cast("int")


def calendar_columns(date: Column | str = "review_date") -> list[Column]:
    """The four parts as columns named after the part; NULL for a NULL day."""
    return [calendar_part(p, date).alias(p) for p in CALENDAR_PARTS]
