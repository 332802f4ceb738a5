"""Calendar attributes of a date, and the generated date dimension.

The attributes are computed from the date itself, so enriching a fact
table needs no join at all; :func:`date_dimension` produces the same
attributes as a small table for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar the daily fact table is enriched against.
CALENDAR_START = "2011-01-01"
CALENDAR_DAYS = 3287  # through 2019-12-31


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Year, quarter, month and week attributes of date column ``d``.

    Day of week counts from 0 = Sunday; names are three-letter English
    abbreviations; weeks are ISO weeks.
    """
    year = F.year(d)
    quarter = F.quarter(d)
    month = F.month(d)
    dow = F.dayofweek(d) - 1
    return {
        "year": year,
        "quarter": quarter,
        "month": month,
        "month_name": F.date_format(d, "MMM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": dow,
        "day_name": F.date_format(d, "EEE"),
        "week_of_year": F.weekofyear(d),
        "year_quarter": F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string")),
        "year_month": F.date_format(d, "yyyy-MM"),
        "is_weekday": ~dow.isin(0, 6),
        "is_month_end": d == F.last_day(d),
        "is_quarter_end": (d == F.last_day(d)) & (month % 3 == 0),
    }


FACT_CALENDAR_COLUMNS = ["year", "quarter", "month", "month_name", "year_quarter", "year_month", "is_weekday"]


def calendar_columns_in_range(
    d: Column,
    names: list[str] = FACT_CALENDAR_COLUMNS,
    start: str = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> list[Column]:
    """The named calendar attributes of ``d``, null outside the calendar range."""
    attrs = calendar_attributes(d)
    first = F.to_date(F.lit(start))
    inside = (d >= first) & (d <= F.date_add(first, days - 1))
    return [F.when(inside, attrs[n]).alias(n) for n in names]


def date_dimension(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per calendar day from ``start`` for ``days`` days."""
    d = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("calendar_date"))
    attrs = calendar_attributes(F.col("calendar_date"))
    return base.select("calendar_date", *[v.alias(k) for k, v in attrs.items()])
