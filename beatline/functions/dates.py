"""Registration dates from year, month and day parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def registered_date(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, NULL when a part is NULL or the date does not exist."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    valid_parts = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(valid_parts, F.try_to_date(text, "y-M-d"))


def invalid_date_reason(year: Column, month: Column, day: Column) -> Column:
    """'null_part', 'bad_month', 'bad_day', or NULL for a valid date."""
    return (F.when(year.isNull() | month.isNull() | day.isNull(), F.lit("null_part"))
            .when((month < 1) | (month > 12), F.lit("bad_month"))
            .when(registered_date(year, month, day).isNull(), F.lit("bad_day")))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
