"""Calendar expressions: period labels, holidays and seasonal features.

Weeks run Monday to Sunday and are labelled by their Sunday; months are
labelled by their last day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed holidays besides weekends: 13-15 August and 29 December - 3 January.
SUMMER_HOLIDAY_MONTH, SUMMER_HOLIDAY_DAYS = 8, (13, 14, 15)
YEAR_END_DAYS = ((12, 29), (12, 30), (12, 31), (1, 1), (1, 2), (1, 3))

WEEKLY_HORIZON = 24  # forecast steps covering six months of weeks
MONTHLY_HORIZON = 6


def week_label(day: Column) -> Column:
    """The Sunday ending the Monday-Sunday week of ``day`` (a DATE)."""
    return F.date_add(day, F.lit(6) - F.weekday(day))


def month_label(day: Column) -> Column:
    """The last day of the month of ``day``."""
    return F.last_day(day)


def period_label(day: Column, mode: Column) -> Column:
    """Week or month label depending on the series mode."""
    return F.when(mode == F.lit("weekly"), week_label(day)).otherwise(month_label(day))


def is_holiday(day: Column) -> Column:
    """Saturday, Sunday, 13-15 August, or 29 December - 3 January."""
    m, d = F.month(day), F.dayofmonth(day)
    return (
        (F.weekday(day) >= 5)
        | ((m == SUMMER_HOLIDAY_MONTH) & d.between(13, 15))
        | ((m == 12) & (d >= 29))
        | ((m == 1) & (d <= 3))
    )


def weekly_holiday_days(ds: Column) -> Column:
    """Holidays among the seven days ``ds - 6 .. ds``."""
    return F.size(F.filter(F.sequence(F.date_sub(ds, 6), ds), is_holiday)).cast("int")


def monthly_holiday_days(ds: Column) -> Column:
    """Holidays in the calendar month of ``ds``."""
    return F.size(F.filter(F.sequence(F.trunc(ds, "MM"), F.last_day(ds)), is_holiday)).cast("int")


def holiday_days(ds: Column, mode: Column) -> Column:
    return F.when(mode == F.lit("weekly"), weekly_holiday_days(ds)).otherwise(monthly_holiday_days(ds))


def work_days(ds: Column, mode: Column, holidays: Column) -> Column:
    """Days of the period that are not holidays."""
    days = F.when(mode == F.lit("weekly"), F.lit(7)).otherwise(F.dayofmonth(F.last_day(ds)))
    return (days - holidays).cast("int")


def month_flags(month: Column) -> dict[str, Column]:
    """May, June, November and December indicators."""
    return {
        "is_may": (month == 5).cast("int"),
        "is_june": (month == 6).cast("int"),
        "is_nov": (month == 11).cast("int"),
        "is_dec": (month == 12).cast("int"),
    }


def weekly_calendar_columns(ds: Column) -> dict[str, Column]:
    """ISO week, calendar year, week phase and month flags of a Sunday label."""
    week = F.weekofyear(ds)
    cols = {
        "week": week.cast("int"),
        "year": F.year(ds).cast("int"),
        "week_sin": F.sin(F.lit(2 * math.pi) * week / F.lit(52.0)),
        "week_cos": F.cos(F.lit(2 * math.pi) * week / F.lit(52.0)),
    }
    cols.update(month_flags(F.month(ds)))
    return cols


def monthly_calendar_columns(ds: Column) -> dict[str, Column]:
    """Year, month, month phase and month flags of a month-end label."""
    month = F.month(ds)
    cols = {
        "year": F.year(ds).cast("int"),
        "month": month.cast("int"),
        "month_sin": F.sin(F.lit(2 * math.pi) * month / F.lit(12.0)),
        "month_cos": F.cos(F.lit(2 * math.pi) * month / F.lit(12.0)),
    }
    cols.update(month_flags(month))
    return cols


def next_label(ds: Column, mode: Column, steps: Column | int = 1) -> Column:
    """The label ``steps`` periods after ``ds``; month ends never drift."""
    s = F.lit(steps) if isinstance(steps, int) else steps
    weekly = F.date_add(ds, (s * 7).cast("int"))
    monthly = F.last_day(F.add_months(F.trunc(ds, "MM"), s.cast("int")))
    return F.when(mode == F.lit("weekly"), weekly).otherwise(monthly)


def period_index(ds: Column, mode: Column) -> Column:
    """A running integer per period: weeks since 1970-01-04, or months since year 0."""
    weekly = F.floor(F.datediff(ds, F.lit("1970-01-04").cast("date")) / 7)
    monthly = F.year(ds) * 12 + F.month(ds) - 1
    return F.when(mode == F.lit("weekly"), weekly).otherwise(monthly).cast("long")


def horizon(mode: Column) -> Column:
    """Forecast steps covering six months: 24 weeks or 6 months."""
    return F.when(mode == F.lit("weekly"), F.lit(WEEKLY_HORIZON)).otherwise(F.lit(MONTHLY_HORIZON))


def calendar_days(as_of: Column, months: int) -> Column:
    """Calendar days from ``as_of`` to ``as_of`` plus ``months`` months."""
    d = F.to_date(as_of)
    return F.datediff(F.add_months(d, months), d)
