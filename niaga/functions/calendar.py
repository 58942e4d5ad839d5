"""Calendar column expressions: ISO weeks, week labels, months, week of month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from niaga.functions.text import as_col


def week_start(d: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(as_col(d), "week")


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(as_col(d))


def iso_year(d: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), as_col(d)).cast("int")


def week_label(d: Column | str) -> Column:
    """'<Monday> to <Sunday> week <ISO week>' with yyyy-MM-dd dates."""
    monday = week_start(d)
    return F.concat(
        F.date_format(monday, "yyyy-MM-dd"),
        F.lit(" to "),
        F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"),
        F.lit(" week "),
        F.weekofyear(monday).cast("string"),
    )


def month_label(d: Column | str) -> Column:
    """English three-letter month abbreviation."""
    return F.date_format(as_col(d), "MMM")


def month_label_of(month: Column | str) -> Column:
    """Month abbreviation from a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), as_col(month), F.lit(1)), "MMM")


def month_start(d: Column | str) -> Column:
    return F.trunc(as_col(d), "month")


def weekday_monday0(d: Column | str) -> Column:
    """Weekday with Monday = 0 to Sunday = 6."""
    return F.weekday(as_col(d))


def week_of_month(d: Column | str) -> Column:
    """ceil((day of month + weekday of the month's first day) / 7), Monday = 0."""
    d = as_col(d)
    return F.ceil((F.dayofmonth(d) + weekday_monday0(F.trunc(d, "month"))) / F.lit(7)).cast("int")


def week_first_in_month(d: Column | str) -> Column:
    d = as_col(d)
    return F.greatest(week_start(d), F.trunc(d, "month"))


def week_last_in_month(d: Column | str) -> Column:
    d = as_col(d)
    return F.least(F.date_add(week_start(d), 6), F.last_day(d))


def parse_report_date(value: Column | str) -> Column:
    """A report date cell: its first ten characters read as yyyy-MM-dd, else null."""
    v = as_col(value)
    return F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd")


def parse_iso_date(value: Column | str) -> Column:
    """A strict yyyy-MM-dd text date; anything else (or an impossible date) is null."""
    v = as_col(value)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
