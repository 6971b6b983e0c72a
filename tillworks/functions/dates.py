"""Date expressions that are independent of the time zone, locale and current time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.bands import label_at

DAY_NAMES = tuple("Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split())
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)


def weekday_number(date: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def day_name(date: Column) -> Column:
    return label_at(DAY_NAMES, weekday_number(date))


def month_name(date: Column) -> Column:
    return label_at(MONTH_NAMES, F.month(date))


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_year(month_idx: Column) -> Column:
    return F.floor(month_idx / 12).cast("int")


def month_end(month_idx: Column) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(
        F.make_date(month_index_to_year(month_idx), F.pmod(month_idx, 12) + 1, F.lit(1))
    )


def month_index_to_label(month_idx: Column) -> Column:
    """Format a month index as ``yyyy-MM``, e.g. 2023-04."""
    label = F.format_string(
        "%04d-%02d", month_index_to_year(month_idx), F.pmod(month_idx, 12) + 1
    )
    return F.when(month_idx.isNotNull(), label)


def time_index(month_idx: Column, first_year: Column) -> Column:
    """Rebase a month index so that January of ``first_year`` is 1."""
    return month_idx - first_year * 12 + 1
