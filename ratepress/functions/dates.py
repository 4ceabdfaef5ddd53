"""Date expressions: reporting windows, parsing, padding and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns tried in order when a source does not state one: ISO first,
# then day-first.  Month-first is never tried, so 01.06.2025 is 1 June.
DATE_PATTERNS = ["yyyy-M-d", "d.M.yyyy"]

# Text of the summary row that closes every monthly report ("monthly average").
SUMMARY_LABEL = "Среднее за месяц"

# Sheet name of the twelve-period workbook ("rate for the year").
PERIOD_SHEET = "Курс за год"


def try_date(c: Column, pattern: str) -> Column:
    """Parse a date with one pattern; text that does not match gives null."""
    return F.call_function("try_to_date", c, F.lit(pattern))


def parse_date_any(c: Column, patterns=None) -> Column:
    """Parse a date trying each pattern in order; null when none matches."""
    if patterns:
        return F.coalesce(*[try_date(c, p) for p in patterns])
    # A failed try costs far more than a date read, so each pattern is tried only on texts with its separator.
    iso, day_first = DATE_PATTERNS
    return F.coalesce(F.when(F.contains(c, F.lit("-")), try_date(c, iso)),
                      F.when(F.contains(c, F.lit(".")), try_date(c, day_first)))


def report_month(as_of: Column) -> Column:
    """First day of the calendar month before `as_of` (2024-03-31 gives 2024-02-01)."""
    return F.add_months(F.trunc(as_of, "MM"), -1)


def month_start(d: Column) -> Column:
    """First day of the month of `d`."""
    return F.trunc(d, "MM")


def month_end(d: Column) -> Column:
    """Last day of the month of `d`."""
    return F.last_day(d)


def pad_start(start: Column, days: Column) -> Column:
    """Widen a window start by `days` so that gap filling has a seed."""
    return F.date_sub(start, F.coalesce(days, F.lit(0)))


def pad_end(end: Column, days: Column) -> Column:
    """Widen a window end by `days`."""
    return F.date_add(end, F.coalesce(days, F.lit(0)))


def day_range(start: Column, end: Column) -> Column:
    """Every day from `start` to `end`, both included; empty when reversed."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def format_date(d: Column, pattern: str) -> Column:
    """Render a date with a pattern such as dd.MM.yyyy, yyyy-MM-dd, dd/MM/yyyy or d/M/yyyy."""
    return F.date_format(d, pattern)


def format_dmy(d: Column) -> Column:
    """Render a date as dd.MM.yyyy, the display form of every report."""
    return format_date(d, "dd.MM.yyyy")



def month_label(month: Column) -> Column:
    """Sheet name of a report month, such as 'June, 2025' (English month names)."""
    return F.date_format(month, "MMMM, yyyy")
