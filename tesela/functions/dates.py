"""Date parsing and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with one- or two-digit month and day, e.g. 2024-1-10 or 2024-01-10
LOOSE_DATE_RE = r"^\d{4}-\d{1,2}-\d{1,2}$"
LOOSE_DATE_PATTERN = "yyyy-M-d"


def parse_loose_date(col: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text; null for nulls, other shapes and impossible dates."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(LOOSE_DATE_RE), F.try_to_date(c, LOOSE_DATE_PATTERN))


def year_month_text(col: Column | str) -> Column:
    return F.date_format(col, "yyyy-MM")


def day_month_year_text(col: Column | str) -> Column:
    return F.date_format(col, "dd/MM/yyyy")
