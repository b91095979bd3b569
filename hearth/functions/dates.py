"""Calendar expressions. Monthly data is always labelled at month end."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month columns of the wide releases: "m_" and the month-end date, or in raw downloads the plain date.
MONTH_COLUMN = re.compile(r"^(?:m_(\d{4})_(\d{2})_(\d{2})|(\d{4})-(\d{2})-(\d{2}))$")


def month_column_date(name: str) -> datetime.date:
    """The month-end date a wide-file column stands for (``m_2024_02_29`` or ``2024-02-29``)."""
    match = MONTH_COLUMN.match(name)
    if not match:
        raise ValueError(f"not a month column: {name!r}")
    return datetime.date(*(int(part) for part in match.groups() if part))


def month_end(col: Column) -> Column:
    """Rolls a date to the last day of its month; a month end stays put."""
    return F.last_day(col)


def next_month_end(col: Column) -> Column:
    """The first month end strictly after the date (Jan 15 gives Jan 31)."""
    return F.last_day(F.date_add(col, 1))


def shift_months(col: Column, months: int) -> Column:
    """Shifts by calendar months, keeping the day where it exists and
    clipping it to the month's last day otherwise (2025-02-28 minus 12
    months is 2024-02-28, 2024-03-31 minus 1 is 2024-02-29)."""
    return F.add_months(col, months)
