"""Column expressions shared by the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from hearth.functions.dates import month_end, next_month_end, shift_months, month_column_date
from hearth.functions.numbers import nan_to_null, parse_number, safe_ratio, growth
from hearth.functions.names import principal_name

__all__ = [
    "month_end", "next_month_end", "shift_months", "month_column_date",
    "nan_to_null", "parse_number", "safe_ratio", "growth", "principal_name",
]
