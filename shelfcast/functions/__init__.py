"""Column expressions shared by the operators: date parsing, calendar fields and missing-value tests."""

from shelfcast.functions.dates import (
    calendar_columns,
    cyclical_columns,
    day_of_week,
    is_iso_date_text,
    parse_iso_date,
    weekend_flag,
)
from shelfcast.functions.values import is_floating, is_missing, is_numeric, nan_to_null, numeric_columns

__all__ = [
    "calendar_columns", "cyclical_columns", "day_of_week", "is_iso_date_text", "parse_iso_date", "weekend_flag",
    "is_floating", "is_missing", "is_numeric", "nan_to_null", "numeric_columns",
]
