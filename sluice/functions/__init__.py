"""Column expressions: typing raw text, flags and calendar parts, CSV fields."""

from sluice.functions.calendar import calendar_parts, iso_week, iso_year
from sluice.functions.csvtext import (
    csv_fields,
    strip_line,
    unquote_field,
)
from sluice.functions.features import above, below, days_between, is_weekend
from sluice.functions.parsing import (
    cast_or,
    exact_sum,
    parse_date,
    parse_integer,
    parse_number,
    yes_no_flag,
)

__all__ = [
    "above",
    "below",
    "calendar_parts",
    "cast_or",
    "csv_fields",
    "days_between",
    "exact_sum",
    "is_weekend",
    "iso_week",
    "iso_year",
    "parse_date",
    "parse_integer",
    "parse_number",
    "strip_line",
    "unquote_field",
    "yes_no_flag",
]
