"""Column expressions used by every report (all JVM-side, inside codegen)."""

from gridlens.functions.numbers import accounting_number, convert_unit, is_number, to_number
from gridlens.functions.text import (
    classify_keywords,
    clean_label,
    days_in_month,
    format_percent_label,
    map_values,
    month_start,
    year_prefix,
)
from gridlens.functions.encoding import decode_cp1252, is_valid_utf8

__all__ = [
    "accounting_number", "convert_unit", "is_number", "to_number",
    "classify_keywords", "clean_label", "days_in_month", "format_percent_label",
    "map_values", "month_start", "year_prefix", "decode_cp1252", "is_valid_utf8",
]
