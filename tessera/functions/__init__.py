"""Column-level functions: exact ratios, text tests, dates and distances.

All of them build built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from tessera.functions.dates import duration_seconds, month_label, parse_compact_day
from tessera.functions.geo import EARTH_RADIUS_KM, great_circle_km
from tessera.functions.numeric import int_div, percent_change, rounded_ratio
from tessera.functions.text import (contains_ignore_case, join_name, parse_decimal_text,
                                    whole_word)

__all__ = [
    "EARTH_RADIUS_KM", "contains_ignore_case", "duration_seconds", "great_circle_km",
    "int_div", "join_name", "month_label", "parse_compact_day", "parse_decimal_text",
    "percent_change", "rounded_ratio", "whole_word",
]
