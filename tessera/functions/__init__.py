"""Column expressions: lenient casts, currency aliasing, classification and rounding."""

from tessera.functions.columns import (
    alias_currency,
    asset_class_of,
    lenient_date,
    lenient_double,
    lenient_long,
    nan_to_null,
    round_half_up,
    sql_string_list,
)

__all__ = [
    "alias_currency",
    "asset_class_of",
    "lenient_date",
    "lenient_double",
    "lenient_long",
    "nan_to_null",
    "round_half_up",
    "sql_string_list",
]
