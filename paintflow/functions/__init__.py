"""Column expressions shared by the operators."""

from paintflow.functions.columns import (
    TRUE_FLAGS,
    as_column,
    blank_to_null,
    first_13,
    is_true_flag,
    normalize_tag,
    shop_instant,
    shop_wall_clock,
    trim_spaces,
)

__all__ = [
    "TRUE_FLAGS",
    "as_column",
    "blank_to_null",
    "first_13",
    "is_true_flag",
    "normalize_tag",
    "shop_instant",
    "shop_wall_clock",
    "trim_spaces",
]
