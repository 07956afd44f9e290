"""Column expressions shared by the analyses."""

from quarry.functions.expressions import (
    completed_years,
    gain_or_loss,
    int_percent,
    null_safe_join,
    round_decimal,
    round_ratio,
)

__all__ = [
    "completed_years",
    "gain_or_loss",
    "int_percent",
    "null_safe_join",
    "round_decimal",
    "round_ratio",
]
