"""Column expressions used across the jobs; all are built-in Spark functions."""

from tillroll.functions.columns import (
    elapsed_days,
    is_cancelled,
    nan_to_null,
    round_half_away,
    round_half_even,
    year_month,
)

__all__ = [
    "elapsed_days",
        "is_cancelled",
    "nan_to_null",
    "round_half_away",
    "round_half_even",
    "year_month",
]
