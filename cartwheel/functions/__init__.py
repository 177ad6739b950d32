"""Column expressions shared by the operators: money, dates and text."""

from cartwheel.functions.columns import (
    calendar_months_between,
    date_key,
    discount_amount,
    divide,
    line_cost,
    line_total,
    round_half_up,
    trim_spaces,
    week_of_year_sunday,
)

__all__ = [
    "calendar_months_between",
    "date_key",
    "discount_amount",
    "divide",
    "line_cost",
    "line_total",
    "round_half_up",
    "trim_spaces",
    "week_of_year_sunday",
]
