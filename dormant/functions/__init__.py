"""Column expressions shared by every job; all built-in Spark functions, no UDFs."""

from dormant.functions.dates import (
    Month,
    month_index,
    month_index_of_period,
    ntz,
    period_of_index,
)
from dormant.functions.ids import normalize_member_id
from dormant.functions.maths import clip, dimension_mean, round_half_even
from dormant.functions.text import is_alert, parse_yes_no, second_dot_field, strip_edges

__all__ = [
    "Month",
    "clip",
    "dimension_mean",
    "is_alert",
    "month_index",
    "month_index_of_period",
    "normalize_member_id",
    "ntz",
    "parse_yes_no",
    "period_of_index",
    "round_half_even",
    "second_dot_field",
    "strip_edges",
]
