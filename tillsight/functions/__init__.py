"""Column expressions shared by the operators: dates, rounding and report labels."""

from tillsight.functions.columns import (
    clip_at_zero,
    money_label,
    month_label,
    month_start,
    round_half_up,
    short_label,
    ts_literal,
    whole_days,
)

__all__ = ["clip_at_zero", "money_label", "month_label", "month_start", "round_half_up",
           "short_label", "ts_literal", "whole_days"]
