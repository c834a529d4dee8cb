"""Column expressions shared by the jobs."""

from basketry.functions.expressions import (
    cents,
    from_cents,
    idiv,
    joined_distinct,
    month_of,
    ntz_literal,
    round_ratio,
    sum_cents,
    whole_days,
)

__all__ = ["cents", "from_cents", "idiv", "joined_distinct", "month_of", "ntz_literal", "round_ratio", "sum_cents",
           "whole_days"]
