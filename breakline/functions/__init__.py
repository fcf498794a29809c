"""Column expressions shared by the operators; all built-in Spark functions."""

from breakline.functions.dates import (
    day_bounds_epoch,
    day_start,
    dd_mm_yyyy,
    localize,
    wall_date,
)
from breakline.functions.numbers import clamp, fixed2_half_up, percent_over, shortfall

__all__ = [
    "clamp",
    "day_bounds_epoch",
    "day_start",
    "dd_mm_yyyy",
    "fixed2_half_up",
    "localize",
    "percent_over",
    "shortfall",
    "wall_date",
]
