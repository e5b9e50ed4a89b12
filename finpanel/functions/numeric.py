"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, digits: int) -> Column:
    """floor(x * 10^n + 0.5) / 10^n: the rounding the published scores use."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def is_finite(col: Column) -> Column:
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or(col: Column, fill) -> Column:
    """`col` when finite; NaN and +-Infinity become `fill` (null stays null)."""
    fill_col = fill if isinstance(fill, Column) else F.lit(fill)
    return F.when(col.isNull(), col).when(is_finite(col), col).otherwise(fill_col)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0 (ANSI-safe)."""
    return F.try_divide(num, den)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)
