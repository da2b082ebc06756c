"""Exact money arithmetic in integer cents, as decimal(38,0)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def wide(c: Column | str | int) -> Column:
    if isinstance(c, int):
        return F.lit(c).cast(WIDE)
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(WIDE)


def cents(c: Column | str) -> Column:
    """Amount with two decimal places -> whole cents."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast(WIDE)


def from_cents(c: Column, precision: int = 18) -> Column:
    """Whole cents -> decimal(precision, 2) amount."""
    return (wide(c) * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)")


def from_units(c: Column, scale: int, precision: int) -> Column:
    """Whole units of 10^-scale -> decimal(precision, scale)."""
    return (wide(c) * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for b > 0 (no rounding of an inexact quotient)."""
    a, b = wide(a), wide(b)
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def div_half_up(a: Column, b: Column) -> Column:
    """Exact round(a / b) for b <> 0, halves away from zero."""
    a, b = wide(a), wide(b)
    size = floor_div(F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    return F.when((a < 0) == (b < 0), size).otherwise(-size)
