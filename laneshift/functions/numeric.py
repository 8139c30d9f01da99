"""Exact sums and means of double readings.

A reading counts as the decimal number it prints as. Sums are exact, so a
result does not depend on floating-point order or on how partial aggregates
are merged across tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings below FAST with at most six decimals add up as longs, which is the
# quick way and the usual case. Others below WIDE add up as decimals. What is
# larger still, or not a number, adds up as doubles.
FAST, WIDE = 1e4, 1e9
_PART = "decimal(36,18)"


def exact_sum(value: Column) -> Column:
    """Aggregate: the sum of a double column, in the three parts that
    :func:`sum_to_double` and :func:`half_up_mean` take."""
    millionths = F.rint(value * F.lit(1e6))
    fast = (F.abs(value) < FAST) & (millionths / F.lit(1e6) == value)
    wide = F.abs(value) < WIDE
    return F.struct(
        F.sum(F.when(fast, millionths.cast("long"))).alias("millionths"),
        F.sum(F.when(~fast & wide, value.try_cast("decimal(28,18)"))).alias("decimals"),
        F.sum(F.when(~wide, value)).alias("doubles"),
    )


def merged_sum(parts: Column) -> Column:
    """Aggregate: several :func:`exact_sum` results as one."""
    return F.struct(
        F.sum(parts["millionths"]).alias("millionths"),
        F.sum(parts["decimals"]).alias("decimals"),
        F.sum(parts["doubles"]).alias("doubles"),
    )


def _decimal_part(total: Column) -> Column:
    """Both exact parts together, null if no reading is in them."""
    units = (total["millionths"].cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast(_PART)
    some = total["millionths"].isNotNull() | total["decimals"].isNotNull()
    zero = F.lit(0).cast(_PART)
    return F.when(some, F.coalesce(units, zero) + F.coalesce(total["decimals"].cast(_PART), zero))


def sum_to_double(total: Column) -> Column:
    """An :func:`exact_sum` as the nearest double; null if it adds nothing."""
    exact = _decimal_part(total).cast("double")
    return F.when(total["doubles"].isNull(), exact).otherwise(total["doubles"] + F.coalesce(exact, F.lit(0.0)))


def half_up_mean(total: Column, count: Column) -> Column:
    """An :func:`exact_sum` over ``count`` readings (positive), rounded half
    away from zero to two decimals. SQL ``div`` divides decimals exactly;
    ordinary division would round its quotient first."""
    exact = _decimal_part(total)
    half, whole = ((count.cast("decimal(18,0)") * F.lit(Decimal(x))).cast(_PART) for x in ("0.005", "0.01"))
    hundredths = F.call_function("div", F.abs(exact) + half, whole)
    rounded = F.when(exact < 0, -hundredths).otherwise(hundredths).cast("double") / F.lit(100.0)
    return F.when(total["doubles"].isNull(), rounded).otherwise(F.round(sum_to_double(total) / count, 2))
