"""Numeric parsing and arithmetic expressions that never raise on invalid input."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    lit,
    signum,
    size,
    sort_array,
    try_divide,
    when,
)

# Optional sign, ASCII digits with at most one decimal point, optional exponent. Surrounding spaces are allowed.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Above this magnitude, the multiplication in ``quantize`` could overflow.
_MAX_QUANTIZABLE_VALUE = 1e290


def finite_decimal(value: Column) -> Column:
    """Parse the value as a double, returning null unless it is a finite decimal number.

    A plain cast is too lenient for lab results: it accepts ``NaN``, ``inf``, ``1.0d`` and ``3f``.
    """
    text = value.cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def quantize(value: Column, bits: int) -> Column:
    """Round to ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic, so it can bin a column of any magnitude without scanning the data first.
    """
    clamped = when(
        F.abs(value) > _MAX_QUANTIZABLE_VALUE, signum(value) * _MAX_QUANTIZABLE_VALUE
    ).otherwise(value)
    scaled = clamped * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, whereas ``lit`` makes one call per element."""
    return expr(
        f"cast(array({', '.join(f'{value!r}D' for value in values)}) as array<double>)"
    )


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers without making one JVM call per element."""
    return from_json(lit(str([int(value) for value in values])), "array<bigint>")


def stable_mean(values: Column) -> Column:
    """Return the mean of a small array, or null if it is empty.

    Elements are summed in sorted order, so the result is bit-identical regardless of input row order.
    """
    total = aggregate(sort_array(values), lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))
