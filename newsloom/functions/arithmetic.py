"""Arithmetic that fails on 64-bit overflow whether or not the session is in ANSI mode. Inputs must not be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    try_multiply,
    try_sum,
)


def _raise_on_overflow(result: Column) -> Column:
    return coalesce(result, raise_error("a matrix value overflows 64 bits"))


def checked_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two values, raising an error on overflow."""
    return _raise_on_overflow(try_multiply(left, right))


def checked_sum(values: Column | str) -> Column:
    """Sum a group's values, raising an error on overflow."""
    return _raise_on_overflow(try_sum(values))


def wide_sum(values: str) -> Column:
    """Sum as decimals. Slower than :func:`checked_sum`, but fails only if the total overflows, in any row order."""
    return _raise_on_overflow(
        F.sum(col(values).cast("decimal(38, 0)")).try_cast("bigint")
    )


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
