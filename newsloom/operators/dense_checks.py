"""Validate stored matrix rows against their declared shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count_if,
    greatest,
    lit,
    size,
    when,
)

from newsloom.operators.skew import lookup

_MATRIX_KEY = ["pair_id", "side"]


def validate_rows(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the rows of declared matrices with a ``problem`` column: ``extra``, ``malformed`` or null if valid.

    ``shapes`` declares the matrices as ``(pair_id, side, n_rows, n_cols)``.
    """
    n_cols = col("n_cols")
    is_well_formed = n_cols.eqNullSafe(array_size(array_compact("vals"))) & (
        n_cols == size("vals")
    )
    problem = when((col("i") < 0) | (col("i") >= col("n_rows")), "extra").when(
        ~is_well_formed, "malformed"
    )
    return lookup(rows, shapes, _MATRIX_KEY).select(
        *rows.columns, problem.alias("problem")
    )


def build_shape_report(validated_rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Report ``n_missing``, ``n_extra``, ``n_malformed`` and an ``ok`` flag for each declared matrix."""
    problem = col("problem")
    counts = (
        validated_rows.select(*_MATRIX_KEY, "i", "problem")
        .distinct()
        .groupBy(*_MATRIX_KEY)
    )
    counts = counts.agg(
        count_if(~problem.eqNullSafe("extra")).alias("n_present"),
        count_if(problem == "extra").alias("n_extra"),
        count_if(problem == "malformed").alias("n_malformed"),
    )
    n_missing = greatest("n_rows", lit(0)) - col("n_present")
    report = shapes.join(counts, _MATRIX_KEY, "left").fillna(0)
    report = report.select(
        *_MATRIX_KEY, n_missing.alias("n_missing"), "n_extra", "n_malformed"
    )
    return report.withColumn("ok", greatest("n_missing", "n_extra", "n_malformed") == 0)
