"""Sparse matrices in coordinate (COO) format ``(i, j, v)``. Explicit zeros and zero sums are preserved."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from newsloom.functions.arithmetic import checked_product, checked_sum
from newsloom.operators.skew import SaltedRows, grid_join
from newsloom.storage import IterationCheckpoints, materialize


def cells(entries: DataFrame, *keys: str) -> DataFrame:
    """Drop null values and sum duplicate entries, giving the one entry per cell that the other operators expect."""
    return (
        entries.where(col("v").isNotNull())
        .groupBy(*keys, "i", "j")
        .agg(checked_sum("v").alias("v"))
    )


def transpose(matrix: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Swap rows and columns."""
    return matrix.select(
        col("j").alias("i"), col("i").alias("j"), "v", *passthrough_cols
    )


def _terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(i, j, v)`` for each term of a matrix product, using a grid join to handle skewed inner indices."""
    a = left.select("i", col("j").alias("m"), col("v").alias("a"))
    b = right.select(col("i").alias("m"), "j", col("v").alias("b"))
    return grid_join(a, b, ["m"]).select("i", "j", checked_product("a", "b").alias("v"))


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. Terms are summed map-side before the shuffle; overflow fails the job."""
    return _terms(left, right).groupBy("i", "j").agg(checked_sum("v").alias("v"))


def gram_matrix(matrix: DataFrame) -> DataFrame:
    """Return ``(j, k, v, n_rows)`` for ``j <= k``: each column pair's inner product and number of shared rows."""
    upper_triangle = (
        _terms(transpose(matrix), matrix)
        .toDF("j", "k", "v")
        .where(col("j") <= col("k"))
    )
    return upper_triangle.groupBy("j", "k").agg(
        checked_sum("v").alias("v"), count("*").alias("n_rows")
    )


def power_iteration(matrix: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate the dominant eigenvector and eigenvalue as ``(i, x, norm)``, starting from a vector of ones.

    The matrix is partitioned once. Each iteration shuffles only the vector and computes its norm while
    checkpointing it.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    matrix = materialize(matrix, "matrix")
    indices = matrix.select(explode(array("i", "j")).alias("i")).distinct()
    terms = matrix.select("i", col("v").cast("double").alias("y"))
    checkpoints = IterationCheckpoints("vector")
    with SaltedRows(matrix, ["j"]) as by_column:
        for _ in range(iterations):
            row_sums = terms.groupBy("i").agg(F.sum("y").alias("y"))
            product, metrics = checkpoints.write(
                row_sums, squares=F.sum(col("y") * col("y"))
            )
            norm = math.sqrt(metrics["squares"] or 0.0)
            vector = product.select("i", (col("y") / (norm or 1.0)).alias("x"))
            terms = by_column.lookup(vector.toDF("j", "x")).select(
                "i", (col("v") * col("x")).alias("y")
            )
    return (
        indices.join(vector, "i", "left")
        .fillna({"x": 0.0})
        .withColumn("norm", lit(norm))
    )
