"""Tall-and-skinny dense matrices of doubles ``(j, vals)``: any number of rows and a small fixed width."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, forall, posexplode, size

from newsloom.operators.row_blocks import BlockLookup
from newsloom.operators.skew import SaltedRows
from newsloom.session import get_shuffle_partitions

_MAX_COLLECTED_FACTORS = 256


def filter_valid_rows(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows that contain exactly ``width`` finite numbers."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    all_finite = forall("vals", lambda value: F.abs(value) < float("inf"))
    return rows.where((size("vals") == width) & all_finite)


def sparse_times_tall(
    by_column: SaltedRows | BlockLookup, rows: DataFrame, width: int
) -> DataFrame:
    """Multiply a sparse matrix keyed on ``j`` by a tall matrix. The result is also tall, so products can be chained.

    Rows are joined as arrays and summed as ``width`` scalar columns, which a hash aggregate combines before the shuffle.
    """
    sums = array(*(F.sum(col("v") * col("vals")[k]) for k in range(width)))
    return by_column.lookup(rows).groupBy("i").agg(sums.alias("vals")).toDF("j", "vals")


def to_entries(rows: DataFrame, decimals: int) -> DataFrame:
    """Return ``(i, k, v)`` for every cell, rounded to ``decimals`` places."""
    entries = rows.select(col("j").alias("i"), posexplode("vals").alias("k", "v"))
    return entries.withColumn("v", F.round("v", decimals))


def multiply_by_local_matrix(vals: str, local_matrix: np.ndarray) -> Column:
    """Multiply the row vector in column ``vals`` by a small local matrix."""
    dot_products = (
        " + ".join(
            f"{vals}[{k}] * {float(factor)!r}D" for k, factor in enumerate(column)
        )
        for column in local_matrix.T
    )
    return expr(f"array({', '.join(dot_products)})")


def compute_r_factors(rows: DataFrame, width: int) -> DataFrame:
    """Reduce each partition to at most ``width`` rows with the same singular values and right singular vectors.

    These rows are the R factor of the partition's QR decomposition. Unlike forming the Gram matrix, this does not
    square the condition number, so small singular values are preserved alongside a dominant one.
    """

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((0, width))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack(
                    [r_factor, batch["vals"].flatten().to_numpy().reshape(-1, width)]
                ),
                "r",
            )
        yield pa.record_batch(
            {"vals": pa.array(list(r_factor), pa.list_(pa.float64()))}
        )

    return rows.select("vals").mapInArrow(factorize_partition, "vals array<double>")


def truncated_svd(
    rows: DataFrame, width: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``rank`` largest singular values and their right singular vectors (as columns) in one pass.

    Each vector's sign is chosen so that its largest-magnitude element is positive. Empty input gives empty arrays.
    """
    if not 1 <= rank <= width:
        raise ValueError(f"the rank must be between 1 and {width}")
    n_partitions = min(
        get_shuffle_partitions(rows.sparkSession), _MAX_COLLECTED_FACTORS
    )
    r_rows = compute_r_factors(
        compute_r_factors(rows, width).repartition(n_partitions), width
    ).collect()
    if not r_rows:
        return np.zeros(0), np.zeros((width, 0))
    stacked = np.vstack([[row.vals for row in r_rows], np.zeros((width, width))])
    _, singular_values, vt = np.linalg.svd(stacked, full_matrices=False)
    vectors = vt[:rank].T
    return singular_values[:rank], vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), range(rank)]
    )
