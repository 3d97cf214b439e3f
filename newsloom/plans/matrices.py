"""Matrix jobs over pairs of dense matrices, two large sparse matrices and a tall-and-skinny dense matrix."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from newsloom import schemas, storage
from newsloom.operators import dense, dense_checks, sparse, tall
from newsloom.operators.dense_approx import approximate_product
from newsloom.operators.skew import SaltedRows
from newsloom.sources.tables import read_table, get_table_path

TALL_WIDTH = 16
_DECIMALS = 6
# The matrix_pairs columns holding the row and column counts of the left (a), right (b) and product (c) matrices.
_SIZES = {
    "a": ("n_rows", "n_inner"),
    "b": ("n_inner", "n_cols"),
    "c": ("n_rows", "n_cols"),
}

DECLARED_SHAPES_SQL = """
SELECT pair_id, unnest(['a', 'b']) AS side, unnest([n_rows, n_inner]) AS height, unnest([n_inner, n_cols]) AS width
FROM matrix_pairs
"""
SPARSE_CELLS_SQL = "SELECT side, i, j, sum(v)::BIGINT AS v FROM sparse_entries WHERE v IS NOT NULL GROUP BY 1, 2, 3"
TALL_CELLS_SQL = """
SELECT j, (generate_subscripts(vals, 1) - 1)::INT AS k, unnest(vals) AS v
FROM tall_rows WHERE len(vals) = 16 AND list_count(vals) = 16 AND isfinite(list_sum(vals))
"""


def _rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, data_dir, "dense_rows")
    return rows.where(col("side") == "a").drop("side"), rows.where(
        col("side") == "b"
    ).drop("side")


def _select_shapes(pairs: DataFrame, side: str) -> DataFrame:
    return pairs.select("pair_id", *_SIZES[side]).toDF("pair_id", "n_rows", "n_cols")


def _read_nonempty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_pairs").where(
        least("n_rows", "n_inner", "n_cols") > 0
    )


def _union_by_side(dfs_by_side: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("side", lit(side)) for side, df in dfs_by_side.items()),
    )


def _read_sparse_entries(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    entries = read_table(spark, data_dir, "sparse_entries")
    return entries.where((col("side") == side) & col("v").isNotNull()).drop("side")


def _read_tall_rows(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    return tall.filter_valid_rows(read_table(spark, data_dir, "tall_rows"), width)


MATRIX_TO_ENTRIES_SQL = """
SELECT * FROM (SELECT pair_id, side, i, generate_subscripts(vals, 1) - 1 AS j, unnest(vals) AS v
               FROM (SELECT DISTINCT * FROM dense_rows))
WHERE v IS NOT NULL
"""


def matrix_to_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert dense matrix rows to coordinate (COO) entries and write them as a table."""
    output_dir = output_dir or storage.new_scratch_path(spark, "entries")
    entries = dense.rows_to_entries(
        read_table(spark, data_dir, "dense_rows").distinct()
    )
    return storage.save(entries, f"{output_dir}/entries")


ENTRIES_TO_MATRIX_SQL = f"""
SELECT pair_id, side, i, list(coalesce(v, 0) ORDER BY j) AS vals
FROM (SELECT *, unnest(range(width)) AS j FROM (SELECT *, unnest(range(height)) AS i FROM ({DECLARED_SHAPES_SQL})))
LEFT JOIN ({MATRIX_TO_ENTRIES_SQL}) USING (pair_id, side, i, j) GROUP BY 1, 2, 3
"""


def entries_to_matrix(
    spark: SparkSession, data_dir: str, entries_path: str | None = None
) -> DataFrame:
    """Pivot coordinate (COO) entries back into dense rows of each matrix's declared shape.

    Reads the entries from ``entries_path`` if given, otherwise from the output of :func:`matrix_to_entries`. Missing
    cells are zero-filled and out-of-bounds cells are dropped, so the result passes the shape check.
    """
    entries = (
        spark.read.parquet(entries_path)
        if entries_path
        else matrix_to_entries(spark, data_dir)
    )
    entries = schemas.enforce_schema(
        entries,
        f"pair_id bigint, side string, {schemas.ENTRIES_SCHEMA}",
        "matrix entries",
    )
    pairs = read_table(spark, data_dir, "matrix_pairs")
    cells = {
        side: sparse.cells(entries.where(col("side") == side), "pair_id")
        for side in "ab"
    }
    rows = {
        side: dense.tiles_to_rows(
            dense.entries_to_tiles(cells[side]), _select_shapes(pairs, side)
        )
        for side in cells
    }
    return _union_by_side(rows).select("pair_id", "side", "i", "vals")


SPARSE_TO_DENSE_BLOCKS_SQL = f"""
WITH cells AS (SELECT *, j >> 6 AS block, j & 63 AS k FROM ({SPARSE_CELLS_SQL}))
SELECT side, i, block, list(coalesce(v, 0) ORDER BY k) AS vals
FROM (SELECT *, unnest(range(64)) AS k FROM (SELECT DISTINCT side, i, block FROM cells))
LEFT JOIN cells USING (side, i, block, k) GROUP BY 1, 2, 3
"""


def sparse_to_dense_blocks(
    spark: SparkSession, data_dir: str, block_width: int = 64
) -> DataFrame:
    """Pivot the sparse matrices into dense row blocks of fixed width, so any width works without a declared shape."""
    return dense.entries_to_blocks(
        read_table(spark, data_dir, "sparse_entries"), block_width, "side"
    )


MATRIX_MULTIPLY_SQL = f"""
WITH cells AS ({MATRIX_TO_ENTRIES_SQL})
SELECT a.pair_id, a.i, b.j, sum(a.v * b.v)::BIGINT AS v
FROM cells a JOIN cells b ON a.pair_id = b.pair_id AND a.j = b.i
WHERE a.side = 'a' AND b.side = 'b' GROUP BY 1, 2, 3
"""


def matrix_multiply(
    spark: SparkSession, data_dir: str, tile: int = dense.TILE_SIZE
) -> DataFrame:
    """Compute the exact product of each pair of dense integer matrices, ignoring their declared shapes."""
    return dense.multiply(*_rows(spark, data_dir), tile)


MATRIX_PRODUCT_DENSE_SQL = f"""
SELECT pair_id, i, list(coalesce(v, 0) ORDER BY j) AS vals
FROM (SELECT pair_id, i, unnest(range(n_cols)) AS j FROM (SELECT *, unnest(range(n_rows)) AS i FROM matrix_pairs))
LEFT JOIN ({MATRIX_MULTIPLY_SQL}) USING (pair_id, i, j) GROUP BY 1, 2
"""


def matrix_product_dense(
    spark: SparkSession, data_dir: str, tile: int = dense.TILE_SIZE
) -> DataFrame:
    """Return each pair's product as dense rows of its declared shape, with missing cells zero-filled."""
    product = dense.multiply_tiles(
        *(dense.rows_to_tiles(rows, tile) for rows in _rows(spark, data_dir))
    )
    return dense.tiles_to_rows(
        product, _select_shapes(read_table(spark, data_dir, "matrix_pairs"), "c"), tile
    )


def matrix_power(
    spark: SparkSession, data_dir: str, exponent: int = 5, tile: int = dense.TILE_SIZE
) -> DataFrame:
    """Raise each square left matrix to the power ``exponent`` and return every cell of the result."""
    shapes = _select_shapes(read_table(spark, data_dir, "matrix_pairs"), "a").where(
        col("n_rows") == col("n_cols")
    )
    tiles = dense.rows_to_tiles(
        dense.clip_rows(_rows(spark, data_dir)[0], shapes), tile
    )
    return dense.rows_to_entries(
        dense.tiles_to_rows(dense.power(tiles, exponent), shapes, tile)
    )


def random_matrix(
    spark: SparkSession, data_dir: str, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Generate two matrices of random digits per pair and write them as a ``dense_rows`` table for other jobs."""
    output_dir = output_dir or storage.new_scratch_path(spark, "random")
    pairs = _read_nonempty_pairs(spark, data_dir)
    rows = _union_by_side(
        {
            side: dense.generate_random_rows(_select_shapes(pairs, side), seed, side)
            for side in "ab"
        }
    )
    return storage.save(
        rows.select("pair_id", "side", "i", "vals"),
        get_table_path(output_dir, "dense_rows"),
    )


def random_matrix_product(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate two matrices of random digits per pair (sides a and b) and return them with their product (side c)."""
    pairs = _read_nonempty_pairs(spark, data_dir)
    a, b = (
        dense.generate_random_rows(_select_shapes(pairs, side), seed, side)
        for side in "ab"
    )
    entries = {
        "a": dense.rows_to_entries(a),
        "b": dense.rows_to_entries(b),
        "c": dense.multiply(a, b),
    }
    return _union_by_side(entries).select("pair_id", "side", "i", "j", "v")


def approx_matrix_product(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Approximate each product to within ``tolerance`` times the product of its operands' Frobenius norms."""
    pairs = _read_nonempty_pairs(spark, data_dir)
    a, b = (
        dense.clip_rows(rows, _select_shapes(pairs, side))
        for side, rows in zip("ab", _rows(spark, data_dir))
    )
    product = approximate_product(a, b, tolerance, seed)
    return dense.rows_to_entries(
        dense.tiles_to_rows(product, _select_shapes(pairs, "c"))
    )


MATRIX_SHAPE_CHECK_SQL = f"""
SELECT pair_id, side, greatest(height, 0) - count(i) FILTER (i >= 0 AND i < height) AS n_missing,
       count(i) FILTER (i < 0 OR i >= height) AS n_extra,
       count(i) FILTER (i >= 0 AND i < height AND (vals IS NULL OR len(vals) <> width OR list_count(vals) <> width))
           AS n_malformed,
       n_missing + n_extra + n_malformed = 0 AS ok
FROM ({DECLARED_SHAPES_SQL})
LEFT JOIN (SELECT DISTINCT * FROM dense_rows) USING (pair_id, side) GROUP BY pair_id, side, height
"""


def matrix_shape_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that stored matrices are complete and match their declared shapes, and quarantine invalid rows."""
    output_dir = output_dir or storage.new_scratch_path(spark, "shapes")
    pairs = read_table(spark, data_dir, "matrix_pairs")
    shapes = _union_by_side({side: _select_shapes(pairs, side) for side in "ab"})
    validated = dense_checks.validate_rows(
        read_table(spark, data_dir, "dense_rows"), shapes
    )
    validated.where(col("problem").isNotNull()).distinct().write.parquet(
        f"{output_dir}/quarantine"
    )
    return dense_checks.build_shape_report(validated, shapes)


SPARSE_MATRIX_MULTIPLY_SQL = f"""
WITH cells AS ({SPARSE_CELLS_SQL})
SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v
FROM cells a JOIN cells b ON a.j = b.i WHERE a.side = 'a' AND b.side = 'b' GROUP BY 1, 2
"""


def sparse_matrix_multiply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply the two large, skewed sparse matrices and write the product as coordinate entries."""
    output_dir = output_dir or storage.new_scratch_path(spark, "product")
    a, b = (
        storage.materialize(
            sparse.cells(_read_sparse_entries(spark, data_dir, side)), "cells"
        )
        for side in "ab"
    )
    return storage.save(sparse.multiply(a, b), f"{output_dir}/product")


SPARSE_GRAM_MATRIX_SQL = f"""
WITH cells AS (SELECT * FROM ({SPARSE_CELLS_SQL}) WHERE side = 'a')
SELECT a.j, b.j AS k, sum(a.v * b.v)::BIGINT AS v, count(*) AS n_rows
FROM cells a JOIN cells b ON a.i = b.i AND a.j <= b.j GROUP BY 1, 2
"""


def sparse_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``A^T A`` of the left sparse matrix, i.e. the inner products of its columns."""
    return sparse.gram_matrix(
        storage.materialize(
            sparse.cells(_read_sparse_entries(spark, data_dir, "a")), "cells"
        )
    )


SPARSE_TIMES_DENSE_SQL = f"""
SELECT a.i, x.k, round(sum(a.v * x.v), 6) AS v
FROM ({SPARSE_CELLS_SQL}) a JOIN ({TALL_CELLS_SQL}) x USING (j) WHERE a.side = 'a' GROUP BY 1, 2
"""


def sparse_times_dense(
    spark: SparkSession, data_dir: str, width: int = TALL_WIDTH
) -> DataFrame:
    """Multiply the left sparse matrix by the tall dense matrix, which is also too large to fit on a single node."""
    salted_entries = SaltedRows(_read_sparse_entries(spark, data_dir, "a"), ["j"])
    return tall.to_entries(
        tall.sparse_times_tall(
            salted_entries, _read_tall_rows(spark, data_dir, width), width
        ),
        _DECIMALS,
    )


MATRIX_CHAIN_PRODUCT_SQL = f"""
SELECT ab.i, x.k, round(sum(ab.v * x.v), 6) AS v
FROM ({SPARSE_MATRIX_MULTIPLY_SQL}) ab JOIN ({TALL_CELLS_SQL}) x USING (j) GROUP BY 1, 2
"""


def matrix_chain_product(
    spark: SparkSession, data_dir: str, width: int = TALL_WIDTH
) -> DataFrame:
    """Compute ``A (B X)`` for sparse A and B and tall X, evaluating right to left to avoid fill-in from ``A B``."""
    product = _read_tall_rows(spark, data_dir, width)
    for side in "ba":
        product = tall.sparse_times_tall(
            SaltedRows(_read_sparse_entries(spark, data_dir, side), ["j"]),
            product,
            width,
        )
    return tall.to_entries(product, _DECIMALS)


def power_iteration(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate the left sparse matrix's dominant eigenvector and eigenvalue by power iteration."""
    return sparse.power_iteration(
        sparse.cells(_read_sparse_entries(spark, data_dir, "a")), iterations
    )


def matrix_low_rank(
    spark: SparkSession,
    data_dir: str,
    rank: int = 4,
    width: int = TALL_WIDTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute a truncated SVD of the tall matrix, write the tall factor and return the singular values and loadings."""
    output_dir = output_dir or storage.new_scratch_path(spark, "low-rank")
    rows = _read_tall_rows(spark, data_dir, width)
    singular_values, singular_vectors = tall.truncated_svd(rows, width, rank)
    projection = tall.multiply_by_local_matrix("vals", singular_vectors).cast(
        "array<double>"
    )
    rows.select("j", projection.alias("vals")).write.parquet(
        f"{output_dir}/tall_factor"
    )
    component, k = np.indices((len(singular_values), width), np.int32).reshape(2, -1)
    loadings = {
        "singular_value": singular_values[component],
        "loading": singular_vectors[k, component],
    }
    return spark.createDataFrame(
        pa.table({"component": component + 1, "k": k, **loadings})
    )
