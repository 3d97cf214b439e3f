"""Test exact matrix jobs against pure-Python, dictionary-based reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.operators import dense
from newsloom.plans import matrices, streams
from newsloom.schemas import ENTRIES_SCHEMA
from tests.compare import assert_rows
from tests.odd_tables import write_tables


def get_sparse_cells(tables, side):
    cells = Counter()
    for entry in tables.sparse_entries:
        if entry.side == side and entry.v is not None:
            cells[entry.i, entry.j] += entry.v
    return cells


def get_dense_cells(tables):
    cells = defaultdict(dict)
    for pair_id, side, i, vals in tables.dense_rows:
        cells[pair_id, side] |= {
            (i, j): value for j, value in enumerate(vals or []) if value is not None
        }
    return cells


def get_tall_cells(tables):
    valid_rows = [
        r
        for r in tables.tall_rows
        if len(r.vals or []) == 16 and np.isfinite(np.array(r.vals, float)).all()
    ]
    return {(row.j, k): value for row in valid_rows for k, value in enumerate(row.vals)}


def multiply_cells(left, right):
    right_rows, product = defaultdict(list), Counter()
    for (m, j), value in right.items():
        right_rows[m].append((j, value))
    for (i, m), a in left.items():
        for j, b in right_rows[m]:
            product[i, j] += a * b
    return product


def cells_to_entries(cells, *key):
    return [(*key, i, j, value) for (i, j), value in cells.items()]


def test_sparse_product_in_batch_and_streaming_modes(spark, data_dir, tables, tmp_path):
    expected = cells_to_entries(
        multiply_cells(get_sparse_cells(tables, "a"), get_sparse_cells(tables, "b"))
    )
    matrices.sparse_matrix_multiply(spark, data_dir, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/product"), expected)
    assert_rows(streams.stream_matrix_product(spark, data_dir), expected)


def test_sparse_gram_matrix(spark, data_dir, tables):
    a = get_sparse_cells(tables, "a")
    transposed = {(j, i): value for (i, j), value in a.items()}
    n_rows = multiply_cells(dict.fromkeys(transposed, 1), dict.fromkeys(a, 1))
    expected = [
        (j, k, value, n_rows[j, k])
        for (j, k), value in multiply_cells(transposed, a).items()
        if j <= k
    ]
    assert_rows(matrices.sparse_gram_matrix(spark, data_dir), expected)


def test_sparse_times_dense_and_chain_product(spark, data_dir, tables):
    a = get_sparse_cells(tables, "a")
    b = get_sparse_cells(tables, "b")
    tall = get_tall_cells(tables)
    assert_rows(
        matrices.sparse_times_dense(spark, data_dir),
        cells_to_entries(multiply_cells(a, tall)),
        6e-7,
    )
    assert_rows(
        matrices.matrix_chain_product(spark, data_dir),
        cells_to_entries(multiply_cells(multiply_cells(a, b), tall)),
        6e-7,
    )


@pytest.mark.parametrize("width", [64, 3])
def test_sparse_to_dense_blocks(spark, data_dir, tables, width):
    blocks = defaultdict(lambda: [0] * width)
    for side, i, j, value in tables.sparse_entries:
        if value is not None:
            blocks[side, i, j // width][j % width] += value
    assert_rows(
        matrices.sparse_to_dense_blocks(spark, data_dir, width),
        [(*key, vals) for key, vals in blocks.items()],
    )


def test_entries_to_blocks_fails_only_if_final_cell_sum_overflows(spark):
    def pivot(values):
        return dense.entries_to_blocks(
            spark.createDataFrame([(0, 1, v) for v in values], ENTRIES_SCHEMA).coalesce(
                1
            ),
            2,
        )

    assert_rows(pivot([2**62, 2**62, -1]), [(0, 0, [0, 2**63 - 1])])
    with pytest.raises(Exception, match="overflows 64 bits"):
        pivot([2**62, 2**62]).collect()


def test_matrix_to_entries_round_trip(spark, data_dir, tables, tmp_path):
    cells = get_dense_cells(tables)
    entries = [
        entry
        for key, matrix_cells in cells.items()
        for entry in cells_to_entries(matrix_cells, *key)
    ]
    assert_rows(matrices.matrix_to_entries(spark, data_dir, str(tmp_path)), entries)
    rows = [
        (
            pair.pair_id,
            side,
            i,
            [cells[pair.pair_id, side].get((i, j), 0) for j in range(width)],
        )
        for pair in tables.matrix_pairs
        for side, (height, width) in zip("ab", (pair[1:3], pair[2:4]))
        for i in range(height if width > 0 else 0)
    ]
    assert_rows(
        matrices.entries_to_matrix(spark, data_dir, f"{tmp_path}/entries"), rows
    )


def test_entries_to_matrix_matches_numpy_with_missing_rows_and_cells(spark, tmp_path):
    entries = [(0, 0, 5), (0, 299, -1), (3, 257, 2), (3, 257, 4), (3, 1, 0)]
    matrix = np.zeros((5, 300), int)
    np.add.at(matrix, tuple(zip(*entries))[:2], [value for _, _, value in entries])
    invalid_entries = [(5, 0, 9), (0, 300, 9), (-1, 0, 9), (1, -1, 9), (2, 2, None)]
    keyed_entries = [(7, "a", *entry) for entry in entries + invalid_entries]
    entries_df = spark.createDataFrame(
        keyed_entries, f"pair_id bigint, side string, {ENTRIES_SCHEMA}"
    )
    entries_df.write.parquet(f"{tmp_path}/entries")
    input_dir = write_tables(tmp_path, matrix_pairs=[(7, 5, 300, 0)])
    pivoted_df = matrices.entries_to_matrix(spark, input_dir, f"{tmp_path}/entries")
    assert_rows(pivoted_df, [(7, "a", i, row) for i, row in enumerate(matrix.tolist())])


def test_dense_products_as_entries_and_as_rows(spark, data_dir, tables):
    cells = get_dense_cells(tables)
    pair_ids = {row.pair_id for row in [*tables.dense_rows, *tables.matrix_pairs]}
    products = {
        key: multiply_cells(cells[key, "a"], cells[key, "b"]) for key in pair_ids
    }
    entries = [
        entry
        for key, product in products.items()
        for entry in cells_to_entries(product, key)
    ]
    assert_rows(matrices.matrix_multiply(spark, data_dir), entries)
    valid_pairs = [pair for pair in tables.matrix_pairs if pair.n_cols > 0]
    rows = [
        (key, i, [products[key][i, j] for j in range(n_cols)])
        for key, n, _, n_cols in valid_pairs
        for i in range(n)
    ]
    assert_rows(matrices.matrix_product_dense(spark, data_dir), rows)


def test_matrix_shape_check_reports_and_quarantines_invalid_rows(
    spark, data_dir, tables, tmp_path
):
    rows_by_matrix = defaultdict(dict)
    report = []
    quarantined = []
    for pair_id, side, i, vals in tables.dense_rows:
        rows_by_matrix[pair_id, side][i] = vals
    for pair in tables.matrix_pairs:
        for side, (height, width) in zip("ab", (pair[1:3], pair[2:4])):
            rows = rows_by_matrix[pair.pair_id, side]
            extra = rows.keys() - range(height)
            malformed = {
                i
                for i in rows.keys() - extra
                if rows[i] is None or None in rows[i] or len(rows[i]) != width
            }
            counts = len(range(height) - rows.keys()), len(extra), len(malformed)
            report.append((pair.pair_id, side, *counts, not any(counts)))
            problems = dict.fromkeys(extra, "extra") | dict.fromkeys(
                malformed, "malformed"
            )
            quarantined += [
                (pair.pair_id, side, i, rows[i], problem)
                for i, problem in problems.items()
            ]
    assert_rows(matrices.matrix_shape_check(spark, data_dir, str(tmp_path)), report)
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)
