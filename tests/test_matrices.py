"""Test matrix operators against NumPy reference results."""

from collections import Counter

import numpy as np
import pytest

from newsloom import storage
from newsloom.operators import dense, dense_approx, sparse
from newsloom.plans import matrices
from newsloom.schemas import ENTRIES_SCHEMA
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import write_tables

DENSE_ROWS_SCHEMA = "pair_id bigint, i bigint, vals array<bigint>"


def create_dense_rows_df(spark, matrix):
    return spark.createDataFrame(
        [(0, i, list(map(int, row))) for i, row in enumerate(matrix)], DENSE_ROWS_SCHEMA
    )


def matrix_to_cells(matrix, pair_id=0):
    return [(pair_id, i, j, int(value)) for (i, j), value in np.ndenumerate(matrix)]


def get_declared_matrices(tables):
    arrays = {}
    for pair_id, *sizes in tables.matrix_pairs:
        n_rows, n_inner, n_cols = (max(size, 0) for size in sizes)
        arrays[pair_id, "a"], arrays[pair_id, "b"] = np.zeros(
            (n_rows, n_inner), int
        ), np.zeros((n_inner, n_cols), int)
    for pair_id, side, i, vals in tables.dense_rows:
        matrix = arrays.get((pair_id, side), np.zeros((0, 0)))
        if 0 <= i < len(matrix):
            row_values = [value or 0 for value in vals or []][: matrix.shape[1]]
            matrix[i, : len(row_values)] = row_values
    return arrays


def collect_arrays(df):
    """Collect ``(*key, i, j, v)`` entries into one NumPy array per key. Every cell must be present."""
    cells = {}
    for *key, i, j, value in sorted(collect_rows(df)):
        cells.setdefault(tuple(key), []).append((i, j, value))
    return {
        key: np.array([c[2] for c in group]).reshape(group[-1][0] + 1, group[-1][1] + 1)
        for key, group in cells.items()
    }


def test_multi_tile_and_chained_products(spark):
    rng = np.random.default_rng(0)
    a, b, c = (rng.integers(-9, 10, shape) for shape in [(55, 10), (10, 52), (52, 4)])
    product = dense.multiply(
        create_dense_rows_df(spark, a), create_dense_rows_df(spark, b), tile=3
    )
    assert_rows(product, matrix_to_cells(a @ b))
    assert_rows(
        dense.multiply(product, create_dense_rows_df(spark, c), tile=4),
        matrix_to_cells(a @ b @ c),
    )


def test_sparse_entries_round_trip_through_tiles(spark):
    entries = [(0, -7, -1, 1), (0, 0, 2, 0), (0, 0, 9, 3), (1, 2**62, 2**62 + 1, 4)]
    df = spark.createDataFrame(entries, "pair_id bigint, i bigint, j bigint, v bigint")
    assert_rows(dense.tiles_to_entries(dense.entries_to_tiles(df, 4), 4), entries)


@pytest.mark.parametrize("tile", [1, 4])
def test_large_values_are_exact_and_overflow_fails(spark, tile):
    a = [[2**62, 2**62, -(2**62) - 1], [2**53, 1, 0]]
    ones = [[1]] * 3
    product = dense.multiply(
        create_dense_rows_df(spark, a), create_dense_rows_df(spark, ones), tile
    )
    assert_rows(product, [(0, 0, 0, 2**62 - 1), (0, 1, 0, 2**53 + 1)])
    with pytest.raises(Exception, match="overflows 64 bits"):
        dense.multiply(
            create_dense_rows_df(spark, [[2**62, 2**62]]),
            create_dense_rows_df(spark, ones),
            tile,
        ).collect()


@pytest.mark.parametrize("right", [[(0, 0, 2)], [(0, 0, 1), (1, 0, 1)]])
def test_sparse_overflow_fails_without_ansi_mode(spark, right):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    left = [(0, 0, 2**62), (0, 1, 2**62)]
    with pytest.raises(Exception, match="overflows 64 bits"):
        sparse.multiply(
            *(
                non_ansi_session.createDataFrame(side, ENTRIES_SCHEMA)
                for side in (left, right)
            )
        ).collect()


def test_matrix_power(spark, data_dir, tables):
    squares = {
        key[0]: m
        for key, m in get_declared_matrices(tables).items()
        if key[1] == "a" and len(m) == m.shape[1]
    }
    expected = [
        cell
        for pair_id, m in squares.items()
        for cell in matrix_to_cells(np.linalg.matrix_power(m, 5), pair_id)
    ]
    assert_rows(matrices.matrix_power(spark, data_dir), expected)


@pytest.mark.parametrize("exponent", [1, 2, 7])
def test_matrix_power_with_other_exponents(spark, exponent):
    matrix = np.random.default_rng(0).integers(-3, 4, (5, 5))
    tiles = dense.power(
        dense.rows_to_tiles(create_dense_rows_df(spark, matrix), 2), exponent
    )
    assert_rows(
        dense.tiles_to_entries(tiles, 2),
        matrix_to_cells(np.linalg.matrix_power(matrix, exponent)),
    )


def test_random_matrix_product(spark, data_dir, tables):
    generated = collect_arrays(matrices.random_matrix_product(spark, data_dir))
    pairs = [pair for pair in tables.matrix_pairs if min(pair[1:]) > 0]
    assert len(generated) == 3 * len(pairs)
    for pair_id, n_rows, n_inner, n_cols in pairs:
        a, b, c = (generated[pair_id, side] for side in "abc")
        assert (a.shape, b.shape) == ((n_rows, n_inner), (n_inner, n_cols))
        assert np.array_equal(a @ b, c)
    rows = [
        (*key, i, row)
        for key, matrix in generated.items()
        if key[1] != "c"
        for i, row in enumerate(matrix.tolist())
    ]
    assert_rows(matrices.random_matrix(spark, data_dir), rows)


def test_random_digits_are_uniform_and_depend_only_on_seed_and_stream(spark):
    def generate_digits(seed, stream, n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        shapes = session.createDataFrame(
            [(1, 300, 40)], "pair_id bigint, n_rows int, n_cols int"
        )
        return collect_arrays(
            dense.rows_to_entries(dense.generate_random_rows(shapes, seed, stream))
        )[(1,)]

    digits = generate_digits(1, "a", 1)
    assert np.allclose(
        np.bincount(digits.ravel()) / digits.size, [0.1] * 10, atol=0.012
    )
    assert np.array_equal(digits, generate_digits(1, "a", 5))
    assert all(
        abs(np.mean(digits == other) - 0.1) < 0.012
        for other in (generate_digits(2, "a", 1), generate_digits(1, "b", 1))
    )


def relative_error(estimate, a, b):
    return np.linalg.norm(estimate - a @ b) / (
        np.linalg.norm(a) * np.linalg.norm(b) or 1e-30
    )


def test_approx_matrix_product(spark, data_dir, tables):
    estimates = collect_arrays(matrices.approx_matrix_product(spark, data_dir))
    inputs = get_declared_matrices(tables)
    assert set(estimates) == {
        (pair.pair_id,) for pair in tables.matrix_pairs if min(pair[1:]) > 0
    }
    assert all(
        relative_error(c, inputs[key, "a"], inputs[key, "b"]) <= 0.1
        for (key,), c in estimates.items()
    )


def write_matrix_pairs(directory, inputs):
    sides = [
        (n, side, matrix.tolist())
        for n, pair in enumerate(inputs)
        for side, matrix in zip("ab", pair)
    ]
    rows = [
        (n, side, i, row) for n, side, matrix in sides for i, row in enumerate(matrix)
    ]
    pairs = [(n, *a.shape, b.shape[1]) for n, (a, b) in enumerate(inputs)]
    return write_tables(directory, matrix_pairs=pairs, dense_rows=rows + rows[:9])


def test_approx_product_samples_large_inner_dimensions_and_is_exact_for_small_ones(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    cases = [(low, 20_000) for low in (0, -9, 9) * 4] + [(-9, 1_500)]
    inputs = [
        (rng.integers(low, 10, (4, n_inner)), rng.integers(low, 10, (n_inner, 3)))
        for low, n_inner in cases
    ]
    inputs[0][0][:, 7] *= 10_000
    input_dir = write_matrix_pairs(tmp_path, inputs)
    first, second = (
        collect_arrays(matrices.approx_matrix_product(spark, input_dir))
        for _ in range(2)
    )
    *errors, small_pair_error = [
        relative_error(first[(n,)], a, b) for n, (a, b) in enumerate(inputs)
    ]
    assert max(errors) <= 0.1 and errors.count(0) <= 1 and small_pair_error == 0
    assert all(np.array_equal(first[key], second[key]) for key in first)


def test_approx_product_falls_back_to_exact_when_error_check_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dense_approx, "_OVERSAMPLING", 0.05)
    a, b = (
        np.random.default_rng(4).integers(-9, 10, shape)
        for shape in ((260, 700), (700, 3))
    )
    product = matrices.approx_matrix_product(
        spark, write_matrix_pairs(tmp_path, [(a, b)])
    )
    assert np.array_equal(collect_arrays(product)[(0,)], a @ b)


def test_approx_product_is_independent_of_duplicate_rows_and_partitioning(spark):
    a, b = (
        np.random.default_rng(5).integers(-9, 10, shape)
        for shape in ((6, 900), (900, 5))
    )
    original_dfs = [create_dense_rows_df(spark, matrix) for matrix in (a, b)]
    duplicated_dfs = [
        df.union(df.where("i < 2")).union(df.where("i % 3 = 0")).repartition(5)
        for df in original_dfs
    ]
    products = (
        dense_approx.approximate_product(*sides, tolerance=0.3)
        for sides in (original_dfs, duplicated_dfs)
    )
    first, second = (
        collect_arrays(dense.tiles_to_entries(product))[(0,)] for product in products
    )
    assert 0 < relative_error(first, a, b) <= 0.3 and np.array_equal(first, second)


def test_power_iteration(spark, data_dir, tables):
    entries = [
        entry
        for entry in tables.sparse_entries
        if entry.side == "a" and entry.v is not None
    ]
    x = {index: 1.0 for entry in entries for index in (entry.i, entry.j)}
    for _ in range(10):
        y = Counter()
        for entry in entries:
            y[entry.i] += entry.v * x[entry.j]
        norm = float(np.linalg.norm(list(y.values())))
        x = {index: y[index] / norm for index in x}
    assert_rows(
        matrices.power_iteration(spark, data_dir),
        [(index, value, norm) for index, value in x.items()],
    )


def test_power_iteration_recovers_from_cache_eviction(spark, odd_dir, monkeypatch):
    expected = collect_rows(matrices.power_iteration(spark, odd_dir, 4))
    original_write = storage.IterationCheckpoints.write
    eviction_counts = []

    def evict_cache_and_write(*args, **kwargs):
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        for rdd in cached_rdds:
            rdd.unpersist(True)
        eviction_counts.append(len(cached_rdds))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(storage.IterationCheckpoints, "write", evict_cache_and_write)
    assert_rows(matrices.power_iteration(spark, odd_dir, 4), expected)
    assert any(eviction_counts)


def test_power_iteration_returns_zeros_for_nilpotent_matrix(spark):
    matrix = spark.createDataFrame([(0, 1, 5)], ENTRIES_SCHEMA)
    assert_rows(sparse.power_iteration(matrix, 3), [(0, 0.0, 0.0), (1, 0.0, 0.0)])


def compute_top_four_components(matrix):
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    vectors = np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:4]]
    )
    return [
        (n + 1, k, singular_values[n], vectors[n, k])
        for n in range(4)
        for k in range(16)
    ], vectors


@pytest.mark.parametrize("scale", [1e6, 1e9])
def test_low_rank_preserves_small_components_of_ill_conditioned_matrix(
    spark, tmp_path, scale
):
    matrix = np.random.default_rng(5).normal(size=(500, 16)) * np.linspace(3, 1, 16)
    matrix[123] *= scale / 4
    input_dir = write_tables(tmp_path, tall_rows=list(enumerate(matrix.tolist())))
    assert_rows(
        matrices.matrix_low_rank(spark, input_dir),
        compute_top_four_components(matrix)[0],
        1e-6,
    )


def test_matrix_low_rank(spark, data_dir, tables, tmp_path):
    valid_rows = [
        r
        for r in tables.tall_rows
        if len(r.vals or []) == 16 and np.isfinite(np.array(r.vals, float)).all()
    ]
    matrix = np.array([row.vals for row in valid_rows])
    expected, vectors = compute_top_four_components(matrix)
    assert_rows(
        matrices.matrix_low_rank(spark, data_dir, output_dir=str(tmp_path)),
        expected,
        1e-8,
    )
    factor = dict(collect_rows(spark.read.parquet(f"{tmp_path}/tall_factor")))
    assert np.allclose([factor[row.j] for row in valid_rows], matrix @ vectors.T)
