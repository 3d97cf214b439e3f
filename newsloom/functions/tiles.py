"""Executor-side tile multiplication: convert Arrow batches to NumPy, multiply, and convert the results back."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

TILE_KEY = ("pair_id", "ti", "tj")
_CELLS_PER_BATCH = 2**20


def iter_tile_keys(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """Iterate over the ``(pair_id, ti, tj)`` key of each row in an Arrow batch."""
    return zip(*(batch[name].to_pylist() for name in TILE_KEY))


def unpack_tiles(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(values, validity mask)`` for each tile in an Arrow column, filling missing cells with 0."""
    rows = column.flatten()
    row_indices = rows.field("r").to_numpy()
    row_values = rows.field("vals")
    lengths = row_values.value_lengths().to_numpy()
    cells = row_values.flatten()
    values = cells.fill_null(0).to_numpy()
    valid = cells.is_valid().to_numpy(zero_copy_only=False)
    row_offset = cell_offset = 0
    for n_rows in column.value_lengths().to_numpy():
        tile_rows = row_indices[row_offset : row_offset + n_rows]
        tile_lengths = lengths[row_offset : row_offset + n_rows]
        shape = (tile_rows.max() + 1, tile_lengths.max())
        n_cells = tile_lengths.sum()
        row_positions, col_indices = np.nonzero(
            np.arange(shape[1]) < tile_lengths[:, None]
        )
        tile = np.zeros(shape, values.dtype)
        mask = np.zeros(shape, np.float32)
        tile[tile_rows[row_positions], col_indices] = values[
            cell_offset : cell_offset + n_cells
        ]
        mask[tile_rows[row_positions], col_indices] = valid[
            cell_offset : cell_offset + n_cells
        ]
        row_offset = row_offset + n_rows
        cell_offset = cell_offset + n_cells
        yield tile, mask


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two tiles using the fastest exact dtype: float64, int64 or arbitrary-precision integers."""
    inner_dim = min(left.shape[1], right.shape[0])
    left = left[:, :inner_dim]
    right = right[:inner_dim]
    if "f" in (left.dtype.kind, right.dtype.kind):
        return left @ right
    bound = _max_abs(left) * _max_abs(right) * inner_dim
    if bound < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right if bound < 2**63 else left.astype(object) @ right.astype(object)


def _exact_add(total: np.ndarray | None, term: np.ndarray) -> np.ndarray:
    """Add two tiles of any shape, using arbitrary-precision integers if the sum might overflow."""
    if total is None:
        return term
    dtype = np.result_type(total, term)
    if dtype.kind == "i" and _max_abs(total) + _max_abs(term) >= 2**63:
        dtype = np.dtype(object)
    result = np.zeros(np.maximum(total.shape, term.shape), dtype)
    for operand in (total, term):
        result[: operand.shape[0], : operand.shape[1]] += operand.astype(
            dtype, copy=False
        )
    return result


def _to_record_batch(
    tiles: list[tuple[tuple, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, values, masks = zip(*tiles)
    heights, widths = np.array([tile.shape for tile in values]).T

    def to_list_array(lengths: np.ndarray, items: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), items
        )

    cells = pa.array(
        np.concatenate(values, axis=None), mask=np.concatenate(masks, axis=None) == 0
    )
    row_indices = pa.array(
        np.concatenate([np.arange(height, dtype=np.int32) for height in heights])
    )
    rows = pa.StructArray.from_arrays(
        [row_indices, to_list_array(widths.repeat(heights), cells)], ["r", "vals"]
    )
    return pa.record_batch(
        [*map(pa.array, zip(*keys)), to_list_array(heights, rows)], [*TILE_KEY, "rows"]
    )


def pack_tiles(
    tiles: Iterator[tuple[tuple, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack ``(key, values, validity mask)`` tuples into Arrow batches of bounded size."""
    buffer, n_cells = [], 0
    for tile in tiles:
        buffer.append(tile)
        n_cells += tile[1].size
        if n_cells >= _CELLS_PER_BATCH:
            yield _to_record_batch(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _sum_tile_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    pairs = chain.from_iterable(
        zip(iter_tile_keys(batch), unpack_tiles(batch["a"]), unpack_tiles(batch["b"]))
        for batch in batches
    )
    for key, terms in groupby(pairs, lambda pair: pair[0]):
        total = mask = None
        for _, (a, a_mask), (b, b_mask) in terms:
            total = _exact_add(total, _exact_matmul(a, b))
            mask = _exact_add(mask, _exact_matmul(a_mask, b_mask))
        if total.dtype == object:
            if total.min() < -(2**63) or total.max() >= 2**63:
                raise OverflowError(f"a value of matrix {key[0]} overflows 64 bits")
            total = total.astype(np.int64)
        yield key, total, mask


def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply tile pairs and sum the products per output tile. The input must be sorted by output tile key."""
    return pack_tiles(_sum_tile_products(batches))
