"""Batched operations on dense integer matrices, keyed by ``pair_id``.

A matrix is represented as rows ``(pair_id, i, vals)`` or entries ``(pair_id, i, j, v)``; null or missing cells are
treated as absent. For multiplication, it is split into square tiles ``(pair_id, ti, tj, rows)``. A product then
shuffles n^3 / TILE_SIZE values instead of the n^3 rows of a join on entries, no task holds more than a few tiles, and
one huge pair is distributed as evenly as many small ones. Doubling the tile size halves the shuffle volume and
quarters the number of result tiles, so prefer a tile size of 1,024 or more for dimensions above 10,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.functions.arithmetic import floor_divide, wide_sum
from newsloom.functions.tiles import TILE_KEY, sum_products
from newsloom.operators.skew import grid_join, lookup
from newsloom.session import get_shuffle_partitions
from newsloom.storage import materialize

TILE_SIZE = 256
_TILE_PAIRS_PER_TASK = 256


def _tile_range(length: Column, tile: int) -> Column:
    """Return the indices of the tiles that cover ``length`` cells, or null if there are none."""
    return when(
        length > 0, sequence(lit(0).cast("bigint"), floor_divide(length - 1, tile))
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def generate_row_indices(shapes: DataFrame) -> DataFrame:
    """Expand each shape to one row per index ``i`` in ``[0, n_rows)``."""
    row_blocks = _repartition_by_keys(
        shapes.withColumn("ti", explode(_tile_range(col("n_rows"), TILE_SIZE))),
        "pair_id",
        "ti",
    )
    start = col("ti") * TILE_SIZE
    return row_blocks.withColumn(
        "i", explode(sequence(start, least(start + TILE_SIZE, "n_rows") - 1))
    ).drop("ti")


def generate_random_rows(shapes: DataFrame, seed: int, stream: str) -> DataFrame:
    """Generate rows of uniform random digits for each ``(pair_id, n_rows, n_cols)``, independently per ``stream``.

    Each cell is a hash of its coordinates, so the output is deterministic across clusters and task retries.
    """
    rows = generate_row_indices(shapes.where(col("n_cols") > 0))
    rows = rows.withColumn("row_seed", xxhash64(lit(seed), lit(stream), "pair_id", "i"))
    repeated_seeds = array_repeat("row_seed", col("n_cols"))
    digits = transform(
        repeated_seeds, lambda row_seed, j: pmod(xxhash64(row_seed, j), lit(10))
    )
    return rows.select("pair_id", "i", digits.alias("vals"))


def rows_to_entries(rows: DataFrame) -> DataFrame:
    """Explode ``vals`` into one ``(j, v)`` row per non-null cell, including zeros."""
    cells = rows.select("*", posexplode("vals").alias("j", "v")).drop("vals")
    return cells.where(col("v").isNotNull()).withColumn("j", col("j").cast("bigint"))


def _collect_by_position(
    position: Column, value: Column, max_position: Column, fill_value: int | None
) -> Column:
    """Aggregate values at distinct positions into an array up to ``max_position``, filling gaps with ``fill_value``."""
    items = sort_array(
        collect_list(struct(position.alias("position"), value.alias("value")))
    )
    gaps = array_except(
        sequence(lit(0).cast("bigint"), max_position), items["position"]
    )
    padding = transform(
        gaps, lambda gap: struct(gap.alias("position"), lit(fill_value).alias("value"))
    )
    return when(count("*") > max_position, items).otherwise(
        sort_array(concat(items, padding))
    )["value"]


def _assemble_tiles(segments: DataFrame, tile: int) -> DataFrame:
    """Group ``(pair_id, i, tj, vals)`` into tiles. Deduplicating with a set keeps each to at most ``tile`` rows."""
    row = struct(pmod("i", lit(tile)).cast("int").alias("r"), "vals")
    return segments.groupBy("pair_id", floor_divide("i", tile).alias("ti"), "tj").agg(
        collect_set(row).alias("rows")
    )


def rows_to_tiles(rows: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Split rows into tiles, dropping duplicate rows."""

    def slice_segment(tj: Column) -> Column:
        return struct(
            tj.alias("tj"),
            F.slice("vals", (tj * tile + 1).cast("int"), tile).alias("vals"),
        )

    return _assemble_tiles(
        rows.select(
            "pair_id",
            "i",
            inline(transform(_tile_range(size("vals"), tile), slice_segment)),
        ),
        tile,
    )


def entries_to_tiles(entries: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Group entries into tiles. Expects at most one entry per cell."""
    position = pmod("j", lit(tile))
    vals = _collect_by_position(position, col("v"), F.max(position), None)
    return _assemble_tiles(
        entries.groupBy("pair_id", "i", floor_divide("j", tile).alias("tj")).agg(
            vals.alias("vals")
        ),
        tile,
    )


def entries_to_blocks(entries: DataFrame, width: int, *keys: str) -> DataFrame:
    """Pivot ``(*keys, i, j, v)`` into dense row segments ``(*keys, i, block, vals)`` of ``width`` cells each.

    Null values are ignored, entries for the same cell are summed and absent cells are 0. Only non-empty blocks are
    returned, so the matrix needs no declared shape and its indices may have arbitrary gaps. Overflow fails the job.
    """
    if width < 1:
        raise ValueError("the block width must be at least 1")
    cells = (
        entries.where(col("v").isNotNull())
        .groupBy(*keys, "i", "j")
        .agg(wide_sum("v").alias("v"))
    )
    vals = _collect_by_position(pmod("j", lit(width)), col("v"), lit(width - 1), 0)
    return cells.groupBy(*keys, "i", floor_divide("j", width).alias("block")).agg(
        vals.alias("vals")
    )


def _tiles_to_segments(tiles: DataFrame, tile: int) -> DataFrame:
    rows = tiles.select(*TILE_KEY, inline("rows"))
    return rows.select(
        "pair_id", (col("ti") * tile + col("r")).alias("i"), "tj", "vals"
    )


def tiles_to_entries(tiles: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Explode tiles into one entry per non-null cell."""
    cells = rows_to_entries(_tiles_to_segments(tiles, tile))
    return cells.select("pair_id", "i", (col("tj") * tile + col("j")).alias("j"), "v")


def _zeros(tiles: DataFrame, length: Column | int) -> Column:
    cell_type = tiles.schema["rows"].dataType.elementType["vals"].dataType.elementType
    return array_repeat(lit(0).cast(cell_type), length)


def tiles_to_rows(
    tiles: DataFrame, shapes: DataFrame, tile: int = TILE_SIZE
) -> DataFrame:
    """Convert tiles to rows that match ``shapes`` (``pair_id, n_rows, n_cols``) exactly.

    Absent cells are filled with 0 and out-of-bounds cells are dropped.
    """
    vals = transform("vals", lambda cell: coalesce(cell, lit(0)))
    segments = _tiles_to_segments(tiles, tile).groupBy("pair_id", "i")
    row_segments = segments.agg(
        map_from_entries(collect_list(struct("tj", vals))).alias("segments")
    )

    def pad_segment(tj: Column) -> Column:
        width = least(lit(tile), col("n_cols") - tj * tile).cast("int")
        zeros = _zeros(tiles, width)
        return coalesce(
            F.slice(concat(try_element_at("segments", tj), zeros), 1, width), zeros
        )

    row = flatten(transform(_tile_range(col("n_cols"), tile), pad_segment))
    row_indices = generate_row_indices(shapes.where(col("n_cols") > 0))
    return row_indices.join(
        row_segments.hint("merge"), ["pair_id", "i"], "left"
    ).select("pair_id", "i", row.alias("vals"))


def clip_rows(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Drop cells outside the bounds in ``shapes`` (``pair_id, n_rows, n_cols``), and matrices with no shape."""
    in_bounds = lookup(rows, shapes, ["pair_id"]).where(
        col("i").between(0, col("n_rows") - 1) & (col("n_cols") > 0)
    )
    return in_bounds.select("pair_id", "i", F.slice("vals", 1, "n_cols").alias("vals"))


def multiply_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply each pair of tiled matrices and return the product as tiles.

    A result cell is present if some inner index has a cell in both operands. The operands must both be ``bigint``
    or both be ``double``. Integer results are exact, and overflow fails the job.
    """
    rows_type = dict(left.dtypes)["rows"]
    if rows_type != dict(right.dtypes)["rows"] or not rows_type.endswith(
        ("<bigint>>>", "<double>>>")
    ):
        raise TypeError("both matrices must hold bigint or both double")
    a = left.select("pair_id", "ti", col("tj").alias("inner"), col("rows").alias("a"))
    b = right.select("pair_id", col("ti").alias("inner"), "tj", col("rows").alias("b"))
    tile_pairs = grid_join(
        a, b.hint("merge"), ["pair_id", "inner"], _TILE_PAIRS_PER_TASK
    )
    sorted_pairs = _repartition_by_keys(tile_pairs, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "inner"
    )
    return sorted_pairs.mapInArrow(
        sum_products, f"pair_id bigint, ti bigint, tj bigint, rows {rows_type}"
    )


def multiply(left: DataFrame, right: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Multiply matrices given as rows or entries. The result is returned as entries, so calls can be chained."""
    operands = (
        rows_to_tiles(m, tile) if "vals" in m.columns else entries_to_tiles(m, tile)
        for m in (left, right)
    )
    return tiles_to_entries(multiply_tiles(*operands), tile)


def power(tiles: DataFrame, exponent: int) -> DataFrame:
    """Raise square matrices to a power by repeated squaring."""
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    if exponent == 1:
        return tiles
    base = materialize(tiles, "tiles")
    even_power = power(multiply_tiles(base, base), exponent // 2)
    return (
        multiply_tiles(materialize(even_power, "tiles"), base)
        if exponent % 2
        else even_power
    )
