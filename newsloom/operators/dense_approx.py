"""Approximate dense matrix products by sampling inner indices (Drineas, Kannan and Mahoney, 2006).

Each inner index is sampled with a probability based on the norms of its column of A and row of B, and its term
is rescaled accordingly. This reduces the inner dimension to a size that depends only on the tolerance. If a pair's
inner dimension is already that small, all probabilities are 1 and the product is exact. The sampling error is
estimated with random probes, in time linear in the inputs, and the rare pair whose error approaches the tolerance
falls back to using all its indices.

Row statistics are computed map-side, and only the sampled data is split into tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    exists,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from newsloom.operators.bloom import BloomFilter
from newsloom.operators.dense import TILE_SIZE, multiply_tiles, rows_to_tiles
from newsloom.operators.skew import lookup
from newsloom.session import get_shuffle_partitions
from newsloom.storage import cached, materialize

_N_PROBES = 32
# With 16 / tolerance**2 samples, the expected error is at most a quarter of the tolerance.
_OVERSAMPLING = 16
# Accept a sample if its estimated error is below this fraction of the tolerance, leaving a margin for probe noise.
_ACCEPTED_SHARE = 0.6
# A band is a range of TILE_SIZE consecutive inner indices of one matrix pair.
_BAND = ["pair_id", "band"]
_ROW = ["pair_id", "i"]
_PROFILES = "pair_id bigint, band bigint, side bigint, offsets array<bigint>, sums array<double>"
_BANDS = (
    "pair_id bigint, band bigint, weights array<double>, terms array<array<double>>"
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _bits_to_signs(random_bits: np.ndarray) -> np.ndarray:
    """Convert random integers to a matrix of +1 and -1, with one row per probe and one column per integer."""
    return (random_bits >> np.arange(_N_PROBES)[:, None] & 1) * 2.0 - 1


def _sum_left_columns(
    rows: pa.RecordBatch, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute partial column sums of A for these rows. Duplicate rows are weighted so that they count once."""
    weighted_cells = cells / rows["copies"].fill_null(1).to_numpy()[:, None]
    probe_sums = _bits_to_signs(rows["random_bits"].to_numpy()) @ weighted_cells
    return np.arange(cells.shape[1]), np.vstack(
        [np.einsum("ij,ij->j", cells, weighted_cells), probe_sums]
    )


def _sum_right_rows(
    rows: pa.RecordBatch, cells: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the complete row sums for these rows of B."""
    random_bits = np.random.PCG64(
        [seed % 2**64, rows["pair_id"][0].as_py() % 2**64]
    ).random_raw(cells.shape[1])
    probe_sums = _bits_to_signs(random_bits.view(np.int64)) @ cells.T
    return rows["i"].to_numpy(), np.vstack(
        [np.einsum("ij,ij->i", cells, cells), probe_sums]
    )


def _profiles(matrices: DataFrame, side: int, sum_fn: Callable) -> DataFrame:
    """Compute the sum of squares and random-sign sums per inner index of A (``side`` 0) or B (1), grouped by band."""

    def profile_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        group_keys = np.column_stack([batch["pair_id"], batch["width"]])
        for (pair_id, width), start, n_rows in zip(
            *np.unique(group_keys, return_index=True, return_counts=True, axis=0)
        ):
            rows = batch.slice(start, n_rows)
            inner_indices, sums = sum_fn(
                rows,
                rows["vals"]
                .flatten()
                .fill_null(0)
                .to_numpy()
                .reshape(-1, width)
                .astype(float),
            )
            boundaries = np.flatnonzero(np.diff(inner_indices // TILE_SIZE)) + 1
            for band_indices, band_sums in zip(
                np.split(inner_indices, boundaries), np.split(sums, boundaries, axis=1)
            ):
                yield pair_id, band_indices[
                    0
                ] // TILE_SIZE, side, band_indices % TILE_SIZE, band_sums.ravel()

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "ascending") for name in ("pair_id", "width", "i")]
            )
            yield pa.record_batch(
                list(zip(*profile_batch(sorted_batch))),
                [*_BAND, "side", "offsets", "sums"],
            )

    return (
        matrices.withColumn("width", size("vals"))
        .where("width > 0")
        .mapInArrow(profile_partition, _PROFILES)
    )


def _combine_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiles = chain.from_iterable(
        zip(*map(_to_numpy, batch.columns)) for batch in batches
    )
    for (pair_id, band), band_profiles in groupby(
        profiles, lambda profile: profile[:2]
    ):
        (left, right), width = np.zeros((2, 1 + _N_PROBES, TILE_SIZE)), 0
        for _, _, side, offsets, sums in band_profiles:
            if side:
                right[:, offsets] = sums.reshape(-1, len(offsets))
            else:
                left[:, offsets] += sums.reshape(-1, len(offsets))
            width = max(width, offsets[-1] + 1)
        squared_norms, *terms = left[:, :width] * right[:, :width]
        yield pa.record_batch(
            [[pair_id], [band], [np.sqrt(squared_norms)], [terms]],
            [*_BAND, "weights", "terms"],
        )


def _compute_band_stats(left: DataFrame, right: DataFrame, seed: int) -> DataFrame:
    """Compute ``weights`` (term norms) and ``terms`` (projections onto each probe) per band and inner index."""
    duplicates = materialize(
        left.groupBy(*_ROW).agg(count("*").alias("copies")).where("copies > 1"),
        "repeated-rows",
    )
    left = lookup(left, duplicates, _ROW, "left").withColumn(
        "random_bits", xxhash64(lit(seed), *_ROW)
    )
    profiles = _profiles(left, 0, _sum_left_columns).union(
        _profiles(right, 1, partial(_sum_right_rows, seed=seed))
    )
    by_band = profiles.repartition(
        get_shuffle_partitions(left.sparkSession), *_BAND
    ).sortWithinPartitions(*_BAND)
    return by_band.mapInArrow(_combine_profiles, _BANDS)


def _sample_inner_indices(bands: DataFrame, tolerance: float, seed: int) -> DataFrame:
    """Add each pair's ``total`` weight and ``scales``: the inverse probability of a sampled index, otherwise 0."""
    total_weight = F.sum(_array_sum(col("weights")))
    totals = bands.groupBy("pair_id").agg(
        total_weight.alias("total"), F.sum(size("weights")).alias("n_inner")
    )

    def sample_scale(weight: Column, offset: Column) -> Column:
        weight_fraction = greatest(try_divide(weight, "total"), 1 / col("n_inner"))
        # Casting to float masks summation-order differences in the total, so results are reproducible for a seed.
        probability = least(
            lit(1.0), (_OVERSAMPLING / tolerance**2 * weight_fraction).cast("float")
        )
        random_value = (
            shiftrightunsigned(xxhash64(lit(seed), *_BAND, offset), 11) / 2**53
        )
        return when(random_value < probability, 1 / probability).otherwise(0.0)

    return bands.join(totals, "pair_id").withColumn(
        "scales", transform("weights", sample_scale)
    )


def _verify_samples(sampled_bands: DataFrame, tolerance: float) -> DataFrame:
    """Return each pair's final sorted ``sample`` of ``(inner, scale)``, using all indices if the error check fails.

    A sample is never longer than a full row of A.
    """
    # A pair whose scales are all 1 has no error to measure.
    probe_terms = sampled_bands.where(
        exists("scales", lambda scale: scale != 1)
    ).select("pair_id", "total", "scales", posexplode("terms").alias("probe", "seen"))
    deviation = _array_sum(
        zip_with("scales", "seen", lambda scale, term: (scale - 1) * term)
    )
    probe_errors = probe_terms.groupBy("pair_id", "probe").agg(
        F.sum(deviation).alias("error"), F.max("total").alias("total")
    )
    # The total weight is at most the product of the two Frobenius norms, so this check is conservative.
    failed = sqrt(avg(col("error") ** 2)) > _ACCEPTED_SHARE * tolerance * F.max("total")
    checked_bands = sampled_bands.join(
        probe_errors.groupBy("pair_id").agg(failed.alias("failed")), "pair_id", "left"
    )
    scales = when(col("failed"), array_repeat(lit(1.0), size("scales"))).otherwise(
        col("scales")
    )
    selected_indices = checked_bands.select(
        *_BAND, posexplode(scales).alias("offset", "scale")
    ).where(col("scale") > 0)
    term = struct((col("band") * TILE_SIZE + col("offset")).alias("inner"), "scale")
    return selected_indices.groupBy("pair_id").agg(
        sort_array(collect_list(term)).alias("sample")
    )


def _select_sampled_columns(left: DataFrame, samples: DataFrame) -> DataFrame:
    scaled_values = transform(
        "sample", lambda term: get("vals", term["inner"].cast("int")) * term["scale"]
    )
    return lookup(left, samples, ["pair_id"]).select(*_ROW, scaled_values.alias("vals"))


def _select_sampled_rows(right: DataFrame, samples: DataFrame) -> DataFrame:
    index_mapping = samples.select(
        "pair_id", posexplode(col("sample")["inner"]).alias("slot", "i")
    )
    sampled_rows = lookup(
        BloomFilter(index_mapping, *_ROW).possible(right),
        index_mapping.hint("merge"),
        _ROW,
    )
    return sampled_rows.select(
        "pair_id",
        col("slot").cast("bigint").alias("i"),
        col("vals").cast("array<double>"),
    )


def approximate_product(
    left: DataFrame, right: DataFrame, tolerance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Approximate the product of matrices stored as rows, and return it as tiles of doubles.

    The Frobenius error is at most ``tolerance`` times the product of the input norms. Duplicate rows count once
    and missing cells are treated as 0.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    with cached(_compute_band_stats(left, right, seed)) as bands:
        samples = materialize(
            _verify_samples(_sample_inner_indices(bands, tolerance, seed), tolerance),
            "samples",
        )
    sampled_inputs = _select_sampled_columns(left, samples), _select_sampled_rows(
        right, samples
    )
    return multiply_tiles(
        *(materialize(rows_to_tiles(rows), "tiles") for rows in sampled_inputs)
    )
