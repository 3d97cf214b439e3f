"""Pack documents into training batches, minimising padding for a given number of length buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from newsloom.llm.texts import lengths_to_offsets
from newsloom.operators.ordering import number_rows
from newsloom.storage import materialize


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Find up to ``n_buckets`` padded lengths that minimise padding, using dynamic programming over the histogram."""
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    n_buckets = min(n_buckets, len(lengths))
    # cost[k, j] is the minimum total padded size of the j shortest lengths using at most k buckets.
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    bucket_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cum_counts[end] - cum_counts[:end]
        )
        bucket_start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = bucket_start[n_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    starts = sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_length))
    sequences_df = lengths_df.select(
        "doc_id",
        total_tokens.alias("total"),
        posexplode(starts).alias("piece", "token_start"),
    )
    n_tokens = least(col("total") - col("token_start"), lit(max_length))
    return sequences_df.select(
        "doc_id", "piece", "token_start", n_tokens.alias("n_tokens")
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return get(
        lit([int(value) for value in values]).cast("array<bigint>"), col("bucket")
    )


def pack_batches(
    lengths_df: DataFrame,
    max_length: int = 4_096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens in ``lengths_df`` (``doc_id``, ``n_tokens``) to batches, returning one row per sequence.

    Each document is split into sequences of ``max_length`` tokens plus a remainder, described by ``piece``,
    ``token_start`` and ``n_tokens``. A sequence goes to the first ``bucket`` whose ``padded_length`` fits it. Each
    bucket is randomly ordered using ``seed`` and split into batches of at most ``token_budget`` padded tokens, all
    full except the last. ``batch_id`` is zero-based and contiguous, as is ``slot`` within each batch. Only the length
    histogram (at most ``max_length`` rows) is collected to the driver. Sequences are numbered by range partitioning,
    so a bucket never has to fit in a single task.

    A document with a null or non-positive token count gets one row with 0 tokens and no bucket or batch. Null and
    duplicate IDs are packed like any other. Other columns are ignored. Empty input returns an empty result.
    """
    if not (1 <= max_length <= token_budget and n_buckets >= 1):
        raise ValueError(
            "there must be a bucket, and max_length must lie between 1 and token_budget"
        )
    sequences_df = materialize(
        _split_into_sequences(lengths_df, max_length), "sequences"
    )
    non_empty_df = sequences_df.where(col("n_tokens") > 0)
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets), np.int64)
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // boundaries

    upper_bounds = lit(boundaries.tolist()).cast("array<bigint>")
    bucket = size(F.filter(upper_bounds, lambda bound: bound < col("n_tokens")))
    bucketed_df = non_empty_df.withColumns(
        {"bucket": bucket, "draw": xxhash64(lit(seed), *non_empty_df.columns)}
    )
    numbered_df = number_rows(
        bucketed_df, ["bucket", "draw", *non_empty_df.columns], "number"
    )
    rank = col("number") - _lookup_by_bucket(lengths_to_offsets(bucket_sizes))
    batch_size = _lookup_by_bucket(batch_sizes)
    first_batch_id = _lookup_by_bucket(
        lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    )
    batched_df = numbered_df.select(
        *non_empty_df.columns,
        "bucket",
        _lookup_by_bucket(boundaries).alias("padded_length"),
        (first_batch_id + call_function("div", rank, batch_size)).alias("batch_id"),
        (rank % batch_size).cast("int").alias("slot"),
    )
    return batched_df.unionByName(
        sequences_df.where(col("n_tokens") == 0), allowMissingColumns=True
    )
