"""Exact top-k maximum inner product search on integer vectors, over a grid of query blocks and data shards."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from newsloom.llm.cover_tree import SCORE_SENTINEL, CoverTree, DualTreeSearch
from newsloom.llm.texts import expand_runs
from newsloom.operators.ordering import top_k_per_group
from newsloom.session import get_shuffle_partitions

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``vec_id, embedding`` rows to ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``.

    Drops rows with a null ID, vectors that are null or have a null or non-finite component, and vectors large enough
    for their scores to overflow 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Null, NaN and infinite components all propagate to the sum and fail the comparison.
    in_range = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 9e18
    valid_df = embeddings.where(col("vec_id").isNotNull() & in_range)
    return valid_df.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def _build_tree(rows: pa.Table, n_dims: int, leaf_size: int) -> CoverTree:
    vectors = np.zeros((len(rows), n_dims), np.int64)
    vectors[expand_runs(pc.list_value_length(rows["vector"]).to_numpy())] = (
        pc.list_flatten(rows["vector"]).to_numpy()
    )
    return CoverTree(rows["vec_id"].to_numpy(), vectors, leaf_size)


def _search_block_pair(
    queries: pa.Table, data: pa.Table, k: int, leaf_size: int, exclude_self: bool
) -> pa.Table:
    if not (len(queries) and len(data)):
        return _HITS_SCHEMA.empty_table()
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, data)
    )
    query_tree = _build_tree(queries, n_dims, leaf_size)
    hits = DualTreeSearch(
        query_tree, _build_tree(data, n_dims, leaf_size), k, exclude_self
    )
    valid = hits.scores != SCORE_SENTINEL
    return pa.table(
        [
            np.repeat(query_tree.ids, valid.sum(axis=1)),
            hits.ids[valid],
            hits.scores[valid],
        ],
        schema=_HITS_SCHEMA,
    )


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8_192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs come from :func:`quantize`. They are hash-partitioned by ID into blocks of about ``block_rows`` rows,
    so identical vectors do not cause skew. Each pair of blocks is indexed and searched in one task, which emits up to
    ``k`` rows per query. Pruning is effective on clustered vectors; on uniformly distributed ones the cost approaches
    that of a cross join.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
    Shorter vectors are zero-padded. Duplicate data rows are separate candidates; queries with the same ID share one
    result list. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = {"query_block": queries.count(), "shard": data.count()}
    n_blocks = {
        axis: max(1, math.ceil(count / block_rows)) for axis, count in counts.items()
    }
    n_tasks = min(
        get_shuffle_partitions(data.sparkSession), math.prod(n_blocks.values())
    )
    # Assign block pairs to tasks round-robin. Hash partitioning would give some tasks several pairs and others none.
    task_id = (
        (col("query_block").cast("bigint") * n_blocks["shard"] + col("shard")) % n_tasks
    ).cast("int")

    def group_by_block_pair(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        block = pmod(xxhash64("vec_id"), lit(n_blocks[axis])).cast("int").alias(axis)
        other_blocks = explode(sequence(lit(0), lit(n_blocks[other_axis] - 1))).alias(
            other_axis
        )
        replicated_df = df.select("vec_id", "vector", block, other_blocks).withColumn(
            "task", task_id
        )
        return replicated_df.repartitionById(n_tasks, "task").groupBy("task", *n_blocks)

    def search_group(query_block: pa.Table, data_shard: pa.Table) -> pa.Table:
        return _search_block_pair(query_block, data_shard, k, leaf_size, exclude_self)

    grid = group_by_block_pair(queries, "query_block", "shard").cogroup(
        group_by_block_pair(data, "shard", "query_block")
    )
    hits = grid.applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")
