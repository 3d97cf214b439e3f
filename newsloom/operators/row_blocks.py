"""Partition a sparse matrix ``(i, j, v)`` into blocks of whole rows, so that joins shuffle only the other side.

Each block receives a lookup value once, regardless of how many of its entries use it, so a dense column does not
become a hot key. Row sums can be computed entirely within a block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, lit, pmod, xxhash64

from newsloom.operators.sparse import transpose
from newsloom.storage import materialize

ENTRIES_PER_BLOCK = 1_000_000


class BlockLookup:
    """Matrix entries partitioned by ``block``, with a routing table for repeated joins on ``j``."""

    def __init__(self, entries: DataFrame, n_blocks: int):
        self._entries, self._n_blocks = entries, n_blocks
        key_blocks = entries.select("j", "block").distinct()
        self._routes = materialize(
            key_blocks.groupBy("j").agg(collect_list("block").alias("blocks")), "routes"
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Join the entries to ``lookup_df``, which has one row per ``j``, preserving their ``block`` partitioning."""
        replicated_df = (
            self._routes.hint("merge")
            .join(lookup_df, "j")
            .select(*lookup_df.columns, explode("blocks").alias("block"))
        )
        copartitioned_df = replicated_df.repartitionById(self._n_blocks, "block")
        return self._entries.join(copartitioned_df.hint("shuffle_hash"), ["block", "j"])


class RowBlocks:
    """Context manager that shuffles a matrix once into row blocks, one per partition, and caches them.

    The number of blocks scales with the matrix size. Blocks lost to executor failure are recomputed from ``matrix``.
    """

    def __init__(self, matrix: DataFrame):
        parallelism = matrix.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(parallelism, math.ceil(matrix.count() / ENTRIES_PER_BLOCK))
        block = pmod(xxhash64("i"), lit(self._n_blocks)).cast("int").alias("block")
        self._entries = matrix.select("i", "j", "v", block).repartitionById(
            self._n_blocks, "block"
        )

    def __enter__(self) -> RowBlocks:
        self._entries.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._entries.unpersist()

    def by_column(self) -> BlockLookup:
        """Return a lookup keyed on the matrix's column index."""
        return BlockLookup(self._entries, self._n_blocks)

    def transposed(self) -> BlockLookup:
        """Return a lookup over the transpose, using the same blocks and keyed on the original row index."""
        return BlockLookup(transpose(self._entries, "block"), self._n_blocks)
