"""Resolve MinHash buckets that span multiple components, exactly and without materialising all their pairs.

Such buckets are large when many unrelated documents share a passage. Two sets can reach the threshold only if they
share one of their rarest shingles, and a common passage is never rare, so prefix filtering prunes most documents.
The remaining candidates are compared in tiles of bounded size, which emit only links that merge components.
"""

from __future__ import annotations

import io
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.texts import lengths_to_offsets
from newsloom.operators.bloom import BloomFilter
from newsloom.operators.skew import lookup
from newsloom.session import get_shuffle_partitions
from newsloom.storage import materialize

TILE_SHINGLES = 2**17
# Fixed overhead added to each document's shingle count, to limit how many tiny documents fit in one tile.
_DOCUMENT_WEIGHT = 64
_CHUNKS_PER_TILE = 8
_CHUNK_SCHEMA = "cluster bigint, tile bigint, n_partners bigint, documents binary"
_TILE_PAIR_KEY = ("cluster", "low", "high")


def _find_shared_prefixes(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the shingles in each document's prefix (its rarest shingles) that also occur in another document.

    A match can be missing at most ``1 - threshold`` of the shingles, so a prefix one longer than that is sufficient.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    shingles_df = docs.select(
        "doc_id", "version", "component", size, explode("shingles").alias("shingle")
    )
    shared_df = materialize(
        shingles_df.groupBy("shingle").count().where(col("count") > 1),
        "shared-shingles",
    )
    sorted_shingles_df = (
        lookup(
            BloomFilter(shared_df, "shingle").possible(shingles_df),
            shared_df,
            ["shingle"],
        )
        .groupBy("doc_id", "version", "component", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    max_missing = expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    n_unique = col("size") - F.size("shared")
    prefix = F.slice(
        "shared", 1, greatest(max_missing + 1 - n_unique, lit(0)).cast("int")
    )
    return sorted_shingles_df.select(
        "doc_id", "version", "component", "size", explode(prefix).alias("shingle")
    )


def _find_candidates(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return documents that share a prefix shingle with another component, one row per document and ``cluster``.

    Documents that share a prefix shingle are assigned to the cluster of their smallest component ID. Overlapping
    clusters are not merged: coincidental matches would chain unrelated groups into one that grows with the corpus.
    """
    prefixes_df = materialize(_find_shared_prefixes(docs, threshold), "prefixes")
    component_range_df = prefixes_df.groupBy("shingle").agg(
        F.min("component").alias("cluster"), F.max("component").alias("last")
    )
    candidates_df = lookup(
        prefixes_df,
        component_range_df.where(col("cluster") != col("last")),
        ["shingle"],
    )
    return materialize(candidates_df.drop("shingle", "last").distinct(), "suspects")


def _assign_tiles(candidates_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each candidate to a ``tile`` and a chunk (``piece``) within it.

    Each tile is paired with the first ``n_partners`` tiles of its cluster. A cluster's largest component gets the last
    tiles, which are never paired with each other. A very large group of near-duplicates is therefore compared only
    with the few documents outside it.
    """
    weights_df = candidates_df.groupBy("cluster", "component").agg(
        F.sum(col("size") + _DOCUMENT_WEIGHT).alias("weight")
    )
    layout_df = weights_df.groupBy("cluster").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        (F.max("weight") / tile_shingles).alias("largest_fills"),
        ((F.sum("weight") - F.max("weight")) / tile_shingles).alias("others_fill"),
    )
    in_largest = col("component") == col("largest")
    n_other_tiles = ceil("others_fill")
    size_in_tiles = when(in_largest, col("largest_fills")).otherwise(col("others_fill"))
    chunk_id = pmod(xxhash64("doc_id"), ceil(size_in_tiles * _CHUNKS_PER_TILE))
    tile_id = when(in_largest, n_other_tiles).otherwise(0) + chunk_id % ceil(
        size_in_tiles
    )
    n_partners = n_other_tiles + when(in_largest, 0).otherwise(ceil("largest_fills"))
    return lookup(candidates_df, layout_df, ["cluster"]).select(
        "doc_id",
        "version",
        "cluster",
        tile_id.alias("tile"),
        chunk_id.alias("piece"),
        n_partners.alias("n_partners"),
    )


def _serialize_chunk(piece: pa.Table) -> pa.Table:
    """Serialize a chunk to one row. Its shingle sets are similar, so compressing them together reduces shuffle size."""
    buffer = io.BytesIO()
    shingle_sets = piece.select(["tile", "component", "shingles"]).combine_chunks()
    feather.write_feather(shingle_sets, buffer, compression="zstd", compression_level=3)
    return piece.select(["cluster", "tile", "n_partners"])[:1].append_column(
        "documents", [[buffer.getvalue()]]
    )


def _compare_tile_pair(tile_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare the full shingle sets of tiles ``low`` and ``high`` (possibly equal). Emit at most one link per component."""
    chunks = (
        feather.read_table(io.BytesIO(payload), use_threads=False)
        for payload in tile_pair["documents"].to_pylist()
    )
    docs = pa.concat_tables(chunks).sort_by("tile")
    low_end, high_start = np.searchsorted(
        docs["tile"], [tile_pair["low"][0].as_py() + 1, tile_pair["high"][0].as_py()]
    )
    sizes = pc.list_value_length(docs["shingles"]).to_numpy().astype(np.int64)
    vocabulary, codes = np.unique(
        pc.list_flatten(docs["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    labels = docs["component"].to_numpy().copy()
    for row in range(low_end):
        start = max(row + 1, high_start)
        shingle_mask = np.zeros(len(vocabulary), np.uint8)
        shingle_mask[codes[offsets[row] : offsets[row + 1]]] = 1
        overlap = np.add.reduceat(
            shingle_mask[codes[offsets[start] :]],
            offsets[start:-1] - offsets[start],
            dtype=np.int64,
        )
        is_match = threshold.denominator * overlap >= threshold.numerator * (
            sizes[row] + sizes[start:] - overlap
        )
        labels_to_merge = np.append(labels[start:][is_match], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    links = pa.table({"component": docs["component"], "joins": labels})
    return (
        links.filter(pc.field("component") != pc.field("joins"))
        .group_by(links.column_names)
        .aggregate([])
    )


def find_cross_component_links(
    docs: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return enough links to merge all components of ``docs`` (``doc_id, component, shingles``) that share a match."""
    docs = docs.withColumn("version", xxhash64("shingles"))
    tiled_df = _assign_tiles(_find_candidates(docs, threshold), tile_shingles).join(
        docs, ["doc_id", "version"]
    )
    chunks_df = tiled_df.groupBy("cluster", "tile", "piece").applyInArrow(
        _serialize_chunk, _CHUNK_SCHEMA
    )
    tile_pairs_df = chunks_df.withColumn(
        "partner", explode(sequence(lit(0), col("n_partners") - 1))
    ).select(
        "cluster",
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
        "documents",
    )

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tile_pair(tile_pair, threshold)

    repartitioned_df = tile_pairs_df.repartition(
        get_shuffle_partitions(docs.sparkSession), *_TILE_PAIR_KEY
    )
    return repartitioned_df.groupBy(*_TILE_PAIR_KEY).applyInArrow(
        compare, "component bigint, joins bigint"
    )
