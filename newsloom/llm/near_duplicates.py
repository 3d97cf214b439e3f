"""Cluster near-duplicate documents: circulant MinHash, LSH banding, exact Jaccard verification, connected components.

No step materialises all pairs in a group or caps the bucket size:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is verified against the bucket's leader (its smallest ID). For a group of near-duplicates of any
   size, this takes a few comparisons per member and produces one component.
3. Buckets that still span multiple components are resolved by :mod:`newsloom.llm.mixed_buckets`.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    size,
)

from newsloom.llm.components import connected_components, relabel
from newsloom.llm.minhash import CirculantMinHash, build_shingle_sets, compute_sketches
from newsloom.llm.mixed_buckets import TILE_SHINGLES, find_cross_component_links
from newsloom.llm.texts import select_id_and_text
from newsloom.operators.bloom import BloomFilter, bloom_semi_join
from newsloom.operators.skew import SaltedRows, lookup
from newsloom.storage import materialize

# Each comparison includes a full shingle set, so leaders are salted at a much lower row count than ordinary join keys.
_COMPARISONS_PER_TASK = 20_000


def _select_representatives(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest ``doc_id``, ``buckets`` and number of ``copies``."""
    return sketches_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        first("buckets").alias("buckets"),
        count("*").alias("copies"),
    )


def _link_to_representatives(
    sketches_df: DataFrame, representatives_df: DataFrame
) -> DataFrame:
    duplicated_df = representatives_df.where(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("first")
    )
    return lookup(
        sketches_df.select("doc_id", "fingerprint"), duplicated_df, ["fingerprint"]
    ).select("doc_id", "first")


def _get_bucket_members(representatives_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``leader`` (the smallest ID) and ``size`` for buckets with two or more members."""
    entries_df = representatives_df.select(explode("buckets").alias("bucket"), "doc_id")
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets_df = materialize(buckets_df.where(col("size") > 1), "shared-buckets")
    return lookup(
        BloomFilter(shared_buckets_df, "bucket").possible(entries_df),
        shared_buckets_df,
        ["bucket"],
    )


def _link_to_leaders(
    members_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_df = (
        members_df.where(col("doc_id") != col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    leaders_df = BloomFilter(members_df, "leader").possible(
        shingles_df.toDF("leader", "leader_shingles")
    )
    joined_df = (
        SaltedRows(pairs_df, ["leader"], _COMPARISONS_PER_TASK)
        .lookup(leaders_df)
        .join(shingles_df, "doc_id")
    )
    overlap = size(array_intersect("shingles", "leader_shingles")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("leader_shingles")
    # overlap / (total_size - overlap) >= threshold, rearranged so that the intersection is computed only once.
    is_match = (
        threshold.denominator + threshold.numerator
    ) * overlap >= threshold.numerator * total_size
    return joined_df.where(is_match).select("doc_id", "leader")


def _find_unresolved_members(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members of buckets where an unverified pair could merge two components."""
    joined_df = members_df.where(col("size") > 2).join(
        roots_df, col("doc_id") == col("node"), "left"
    )
    component = coalesce("root", "doc_id").alias("component")
    labelled_df = materialize(
        joined_df.select("bucket", "doc_id", component), "labelled-members"
    )
    mixed_df = (
        labelled_df.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        lookup(labelled_df, mixed_df, ["bucket"], "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept`` for each row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of ``width`` words, or its whole word sequence if that is shorter. Documents are linked if the Jaccard
    similarity of their full sets is at least ``threshold``, compared using integer arithmetic. LSH banding has a false
    negative rate of 1e-9 at the threshold, and far lower for more similar pairs. One document per component is kept.

    A null, empty or blank text has an empty set, is never linked and is kept. A row with a null ID is also unlinked
    and kept, and has a null component. Rows that share an ID form one node with the union of their links. Empty input
    returns an empty result.
    """
    if width < 1 or not 0.5 <= threshold <= 1:
        raise ValueError("width must be positive and threshold between 0.5 and 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts_df = select_id_and_text(docs)
    sketches_df = materialize(
        compute_sketches(texts_df, width, CirculantMinHash.for_threshold(threshold)),
        "sketches",
    )
    eligible_df = sketches_df.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    representatives_df = materialize(
        _select_representatives(eligible_df), "representatives"
    )

    members_df = materialize(_get_bucket_members(representatives_df), "bucket-members")
    shingles_df = materialize(
        build_shingle_sets(
            bloom_semi_join(texts_df, members_df.select("doc_id").distinct(), "doc_id"),
            width,
        ),
        "sets",
    )
    links_df = _link_to_leaders(members_df, shingles_df, exact_threshold).union(
        _link_to_representatives(eligible_df, representatives_df)
    )
    roots_df = connected_components(links_df)

    unresolved_df = materialize(
        _find_unresolved_members(members_df, roots_df), "unsettled"
    )
    if not unresolved_df.isEmpty():
        mixed_df = materialize(
            BloomFilter(unresolved_df, "doc_id")
            .possible(shingles_df)
            .join(unresolved_df, "doc_id"),
            "mixed",
        )
        merges_df = connected_components(
            find_cross_component_links(mixed_df, exact_threshold, tile_shingles)
        )
        roots_df = relabel(roots_df, "root", merges_df).union(merges_df)

    component = coalesce("root", "doc_id")
    return sketches_df.join(roots_df, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )
