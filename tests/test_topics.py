"""Test TF-IDF weighting and factorization over document blocks for block-size independence and low shuffle volume."""

import numpy as np
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    rand,
    spark_partition_id,
    xxhash64,
)

from newsloom.operators import row_blocks, tall, topics
from newsloom.storage import materialize
from tests.compare import assert_rows, collect_rows


def test_product_shuffles_at_most_one_partial_sum_per_document(spark, monkeypatch):
    session, n_docs = spark.newSession(), 5_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    word_id = col("id") % 40 * 5 + pmod(xxhash64("id"), lit(5))
    entries_df = (
        session.range(40 * n_docs)
        .select(expr("id div 40"), word_id, rand(0))
        .toDF("i", "j", "v")
    )
    original_multiply = tall.sparse_times_tall
    partial_sum_counts = []

    def multiply_spy(matrix, rows, width):
        partial_sum_counts.append(
            matrix.lookup(rows).select(spark_partition_id(), "i").distinct().count()
        )
        return original_multiply(matrix, rows, width)

    monkeypatch.setattr(tall, "sparse_times_tall", multiply_spy)
    topics.factorize(materialize(entries_df, "entries"), 4, 1)
    assert len(partial_sum_counts) == 2 and max(partial_sum_counts) == n_docs


def test_tfidf_matches_numpy_and_topics_are_independent_of_block_size(
    spark, monkeypatch
):
    counts = np.random.default_rng(0).poisson(0.5, (60, 30))
    counts[:, 0] += 1
    cells = np.argwhere(counts).tolist()
    entries_df = spark.createDataFrame(
        [(i, j, int(counts[i, j])) for i, j in cells], "i bigint, j bigint, v bigint"
    )
    doc_freq = (counts > 0).sum(axis=0)
    idf = np.log(61 / doc_freq) * doc_freq / (doc_freq + 10)
    weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    with monkeypatch.context() as patch:
        patch.setattr(row_blocks, "ENTRIES_PER_BLOCK", 50)
        tfidf_df = topics.compute_tfidf(entries_df)
        small_block_factors = topics.factorize(tfidf_df, 3, 2)
    assert_rows(tfidf_df, [(i, j, float(weights[i, j])) for i, j in cells])
    for small_block_factor, default_block_factor in zip(
        small_block_factors, topics.factorize(tfidf_df, 3, 2), strict=True
    ):
        assert_rows(small_block_factor, collect_rows(default_block_factor))
