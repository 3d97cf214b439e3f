"""Topic modelling by non-negative matrix factorisation (NMF) of the document-term matrix.

Both factors are tall matrices that stay distributed, so the full vocabulary is used. Each half-step is one
sparse-times-tall product followed by a per-row least-squares solve against an ``n_topics x n_topics`` Gram matrix.
The sparse matrix stays partitioned into blocks of whole texts, and only factor rows are shuffled between steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from newsloom.operators import tall
from newsloom.operators.row_blocks import BlockLookup, RowBlocks
from newsloom.storage import IterationCheckpoints, materialize

_SOLVER_SWEEPS = 20
# Document frequency at which idf is halved. Without shrinkage, the rare words of a duplicated article form a topic.
_SHRINKAGE_TEXTS = 10


def compute_tfidf(counts: DataFrame) -> DataFrame:
    """Convert counts ``(i, j, v)`` to L2-normalised tf-idf rows, so neither common words nor long texts dominate."""
    n_texts = counts.select("i").distinct().count()
    doc_freq = count("*")
    idf = log((n_texts + 1) / doc_freq) * doc_freq / (doc_freq + _SHRINKAGE_TEXTS)
    idf_by_word = counts.groupBy("j").agg(idf.alias("idf"))
    row_norm = sqrt(F.sum(col("v") * col("v")).over(Window.partitionBy("block", "i")))
    with RowBlocks(counts.where(col("i").isNotNull())) as blocks:
        weighted = (
            blocks.by_column()
            .lookup(idf_by_word)
            .withColumn("v", (1 + log("v")) * col("idf"))
        )
        return materialize(
            weighted.select("i", "j", (col("v") / row_norm).alias("v")), "tf-idf"
        )


def _solve_nnls(rhs_col: str, gram: np.ndarray) -> Column:
    """Solve for each row's non-negative least-squares weights by coordinate descent on the normal equations."""
    width = len(gram)

    def solve_batch(batch: pa.Array) -> pa.Array:
        rhs = batch.flatten().to_numpy().reshape(-1, width)
        weights = np.zeros_like(rhs)
        for _ in range(_SOLVER_SWEEPS):
            for k in np.flatnonzero(np.diag(gram) > 0):
                weights[:, k] = np.maximum(
                    0, weights[:, k] + (rhs[:, k] - weights @ gram[k]) / gram[k, k]
                )
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1, dtype=np.int32) * width, weights.ravel()
        )

    return arrow_udf(solve_batch, ArrayType(DoubleType()))(rhs_col)


def _materialize_with_gram(
    factor: DataFrame, width: int, checkpoints: IterationCheckpoints
) -> tuple[DataFrame, np.ndarray]:
    gram_exprs = {
        f"{a}_{b}": expr(f"sum(vals[{a}] * vals[{b}])")
        for a in range(width)
        for b in range(a, width)
    }
    factor, metrics = checkpoints.write(factor, **gram_exprs)
    return factor, np.array(
        [
            [metrics[f"{min(a, b)}_{max(a, b)}"] or 0.0 for a in range(width)]
            for b in range(width)
        ]
    )


def factorize(
    matrix: DataFrame, n_topics: int, iterations: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Factorise a non-negative sparse matrix by alternating least squares.

    Returns the topic mixtures ``(i, topic, weight)``, which sum to 1 for each text, and the topics
    ``(j, topic, weight)``, each a unit vector over the words.
    """
    if n_topics < 1 or iterations < 1:
        raise ValueError("n_topics and iterations must be at least 1")
    # Initialise with skewed random weights so that the topics start well separated.
    random_weights = (
        (pmod(xxhash64(lit(seed), lit(k), "i"), lit(1000)) / 1000) ** 8
        for k in range(n_topics)
    )
    initial_factor = (
        matrix.select("i")
        .distinct()
        .select(col("i").alias("j"), array(*random_weights).alias("vals"))
    )
    checkpoints = IterationCheckpoints("factor", keep=2)
    text_factor, text_gram = _materialize_with_gram(
        initial_factor, n_topics, checkpoints
    )

    def update_factor(
        block_lookup: BlockLookup, fixed_factor: DataFrame, fixed_gram: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        rhs = tall.sparse_times_tall(block_lookup, fixed_factor, n_topics)
        return _materialize_with_gram(
            rhs.withColumn("vals", _solve_nnls("vals", fixed_gram)),
            n_topics,
            checkpoints,
        )

    with RowBlocks(matrix) as blocks:
        by_word = blocks.by_column()
        by_text = blocks.transposed()
        for _ in range(iterations):
            word_factor, word_gram = update_factor(by_text, text_factor, text_gram)
            text_factor, text_gram = update_factor(by_word, word_factor, word_gram)

    norms = np.sqrt(np.diag(word_gram))
    norms[norms == 0] = 1
    topics = word_factor.select(
        "j",
        posexplode(tall.multiply_by_local_matrix("vals", np.diag(1 / norms))).alias(
            "topic", "weight"
        ),
    )
    scaled_factor = text_factor.select(
        col("j").alias("i"),
        tall.multiply_by_local_matrix("vals", np.diag(norms)).alias("vals"),
    )
    total = aggregate("vals", lit(0.0), lambda acc, x: acc + x)
    text_topics = scaled_factor.select(
        "i", total.alias("total"), posexplode("vals").alias("topic", "strength")
    )
    proportion = coalesce(try_divide("strength", "total"), lit(1 / n_topics))
    return text_topics.select("i", "topic", proportion.alias("weight")), topics.where(
        col("weight") > 0
    )
