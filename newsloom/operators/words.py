"""Exact word statistics. Counts are combined map-side, so a frequent word is never a hot key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    posexplode,
    substring,
    try_divide,
    when,
)

from newsloom.functions.text import words
from newsloom.operators.ordering import number_rows, top_k_per_group
from newsloom.operators.skew import lookup
from newsloom.storage import materialize, materialize_with_metrics

# Together these limit the broadcast part of a vocabulary to about 25 MB.
COMMON_WORDS = 200_000
_COMMON_WORD_BYTES = 64
# Each task holds two square matrices of up to this dimension in memory.
_MAX_COOCCURRING_WORDS = 4_000
_TEXTS_PER_PRODUCT = 2_000


def _frequency_order() -> list[Column]:
    return [desc("count"), asc("word")]


def tokens(corpus: DataFrame, *carried: str | Column, text: str = "text") -> DataFrame:
    """Tokenise each text into one row per ``word`` occurrence, passing through the ``carried`` columns."""
    return corpus.select(*carried, explode(words(text)).alias("word"))


def count_words(corpus: DataFrame, *group_cols: str, text: str = "text") -> DataFrame:
    """Count the occurrences of each word, returning ``(*group_cols, word, count)``."""
    return tokens(corpus, *group_cols, text=text).groupBy(*group_cols, "word").count()


def get_top_words(
    corpus: DataFrame, *group_cols: str, k: int = 10, text: str = "text"
) -> DataFrame:
    """Return ``(*group_cols, rank, word, count)`` for the top ``k`` words, breaking ties in code point order."""
    top_words = top_k_per_group(
        count_words(corpus, *group_cols, text=text), group_cols, _frequency_order(), k
    )
    return top_words.select(*group_cols, "rank", "word", "count")


def rank_vocabulary(counts: DataFrame, name: str = "rank", start: int = 1) -> DataFrame:
    """Rank all ``(word, count)`` rows by descending frequency, breaking ties in code point order."""
    return number_rows(counts, _frequency_order(), name, start).select(
        name, "word", "count"
    )


def broadcast_common_words(vocabulary: DataFrame) -> DataFrame:
    """Return a size-limited set of the vocabulary rows with the highest ``count``, marked for broadcast.

    These words cover most occurrences in any corpus, so a join on words needs to shuffle only the rare ones.
    """
    short_words = vocabulary.where(octet_length("word") <= _COMMON_WORD_BYTES)
    return broadcast(short_words.orderBy(*_frequency_order()).limit(COMMON_WORDS))


def term_matrix(
    corpus: DataFrame, id_column: str, text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary ``(j, word, count)`` and the sparse document-term matrix ``(i, j, word, v)``."""
    counts = materialize(
        count_words(corpus, id_column, text=text).toDF("i", "word", "v"), "term-counts"
    )
    vocabulary = rank_vocabulary(
        counts.groupBy("word").agg(F.sum("v").alias("count")), "j", 0
    )
    common_words = broadcast_common_words(vocabulary.where(col("j") < COMMON_WORDS))
    rare_entries = lookup(
        counts.join(common_words, "word", "left_anti"), vocabulary, ["word"]
    )
    return vocabulary, counts.join(common_words, "word").unionByName(
        rare_entries
    ).select("i", "j", "word", "v")


def compute_cooccurrence(corpus: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``(word_a, word_b, n_texts, weight)`` for word pairs from a small ``vocabulary`` that co-occur in a text.

    This is the Gram matrix of the document-term matrix. Each task accumulates the product for its own
    partition and emits it once, so neither texts nor per-text word pairs are shuffled.
    """
    sorted_words = sorted(set(vocabulary))
    vocab_size = len(sorted_words)
    if vocab_size > _MAX_COOCCURRING_WORDS:
        raise ValueError(
            f"for more than {_MAX_COOCCURRING_WORDS} words, take the Gram matrix of the term matrix"
        )

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_array = pa.array(sorted_words, pa.string())
        text_counts, weights = np.zeros((2, vocab_size, vocab_size), np.int64)
        for batch in batches:
            for offset in range(0, batch.num_rows, _TEXTS_PER_PRODUCT):
                texts = batch["words"].slice(offset, _TEXTS_PER_PRODUCT)
                col_indices = (
                    pc.index_in(texts.flatten(), vocab_array).fill_null(-1).to_numpy()
                )
                row_indices = np.repeat(
                    np.arange(len(texts)), texts.value_lengths().fill_null(0)
                )
                flat_indices = (row_indices * vocab_size + col_indices)[
                    col_indices >= 0
                ]
                counts = np.bincount(
                    flat_indices, minlength=len(texts) * vocab_size
                ).reshape(len(texts), vocab_size)
                text_counts += _gram_matrix(counts > 0)
                weights += _gram_matrix(counts)
        a, b = np.nonzero(np.triu(text_counts, 1))
        yield pa.record_batch(
            {
                "word_a": vocab_array.take(a),
                "word_b": vocab_array.take(b),
                "n": text_counts[a, b],
                "w": weights[a, b],
            }
        )

    partials = corpus.select(words("text").alias("words")).mapInArrow(
        compute_partial_product, "word_a string, word_b string, n bigint, w bigint"
    )
    return partials.groupBy("word_a", "word_b").agg(
        F.sum("n").alias("n_texts"), F.sum("w").alias("weight")
    )


def _gram_matrix(counts: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix of non-negative counts, using BLAS when doubles can represent it exactly."""
    float_counts = counts.astype(np.float64)
    product = float_counts.T @ float_counts
    return (
        product.astype(np.int64)
        if product.max(initial=0) < 2**53
        else counts.T @ counts
    )


def compute_monthly_frequencies(texts: DataFrame, group_col: str) -> DataFrame:
    """Return ``count``, ``share`` and the prior month's ``previous_count`` per group, ``month`` (``YYYY/MM``) and word."""
    counts = materialize(count_words(texts, group_col, "month"), "monthly-counts")
    totals = counts.groupBy(group_col, "month").agg(F.sum("count").alias("total"))
    month_index = substring("month", 1, 4).cast("int") * 12 + substring(
        "month", 6, 2
    ).cast("int")
    # A word has one row per month, so window partition size is bounded by the number of months.
    previous_month = (
        Window.partitionBy(group_col, "word").orderBy(month_index).rangeBetween(-1, -1)
    )
    return lookup(counts, totals, [group_col, "month"]).select(
        *counts.columns,
        (col("count") / col("total")).alias("share"),
        coalesce(F.sum("count").over(previous_month), lit(0)).alias("previous_count"),
    )


def compare_vocabularies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(word, left_count, right_count, ratio)``. The relative frequency ratio is null if either count is 0."""
    tagged_tokens = tokens(left, lit(True).alias("is_left")).union(
        tokens(right, lit(False))
    )
    counts = tagged_tokens.groupBy("word").agg(
        count_if("is_left").alias("left_count"),
        count_if(~col("is_left")).alias("right_count"),
    )
    counts, totals = materialize_with_metrics(
        counts, "vocabularies", left=F.sum("left_count"), right=F.sum("right_count")
    )
    left_share, right_share = (
        col(f"{side}_count") / (totals[side] or 1) for side in ("left", "right")
    )
    return counts.withColumn(
        "ratio", when(left_share > 0, try_divide(left_share, right_share))
    )


BATCH_COUNTS = "word string, count bigint, n_texts bigint, first_batch int"


def count_batch_words(corpus: DataFrame, batch_number: int) -> DataFrame:
    """Return each word's occurrence count and document frequency in one batch, with schema :data:`BATCH_COUNTS`."""
    tokenized = corpus.select(words("text").alias("words"))
    word_arrays = tokenized.select(
        posexplode(array("words", array_distinct("words"))).alias("once", "words")
    )
    return (
        word_arrays.select("once", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum(1 - col("once")).alias("count"), F.sum("once").alias("n_texts"))
        .withColumn("first_batch", lit(batch_number))
    )


def merge_batch_counts(counts: DataFrame) -> DataFrame:
    """Aggregate the :data:`BATCH_COUNTS` rows of several batches into one row per word."""
    sums = [F.sum(name).alias(name) for name in ("count", "n_texts")]
    return counts.groupBy("word").agg(*sums, F.min("first_batch").alias("first_batch"))
