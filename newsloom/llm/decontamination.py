"""Detect training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from newsloom.llm.positional_index import PositionalIndex

WINDOW_WORDS = 10


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the ``(start_word, end_word)`` spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end_word"])
        n_new_words = max_end - greatest(acc["reach"], span["start_word"])
        return struct(
            (acc["total"] + n_new_words).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(spans), struct(zero.alias("total"), zero.alias("reach")), merge_span
    )["total"]


def detect_contamination(
    index: PositionalIndex, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by any n-gram match with ``items``; see :meth:`PositionalIndex.search`.
    ``item_ids`` lists the distinct ids of the matched items, sorted as strings.

    Items with the same id are treated as one item. An item with a null id counts towards ``n_hit`` but is not listed.
    Rows with the same ``doc_id``, including null, each report their combined hits. If ``items`` is empty, no
    document is contaminated.
    """
    hits = (
        index.search(items, width, slop)
        .groupBy(col("doc_id").alias("hit_id"))
        .agg(
            collect_set(struct("start_word", "end_word")).alias("spans"),
            collect_set("item_id").alias("items"),
        )
        .select(
            "hit_id",
            _count_covered_words(col("spans")).alias("n_hit"),
            sort_array("items").alias("items"),
        )
    )
    return (
        index.documents()
        .join(hits, col("doc_id").eqNullSafe(col("hit_id")), "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )
