"""Word statistics from mergeable sketches whose size does not grow with the corpus."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from newsloom.functions.text import WORD_PATTERN, words
from newsloom.operators.words import tokens

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# Broadcast sketches of up to this many cells (about 100 MB as a hash table) for lookups.
_MAX_BROADCAST_CELLS = 2_000_000
_MERGE_BUCKETS = 512


def _merge_bucket_id() -> Column:
    """Return the bucket ID for two-stage aggregation, so that no single task merges all partial sketches."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def estimate_frequent_words(
    corpus: DataFrame, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return ``(word, estimate, total)`` for the frequent words in a corpus.

    Includes every word with a relative frequency of at least ``support`` and none below ``support - error``.
    The frequent-items sketch is off by at most 3.5 / capacity of the total. It is sized for half of ``error``
    and the threshold is the midpoint of the two bounds, so both guarantees hold for every input.
    """
    if not 0 < error < support < 1:
        raise ValueError("expected 0 < error < support < 1")
    n_candidates = math.ceil(1 / (support - error))
    capacity = max(math.ceil(7 / error), n_candidates)
    sketch = expr(f"approx_top_k_accumulate(word, {capacity})")
    partials = (
        tokens(corpus, _merge_bucket_id())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {n_candidates})"
    )
    # Group by a constant so that an empty corpus, which has no sketch to read, produces no rows.
    summary = partials.groupBy(lit(True)).agg(
        top_k.alias("top"), F.sum("total").alias("total")
    )
    estimates = summary.select(inline("top").alias("word", "estimate"), "total")
    return estimates.where(col("estimate") >= (support - error / 2) * col("total"))


def estimate_vocabulary_growth(texts: DataFrame, group_col: str) -> DataFrame:
    """Return exact ``n_words`` and estimated ``vocabulary`` and ``vocabulary_to_date`` per group and ``month``."""
    monthly = (
        texts.select(
            group_col,
            "month",
            _merge_bucket_id(),
            explode_outer(words("text")).alias("word"),
        )
        .groupBy(group_col, "month", "lane")
        .agg(
            count("word").alias("n_words"),
            hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
        )
        .groupBy(group_col, "month")
        .agg(F.sum("n_words").alias("n_words"), hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy(group_col).orderBy("month")
    )
    return monthly.withColumns(
        {
            "vocabulary": hll_sketch_estimate("sketch"),
            "vocabulary_to_date": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def compute_length_quantiles(
    texts: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return nearest-rank quantiles of non-null texts' word counts as ``(group_col, percent, n_records, n_words)``.

    Uses a histogram with one counter per length, so its size depends only on the longest text.
    """
    length = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    histogram = (
        texts.where(col("text").isNotNull())
        .groupBy(group_col, length.alias("n_words"))
        .count()
    )
    window = Window.partitionBy(group_col)
    totals = {
        "n_records": F.sum("count").over(window),
        "upto": F.sum("count").over(window.orderBy("n_words")),
    }
    cumulative = histogram.withColumns(totals).withColumn(
        "percent", explode(lit(list(percentiles)))
    )
    rank = greatest(lit(1), ceil(col("percent") * col("n_records") / 100))
    quantiles = cumulative.where(
        rank.between(col("upto") - col("count") + 1, col("upto"))
    )
    return quantiles.select(group_col, "percent", "n_records", "n_words")


def _explode_sketch_cells(width: int, depth: int) -> Column:
    cell_ids = (
        row * width + pmod(xxhash64(lit(row), "word"), lit(width))
        for row in range(depth)
    )
    return explode(array(*cell_ids)).alias("cell")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) as a table of at most ``width * depth`` counters."""

    counters: DataFrame
    width: int
    depth: int

    @classmethod
    def of_corpus(
        cls, corpus: DataFrame, error: float = 0.00001, failure_rate: float = 0.01
    ) -> CountMinSketch:
        """Build a sketch that overcounts by at most ``error * total words`` with probability ``1 - failure_rate``."""
        width = math.ceil(math.e / error)
        depth = math.ceil(-math.log(failure_rate))
        return cls(
            tokens(corpus)
            .select(_explode_sketch_cells(width, depth))
            .groupBy("cell")
            .count(),
            width,
            depth,
        )

    def save(self, path: str) -> None:
        """Write the counters and the sketch dimensions to ``path``."""
        self.counters.write.parquet(f"{path}/counters")
        shape = lit(self.width).alias("width"), lit(self.depth).alias("depth")
        self.counters.sparkSession.range(0, 1, 1, 1).select(*shape).write.json(
            f"{path}/shape"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountMinSketch:
        """Load a saved sketch from ``path``."""
        shape = spark.read.json(f"{path}/shape", "width bigint, depth int").first()
        return cls(
            spark.read.schema("cell bigint, count bigint").parquet(f"{path}/counters"),
            *shape,
        )

    def estimate(self, query_words: DataFrame) -> DataFrame:
        """Return ``(word, estimate)`` for each distinct query ``word``. An estimate is never below the true count."""
        counters = self.counters.hint(
            "broadcast" if self.width * self.depth <= _MAX_BROADCAST_CELLS else "merge"
        )
        probes = (
            query_words.select("word")
            .distinct()
            .select("word", _explode_sketch_cells(self.width, self.depth))
        )
        return (
            probes.join(counters, "cell", "left")
            .groupBy("word")
            .agg(F.min(zeroifnull("count")).alias("estimate"))
        )
