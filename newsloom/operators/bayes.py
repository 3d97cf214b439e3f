"""Binary multinomial naive Bayes over the full vocabulary. The model is stored as a DataFrame and applied by join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, rint, try_divide, when

from newsloom.operators.skew import lookup
from newsloom.operators.words import broadcast_common_words, tokens
from newsloom.storage import materialize, materialize_with_metrics

_WEIGHTS_SCHEMA = "word string, count bigint, log_ratio double"


def _split_log_ratios(weights: DataFrame) -> DataFrame:
    """Split ``log_ratio`` into ``coarse + fine``, each with few enough bits to sum exactly in double precision.

    This makes scores independent of summation order, so identical texts get identical scores.
    """
    coarse = rint(col("log_ratio") * 2**24) / 2**24
    fine = rint((col("log_ratio") - coarse) * 2**52) / 2**52
    return weights.select("word", "count", coarse.alias("coarse"), fine.alias("fine"))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``weights`` holds each training ``word`` and the ``log_ratio`` of its two class likelihoods."""

    weights: DataFrame
    n_positive: int
    n_negative: int

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        """Fit a model on ``(text, positive)`` with add-one smoothing. Rows with a null label are skipped."""
        examples = examples.where(col("positive").isNotNull())
        class_counts = count_if("positive").alias("pro"), count_if(
            ~col("positive")
        ).alias("con")
        counts = tokens(examples, "positive").groupBy("word").agg(*class_counts)
        smoothed_sums = {label: F.sum(col(label) + 1) for label in ("pro", "con")}
        counts, totals = materialize_with_metrics(
            counts, "class-counts", **smoothed_sums
        )
        log_pos, log_neg = (
            log((col(label) + 1) / (totals[label] or 1)) for label in ("pro", "con")
        )
        weights = counts.select(
            "word",
            (col("pro") + col("con")).alias("count"),
            (log_pos - log_neg).alias("log_ratio"),
        )
        return cls(weights, *examples.agg(*class_counts).first())

    def save(self, path: str) -> None:
        """Write the weights and class sizes to ``path``."""
        self.weights.write.parquet(f"{path}/weights")
        class_sizes = lit(self.n_positive).alias("n_positive"), lit(
            self.n_negative
        ).alias("n_negative")
        self.weights.sparkSession.range(0, 1, 1, 1).select(*class_sizes).write.json(
            f"{path}/classes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a saved model from ``path``."""
        class_sizes = spark.read.json(
            f"{path}/classes", "n_positive bigint, n_negative bigint"
        ).first()
        return cls(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights"), *class_sizes
        )

    def score(self, texts: DataFrame, id_column: str) -> DataFrame:
        """Return ``(id_column, log_odds)`` of the positive class for each text, ignoring out-of-vocabulary words.

        Common words are scored with a broadcast join and pre-aggregated to one row per text. Only rare words need a
        shuffle join.
        """
        weights = _split_log_ratios(self.weights)
        parts = ("coarse", "fine")
        occurrences = tokens(texts, id_column).join(
            broadcast_common_words(weights), "word", "left"
        )
        grouped = occurrences.groupBy(
            id_column, when(col("count").isNull(), col("word")).alias("word")
        )
        partial_sums = materialize(
            grouped.agg(count("*").alias("n"), *(F.sum(p).alias(p) for p in parts)),
            "evidence",
        )
        rare_words = lookup(
            partial_sums.where(col("word").isNotNull()).drop(*parts), weights, ["word"]
        )
        contributions = (
            partial_sums.where(col("word").isNull())
            .select(id_column, *parts)
            .union(
                rare_words.select(id_column, *(col("n") * col(part) for part in parts))
            )
            .union(texts.select(id_column, lit(0.0), lit(0.0)))
        )
        prior = math.log((self.n_positive + 1) / (self.n_negative + 1))
        return contributions.groupBy(id_column).agg(
            (prior + F.sum("coarse") + F.sum("fine")).alias("log_odds")
        )


def compute_accuracy(predictions: DataFrame, is_correct: Column) -> DataFrame:
    """Return one row with ``n_labelled``, ``n_correct`` and ``accuracy`` (null if there are no labelled rows)."""
    counts = predictions.agg(
        count("*").alias("n_labelled"), count_if(is_correct).alias("n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_labelled"))
