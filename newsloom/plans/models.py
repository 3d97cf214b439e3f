"""Jobs that train bag-of-words models. Each job saves its model under ``output_dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    lit,
    sort_array,
    struct,
    when,
)

from newsloom import storage
from newsloom.operators import topics, words
from newsloom.operators.bayes import NaiveBayes, compute_accuracy
from newsloom.operators.ordering import top_k_per_group
from newsloom.plans.inputs import load_stored_records
from newsloom.plans.words import REVIEW_WORDS_SQL
from newsloom.sources.tables import read_table

# Log odds within this tolerance of 0 are treated as a tie and assigned to the negative class.
_TIE = 1e-9

REVIEW_SENTIMENT_SQL = f"""
WITH words AS ({REVIEW_WORDS_SQL}),
     counts AS (SELECT word, count(*) FILTER (label = 1) + 1 AS liked, count(*) FILTER (label = 0) + 1 AS disliked
                FROM words WHERE split = 'train' AND label IN (0, 1) GROUP BY word),
     model AS (SELECT word, ln(liked / sum(liked) OVER ()) - ln(disliked / sum(disliked) OVER ()) AS ratio FROM counts),
     evidence AS (SELECT review_id, fsum(ratio) AS total FROM words JOIN model USING (word) GROUP BY review_id),
     prior AS (SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1))
               FROM reviews WHERE split = 'train')
SELECT review_id, log_odds, (log_odds > 1e-9)::INT AS predicted
FROM (SELECT review_id, (FROM prior) + coalesce(total, 0) AS log_odds
      FROM reviews LEFT JOIN evidence USING (review_id) WHERE split <> 'train')
"""


def _fit_and_reload(train_set: DataFrame, output_dir: str) -> NaiveBayes:
    NaiveBayes.fit(train_set).save(f"{output_dir}/model")
    return NaiveBayes.load(train_set.sparkSession, f"{output_dir}/model")


def review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a Naive Bayes sentiment classifier on the training split and score the remaining reviews.

    The accuracy on the labelled test reviews is written to ``evaluation``.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "sentiment")
    reviews = read_table(spark, data_dir, "reviews", spread=True)
    split = col("split")
    is_labelled = col("label").isin(0, 1)
    train_set = reviews.where((split == "train") & is_labelled).withColumn(
        "positive", col("label") == 1
    )
    scores = _fit_and_reload(train_set, output_dir).score(
        reviews.where(split != "train"), "review_id"
    )
    predicted = (col("log_odds") > _TIE).cast("int")
    scores = storage.save(
        scores.withColumn("predicted", predicted), f"{output_dir}/scores"
    )
    test_scores = scores.join(
        reviews.where((split == "test") & is_labelled), "review_id"
    )
    compute_accuracy(test_scores, col("predicted") == col("label")).write.json(
        f"{output_dir}/evaluation"
    )
    return scores


def article_section_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Train a news/politics classifier on labelled articles stored before ``train_before`` and score the rest.

    The accuracy on the held-out labelled articles is written to ``evaluation``.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "sections")
    records = (
        load_stored_records(spark, data_dir, spread=True)
        .withColumnRenamed("txt", "text")
        .where(col("text") != "")
    )
    is_labelled = coalesce(col("type").isin("news", "politics"), lit(False))
    is_train = is_labelled & (col("stored_at") < lit(train_before))
    model = _fit_and_reload(
        records.where(is_train).withColumn("positive", col("type") == "politics"),
        output_dir,
    )
    prob = (
        1 / (1 + exp(-col("log_odds")))
        if model.n_positive and model.n_negative
        else lit(0.5)
    )
    scores = model.score(records.where(~is_train), "record_id").select(
        "record_id",
        prob.alias("p_politics"),
        when(prob > 0.5, "politics").otherwise("news").alias("predicted"),
    )
    scores = storage.save(scores, f"{output_dir}/scores")
    test_scores = scores.join(records.where(is_labelled), "record_id")
    compute_accuracy(test_scores, col("predicted") == col("type")).write.json(
        f"{output_dir}/evaluation"
    )
    return scores


def article_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = 8,
    n_words: int = 10,
    iterations: int = 5,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a topic model by factorizing the TF-IDF document-term matrix of the stored articles.

    Returns one row per article and topic, with the topic's ``weight`` in the article and its top words in
    ``leading_words``. Articles with no words are omitted.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "topics")
    vocabulary, counts = words.term_matrix(
        load_stored_records(spark, data_dir, spread=True), "record_id", "txt"
    )
    tfidf = topics.compute_tfidf(
        storage.materialize(counts.drop("word"), "term-matrix")
    )
    doc_topics, loadings = topics.factorize(tfidf, n_topics, iterations, seed)
    loadings = storage.save(
        loadings.join(vocabulary, "j").select("topic", "word", "weight"),
        f"{output_dir}/topics",
    )
    top_words = (
        top_k_per_group(loadings, ["topic"], [desc("weight"), "word"], n_words)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("rank", "word")))["word"].alias(
                "leading_words"
            )
        )
    )
    doc_topics = storage.save(
        doc_topics.withColumnRenamed("i", "record_id"), f"{output_dir}/mixes"
    )
    # top_words has one row per topic, so it is small enough to broadcast.
    return doc_topics.join(broadcast(top_words), "topic", "left").select(
        "record_id", "topic", "weight", "leading_words"
    )
