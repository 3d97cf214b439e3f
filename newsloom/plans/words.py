"""Word statistics of the review corpus and of the news archive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from newsloom import storage
from newsloom.functions.dates import parse_record_month
from newsloom.operators import sketches, words
from newsloom.operators.articles import kept
from newsloom.operators.ordering import FETCH_ORDER, latest_per_key
from newsloom.plans.inputs import load_assessed_fetches, load_stored_records
from newsloom.plans.store import STORED_RECORDS_SQL
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.corpus import FORMATS, read_corpus, write_corpus
from newsloom.sources.tables import read_table, get_table_path

REVIEW_WORDS_SQL = r"""
SELECT review_id, split, label, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM reviews
"""
ARTICLE_WORDS_SQL = rf"""
SELECT collection, day, unnest(regexp_extract_all(txt, '[\p{{L}}\p{{N}}_]+')) AS word FROM ({STORED_RECORDS_SQL})
"""


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews", spread=True)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stored_records(spark, data_dir, spread=True).withColumnRenamed(
        "txt", "text"
    )


def _read_dated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_articles(spark, data_dir)
        .withColumn("month", parse_record_month(col("date")))
        .where(col("month").isNotNull())
    )


CORPUS_SCAN_SQL = """
SELECT unnest(['parquet', 'json', 'csv', 'text']) AS format,
       unnest([text, text, text, translate(coalesce(text, ''), chr(13) || chr(10), '  ')]) AS text
FROM reviews WHERE split = 'train'
"""


def corpus_scan(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a split's texts as Parquet, JSON Lines, CSV and plain text, and read each back as a corpus."""
    output_dir = output_dir or storage.new_scratch_path(spark, "corpus")
    corpus = read_corpus(spark, get_table_path(data_dir, "reviews"), split=split)
    round_trip_dfs = []
    for file_format in FORMATS:
        write_corpus(corpus, f"{output_dir}/{file_format}", file_format)
        round_trip_dfs.append(
            read_corpus(spark, f"{output_dir}/{file_format}", file_format).select(
                lit(file_format).alias("format"), "text"
            )
        )
    return reduce(DataFrame.unionByName, round_trip_dfs)


CORPUS_WORD_FREQUENCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS count
FROM ({REVIEW_WORDS_SQL}) WHERE split = 'train' GROUP BY word
"""


def corpus_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the full word frequency table, globally sorted by descending frequency."""
    output_dir = output_dir or storage.new_scratch_path(spark, "frequencies")
    ranked_df = words.rank_vocabulary(
        words.count_words(
            read_corpus(spark, get_table_path(data_dir, "reviews"), split=split)
        )
    )
    return storage.save(ranked_df.orderBy("rank"), f"{output_dir}/frequencies")


CORPUS_TOP_WORDS_SQL = f"SELECT rank::INT AS rank, word, count FROM ({CORPUS_WORD_FREQUENCIES_SQL}) WHERE rank <= 10"


def corpus_top_words(
    spark: SparkSession,
    data_dir: str,
    split: str | None = "train",
    text_column: str = "text",
    k: int = 10,
    corpus_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Find the ``k`` most frequent words of the reviews, or of the corpus at ``corpus_path``."""
    corpus = read_corpus(
        spark,
        corpus_path or get_table_path(data_dir, "reviews"),
        file_format,
        text_column,
        split,
    )
    return words.get_top_words(corpus, k=k)


TOP_WORDS_BY_LANGUAGE_SQL = r"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS count
FROM (SELECT coalesce(lang, 'unknown') AS lang, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word
      FROM documents)
GROUP BY lang, word QUALIFY rank <= 10
"""


def top_words_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the most frequent words of each language in the multilingual documents."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return words.get_top_words(documents.fillna({"lang": "unknown"}), "lang", k=k)


def crawled_article_top_words(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find the most frequent words per article type from raw pages, using each article's latest version."""
    pages = kept(load_assessed_fetches(spark, data_dir))
    versions = pages.select("profile", "url", *FETCH_ORDER, "record.type", "record.txt")
    return words.get_top_words(
        latest_per_key(versions, ["profile", "url"]), "type", k=k, text="txt"
    )


WORD_COUNTS_MERGE_SQL = f"""
SELECT word, count(*) AS count, count(DISTINCT review_id) AS n_reviews, min(split) AS first_batch
FROM ({REVIEW_WORDS_SQL}) GROUP BY word
"""


def word_counts_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each split's counts into a stored frequency table, skipping splits already committed.

    The last split is replayed to simulate a retry after a crash between its commit and the acknowledgement.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "word-counts")
    table = BatchTable(
        spark, f"{output_dir}/word_counts", words.BATCH_COUNTS, words.merge_batch_counts
    )
    reviews = _read_reviews(spark, data_dir)
    splits = sorted(row.split for row in reviews.select("split").distinct().collect())
    for split in splits + splits[-1:]:
        table.add(
            split,
            words.count_batch_words(
                reviews.where(col("split") == split), table.n_batches()
            ),
        )
    first_split = get(lit(table.batches()).cast("array<string>"), "first_batch")
    return (
        table.read()
        .withColumn("first_batch", first_split)
        .withColumnRenamed("n_texts", "n_reviews")
    )


MONTHLY_WORD_FREQUENCIES_SQL = f"""
WITH counts AS (
    SELECT collection, date_trunc('month', day) AS first_day, word, count(*) AS count
    FROM ({ARTICLE_WORDS_SQL}) WHERE day IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.collection, strftime(c.first_day, '%Y/%m') AS month, c.word, c.count,
       c.count / sum(c.count) OVER (PARTITION BY c.collection, c.first_day) AS share,
       coalesce(p.count, 0) AS previous_count
FROM counts c
LEFT JOIN counts p ON p.collection = c.collection AND p.word = c.word AND p.first_day + INTERVAL 1 MONTH = c.first_day
"""


def monthly_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly word frequencies for each collection in the stored news archive."""
    return words.compute_monthly_frequencies(
        _read_dated_articles(spark, data_dir), "collection"
    )


COMPARE_CORPUS_VOCABULARIES_SQL = f"""
WITH news AS (SELECT word, count(*) AS n FROM ({ARTICLE_WORDS_SQL}) GROUP BY word),
     review AS (SELECT word, count(*) AS n FROM ({REVIEW_WORDS_SQL}) GROUP BY word)
SELECT word, coalesce(news.n, 0) AS news_count, coalesce(review.n, 0) AS review_count,
       (news.n / sum(news.n) OVER ()) / (review.n / sum(review.n) OVER ()) AS ratio
FROM news FULL JOIN review USING (word)
"""


def compare_corpus_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word frequencies between the news archive and the review corpus."""
    comparison_df = words.compare_vocabularies(
        _read_articles(spark, data_dir), _read_reviews(spark, data_dir)
    )
    return comparison_df.withColumnsRenamed(
        {"left_count": "news_count", "right_count": "review_count"}
    )


DOCUMENT_TERM_MATRIX_SQL = f"""
WITH counts AS (SELECT review_id AS i, word, count(*) AS v FROM ({REVIEW_WORDS_SQL}) GROUP BY 1, 2),
     vocabulary AS (SELECT word, row_number() OVER (ORDER BY sum(v) DESC, word) - 1 AS j FROM counts GROUP BY word)
SELECT i, j, word, v FROM counts JOIN vocabulary USING (word)
"""


def document_term_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviews' vocabulary and sparse document-term matrix, in the format used by the matrix jobs."""
    output_dir = output_dir or storage.new_scratch_path(spark, "term-matrix")
    vocabulary, matrix = words.term_matrix(_read_reviews(spark, data_dir), "review_id")
    vocabulary.write.parquet(f"{output_dir}/vocabulary")
    matrix.select("i", "j", "v").write.parquet(f"{output_dir}/entries")
    return matrix


WORD_COOCCURRENCE_SQL = f"""
WITH frequent AS (SELECT * FROM ({DOCUMENT_TERM_MATRIX_SQL}) WHERE j < 200)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_reviews, sum(a.v * b.v)::BIGINT AS weight
FROM frequent a JOIN frequent b ON a.i = b.i AND a.word < b.word GROUP BY 1, 2
"""


def word_cooccurrence(
    spark: SparkSession, data_dir: str, n_words: int = 200
) -> DataFrame:
    """Count how often each pair of the ``n_words`` most frequent words co-occurs in a review."""
    reviews = _read_reviews(spark, data_dir)
    top_words = [row.word for row in words.get_top_words(reviews, k=n_words).collect()]
    return words.compute_cooccurrence(reviews, top_words).withColumnRenamed(
        "n_texts", "n_reviews"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Estimate the reviews' frequent words (heavy hitters) from sketches, without counting the full vocabulary."""
    return sketches.estimate_frequent_words(
        _read_reviews(spark, data_dir), support, error
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per month and the archive's vocabulary growth over time."""
    return sketches.estimate_vocabulary_growth(
        _read_dated_articles(spark, data_dir), "collection"
    )


def approx_article_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate article length quantiles per collection, to detect failed or oversized extractions."""
    return sketches.compute_length_quantiles(
        _read_articles(spark, data_dir), "collection", percents
    )


def approx_word_count_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Count-Min sketch of the reviews and use it to estimate how often each headline word occurs in them."""
    path = f"{output_dir or storage.new_scratch_path(spark, 'summary')}/summary"
    sketches.CountMinSketch.of_corpus(_read_reviews(spark, data_dir)).save(path)
    headline_tokens = words.tokens(load_stored_records(spark, data_dir), text="title")
    return sketches.CountMinSketch.load(spark, path).estimate(headline_tokens)
