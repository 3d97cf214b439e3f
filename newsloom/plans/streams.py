"""Backfills for the streaming jobs: an input table is replayed in batches, restarting the stream for each batch.

A backfill builds a stream's tables from historical data. Rerunning it with the same ``output_dir`` resumes any
interrupted work and ingests files added to its ``landing`` directory since the last run, without creating duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.sources.article_store import flatten
from newsloom.sources.tables import read_table
from newsloom.storage import new_scratch_path
from newsloom.streaming.articles import ArticleIngest, LatestArticles
from newsloom.streaming.link_matches import LinkMatches
from newsloom.streaming.runner import backfill
from newsloom.streaming.totals import (
    HourlyFetchCounts,
    RunningProduct,
    RunningWordCounts,
)

DELIVERIES = 2


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Extract and append articles as page files land, without duplicating records across restarts.

    If ``landing_dir`` is set, new files in that directory are read in place and no table is copied.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    job = ArticleIngest(spark, output_dir)
    if landing_dir:
        job.start(landing_dir).awaitTermination()
    else:
        pages = read_table(spark, data_dir, "article_pages", spread=True)
        backfill(job.start, {f"{output_dir}/landing": pages}, n_deliveries)
    return flatten(job.articles.read())


def stream_latest_articles(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each article as refetched pages arrive out of order."""
    output_dir = output_dir or new_scratch_path(spark, "latest")
    job = LatestArticles(spark, output_dir)
    pages = read_table(spark, data_dir, "article_pages", spread=True)
    backfill(job.start, {f"{output_dir}/landing": pages}, n_deliveries)
    return job.table.read().drop("fetched_at")


STREAM_FETCH_WINDOWS_SQL = """
SELECT profile, make_timestamptz(epoch_us(fetched_at) // 3600000000 * 3600000000) AS window_start,
       count(*) AS n_fetches, count(*) FILTER (html IS NULL) AS n_failed,
       count(*) FILTER (status >= 400) AS n_http_errors
FROM (SELECT DISTINCT * FROM article_pages) GROUP BY 1, 2
"""


def stream_fetch_windows(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count fetches and failures per profile in hourly event-time windows, handling late and duplicate rows."""
    output_dir = output_dir or new_scratch_path(spark, "hours")
    job = HourlyFetchCounts(spark, output_dir)
    backfill(
        job.start,
        {f"{output_dir}/landing": read_table(spark, data_dir, "article_pages")},
        n_deliveries,
    )
    return job.table.read()


def stream_link_page_match(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Join links from incoming index pages to the article fetches that follow within an hour."""
    output_dir = output_dir or new_scratch_path(spark, "matches")
    job = LinkMatches(spark, output_dir)
    table_names = ("index_pages", "article_pages")
    tables_by_landing_dir = {
        f"{output_dir}/landing/{name}": read_table(spark, data_dir, name)
        for name in table_names
    }
    backfill(job.start, tables_by_landing_dir, n_deliveries)
    return job.read()


STREAM_WORD_COUNTS_SQL = r"""
SELECT split, word, count(*) AS count
FROM (SELECT split, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM reviews) GROUP BY 1, 2
"""


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain running word counts per split as corpus files arrive."""
    output_dir = output_dir or new_scratch_path(spark, "word-counts")
    job = RunningWordCounts(spark, output_dir)
    backfill(
        job.start,
        {f"{output_dir}/landing": read_table(spark, data_dir, "reviews", spread=True)},
        n_deliveries,
    )
    return job.table.read()


def stream_matrix_product(
    spark: SparkSession,
    data_dir: str,
    n_deliveries: int = DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the product of the two sparse matrices as additive updates to the left matrix arrive."""
    output_dir = output_dir or new_scratch_path(spark, "product")
    entries = read_table(spark, data_dir, "sparse_entries")
    left, right = (entries.where(col("side") == side).drop("side") for side in "ab")
    job = RunningProduct(spark, output_dir, right)
    backfill(job.start, {f"{output_dir}/landing": left}, n_deliveries)
    return job.table.read()
