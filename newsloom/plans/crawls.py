"""End-to-end crawl jobs, from generating archive periods to writing the article store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from newsloom import storage
from newsloom.operators import live_crawl
from newsloom.operators.resumable import CrawlJournal
from newsloom.plans.inputs import load_crawl
from newsloom.profiles import JSONLD, META, PROFILES, JsonLdProfile, MetaProfile
from newsloom.sources import fetch
from newsloom.sources.article_store import flatten, insert_into_database
from newsloom.sources.calendar import build_archive_periods
from newsloom.sources.page_fetcher import PageFetcher
from newsloom.sources.tables import read_table, get_table_path


def crawl_monthly_archive(
    spark: SparkSession,
    data_dir: str,
    profile: JsonLdProfile = JSONLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Crawl monthly archives into the store. ``profile`` sets the link limit, the sections and the selectors."""
    return load_crawl(spark, data_dir, [profile]).store(
        output_dir or storage.new_scratch_path(spark, "crawl")
    )


def crawl_daily_sitemap(
    spark: SparkSession,
    data_dir: str,
    profile: MetaProfile = META,
    output_dir: str | None = None,
) -> DataFrame:
    """Crawl daily sitemaps into the store. ``profile`` sets the selectors and the type label."""
    return load_crawl(spark, data_dir, [profile]).store(
        output_dir or storage.new_scratch_path(spark, "crawl")
    )


def crawl_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    pause_at: date = date(2024, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Crawl period by period up to ``pause_at``, resume until complete, and return per-period store statistics.

    Each run recovers its progress from ``output_dir`` alone, so the job can also be killed and restarted.
    """
    crawl = load_crawl(spark, data_dir)
    journal = CrawlJournal(
        spark, output_dir or storage.new_scratch_path(spark, "crawl")
    )

    def run_crawl(stop_at: date = date.max) -> int:
        journal.extract(replace(crawl, periods=journal.unseen(crawl.periods)))
        return journal.commit(stop_at)

    run_crawl(pause_at)
    while run_crawl():
        continue
    metrics = count("*").alias("n_articles"), F.sum(length("txt")).alias("n_chars")
    return journal.articles().groupBy("collection", "period").agg(*metrics)


def _build_fetcher(
    spark: SparkSession,
    data_dir: str,
    transport: fetch.Transport | None,
    concurrency: int,
) -> PageFetcher:
    if transport is None and storage.exists(
        spark, get_table_path(data_dir, "site_replies")
    ):
        return PageFetcher(
            fetch.replay_transport,
            concurrency,
            read_table(spark, data_dir, "site_replies"),
        )
    return PageFetcher(transport or fetch.HttpTransport(), concurrency)


def crawl_live_sites(
    spark: SparkSession,
    data_dir: str,
    transport: fetch.Transport | None = None,
    max_concurrency: int = fetch.MAX_CONCURRENCY,
    wave: str = "month",
    connector: str | None = None,
    connector_options: Mapping[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Crawl ``sites`` into the store and, given a Spark ``connector``, into a document database.

    Requests use ``transport`` if given. Otherwise responses are replayed from ``site_replies`` in ``data_dir``,
    or fetched over HTTP if that table is missing. A restart with the same ``output_dir`` skips completed periods.
    """

    def insert_documents(documents: DataFrame) -> None:
        for profile in PROFILES:
            insert_into_database(
                documents, profile.name, connector, connector_options or {}
            )

    journal = live_crawl.crawl_live(
        build_archive_periods(read_table(spark, data_dir, "sites")),
        _build_fetcher(spark, data_dir, transport, max_concurrency),
        output_dir or storage.new_scratch_path(spark, "crawl"),
        wave=wave,
        deliver=insert_documents if connector else None,
    )
    return flatten(journal.articles(), "period", "index_url", "pos")


def crawl_backfill(
    spark: SparkSession,
    data_dir: str,
    transport: fetch.Transport | None = None,
    max_concurrency: int = fetch.MAX_CONCURRENCY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch only the missing or failed pages of an existing crawl, and store the recovered articles.

    The transport is selected as in :func:`crawl_live_sites`. A response with a body and a status below 400 is used
    as the page for its URL. ``recovered`` indicates which of an article's pages are new: ``index``, ``article``
    or ``both``.
    """
    fetcher = _build_fetcher(spark, data_dir, transport, max_concurrency)
    output_dir = output_dir or storage.new_scratch_path(spark, "backfill")
    articles = live_crawl.backfill(load_crawl(spark, data_dir), fetcher, output_dir)
    return articles.select(
        col("profile").alias("collection"), "index_url", "pos", "recovered", "record.*"
    )
