"""Crawls that send HTTP requests: a full resumable crawl, and a backfill for the gaps in an existing crawl."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, when

from newsloom import schemas
from newsloom.operators.crawl import (
    Crawl,
    extract_linked_articles,
    classify_linked_pages,
    store_articles,
)
from newsloom.operators.resumable import CrawlJournal
from newsloom.operators.skew import lookup
from newsloom.profiles import PROFILES, Profile
from newsloom.sources.batch_table import BatchTable
from newsloom.sources.page_fetcher import PageFetcher, responses_to_pages
from newsloom.sources.tables import get_table_path
from newsloom.storage import materialize, save

_REQUEST_COLUMNS = ["url", "profile", "period"]


def _get_first_listings(links: DataFrame) -> DataFrame:
    return links.groupBy("url", "profile").agg(F.min("period").alias("period"))


def _fetch_missing(
    requests: DataFrame, fetch_log: BatchTable, fetcher: PageFetcher
) -> DataFrame:
    """Fetch the URLs that are not yet in ``fetch_log``, append the results and return the updated log."""
    missing = _get_first_listings(requests).join(
        fetch_log.read().select("url"), "url", "left_anti"
    )
    fetch_log.add(uuid.uuid4().hex, responses_to_pages(fetcher.responses(missing)))
    return fetch_log.read()


def crawl_live(
    periods: DataFrame,
    fetcher: PageFetcher,
    path: str,
    profiles: Sequence[Profile] = PROFILES,
    wave: str = "month",
    deliver: Callable[[DataFrame], None] | None = None,
) -> CrawlJournal:
    """Fetch, extract and commit the ``periods`` missing from the journal at ``path``, oldest first.

    Requests are batched by ``wave``: one ``day``, ``week``, ``month``, ``quarter`` or ``year`` of periods at a time.
    Periods are always committed individually. Every fetch is persisted under ``fetched`` and its URL is never
    requested again, so an interruption loses only the batch of requests in progress.
    """
    if wave not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"a wave cannot be a {wave!r}")
    spark = periods.sparkSession
    journal = CrawlJournal(spark, path)
    journal.commit(deliver=deliver)
    index_log = BatchTable(spark, f"{path}/fetched/index", schemas.FETCHES_SCHEMA)
    article_log = BatchTable(spark, f"{path}/fetched/article", schemas.FETCHES_SCHEMA)
    wave_start = col("period") if wave == "day" else trunc("period", wave)
    pending_periods = materialize(journal.unseen(periods), "periods")
    for (start,) in sorted(pending_periods.select(wave_start).distinct().collect()):
        wave_periods = pending_periods.where(wave_start == start)
        index_pages = _fetch_missing(
            wave_periods.withColumnRenamed("index_url", "url"), index_log, fetcher
        )
        crawl = Crawl(
            wave_periods,
            index_pages,
            schemas.empty_table(spark, schemas.FETCHES_SCHEMA),
            profiles,
        )
        journal.extract(
            crawl.with_article_pages(_fetch_missing(crawl.links, article_log, fetcher))
        )
        journal.commit(deliver=deliver)
    return journal


def _fetch_replacement_pages(
    requests: DataFrame, fetcher: PageFetcher, path: str
) -> DataFrame:
    """Fetch ``requests`` and save the responses that have a body and a status below 400 as replacement pages."""
    responses = fetcher.responses(
        materialize(requests.select(*_REQUEST_COLUMNS), "holes")
    )
    return save(
        responses_to_pages(
            responses.where((col("status") < 400) & col("body").isNotNull())
        ),
        path,
    )


def _union_with_replacements(existing: DataFrame, replacements: DataFrame) -> DataFrame:
    """Union both tables, giving replacements the maximum timestamp so they take precedence despite clock skew."""
    return existing.unionByName(
        replacements.withColumn("fetched_at", timestamp_micros(lit(2**63 - 1)))
    )


def backfill(crawl: Crawl, fetcher: PageFetcher, output_dir: str) -> DataFrame:
    """Fetch the crawl's missing index pages, then its refetch queue, and store the recovered articles.

    Returns the followed links that yield a ``record`` and involve a newly fetched page. The ``recovered`` column
    says which page is new: ``index``, ``article`` or ``both``. New pages are written to a separate directory under
    ``fetched``; existing pages are not modified.
    """
    fetch_dir = f"{output_dir}/fetched/{uuid.uuid4().hex}"
    gaps = crawl.periods.join(crawl.gaps().hint("merge"), "index_url", "left_semi")
    new_index_pages = _fetch_replacement_pages(
        gaps.withColumnRenamed("index_url", "url"),
        fetcher,
        get_table_path(fetch_dir, "index_pages"),
    )
    crawl = replace(
        crawl, index_pages=_union_with_replacements(crawl.index_pages, new_index_pages)
    )
    refetch_queue = _get_first_listings(crawl.links).join(
        crawl.refetch_queue().hint("merge"), "url", "left_semi"
    )
    new_article_pages = _fetch_replacement_pages(
        refetch_queue, fetcher, get_table_path(fetch_dir, "article_pages")
    )

    flagged_links = crawl.links.join(
        new_index_pages.selectExpr("url AS index_url", "true AS new_index"),
        "index_url",
        "left",
    )
    links = lookup(
        flagged_links,
        new_article_pages.selectExpr("url", "true AS new_article"),
        ["url"],
        "left",
    )
    is_new_index = col("new_index")
    is_new_article = col("new_article")
    recovery_source = (
        when(is_new_index & is_new_article, "both")
        .when(is_new_index, "index")
        .when(is_new_article, "article")
    )
    links = materialize(
        links.withColumn("recovered", recovery_source).where(
            is_new_index | is_new_article
        ),
        "recovered-links",
    )

    pages = materialize(
        classify_linked_pages(
            links,
            _union_with_replacements(crawl.article_pages, new_article_pages),
            crawl.profiles,
        ),
        "pages",
    )
    articles = extract_linked_articles(links, pages, crawl.profiles)
    store_articles(articles, pages, output_dir)
    return articles
