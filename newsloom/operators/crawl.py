"""Crawl pipeline over landed fetches: archive periods, index pages, links and articles."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)

from newsloom import schemas
from newsloom.operators.articles import (
    classify_pages,
    kept,
    get_rejected_pages,
    with_records,
)
from newsloom.operators.bloom import BloomFilter
from newsloom.operators.links import (
    get_followed_links,
    extract_link_lists,
    explode_links,
)
from newsloom.operators.ordering import FETCH_ORDER, latest_per_key
from newsloom.operators.pages import filter_with_response
from newsloom.operators.skew import lookup
from newsloom.profiles import PROFILES, Profile
from newsloom.sources.article_store import ArticleStore, pages_to_documents
from newsloom.sources.calendar import build_archive_periods
from newsloom.sources.fetch import is_absolute_url
from newsloom.sources.tables import cluster_by_period, write_partitioned_by_period
from newsloom.storage import materialize, save

_PAGE_KEY = ["url", "profile"]


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch with a response for each URL, ignoring later fetches that got no response."""
    return latest_per_key(filter_with_response(fetches), ["url"]).select(
        "url", "fetch_id", "status"
    )


def _prefilter_fetches(
    fetches: DataFrame, page_keys: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Return the fetches with a response, once per ``profile`` paired with their URL in ``page_keys``.

    A Bloom filter avoids shuffling the fetches, so the result may include false positives.
    """
    profile = explode(lit([profile.name for profile in profiles])).alias("profile")
    return BloomFilter(page_keys, *_PAGE_KEY).possible(
        filter_with_response(fetches).select("url", *FETCH_ORDER, "html", profile)
    )


def extract_period_listings(
    periods: DataFrame, index_pages: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Return the ``periods`` that have an index page, with that page's uncapped ``links`` and ``n_followed``."""
    pages = _prefilter_fetches(
        index_pages, periods.withColumnRenamed("index_url", "url"), profiles
    )
    latest = latest_per_key(extract_link_lists(pages, profiles), _PAGE_KEY).drop(
        *FETCH_ORDER
    )
    return periods.hint("merge").join(
        latest.withColumnRenamed("url", "index_url"), ["index_url", "profile"]
    )


def classify_linked_pages(
    links: DataFrame, article_pages: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Classify each linked URL's latest page by the linking site's profile, and add its earliest listing ``period``."""
    classified = classify_pages(
        _prefilter_fetches(article_pages, links, profiles), profiles
    )
    first_periods = links.groupBy(*_PAGE_KEY).agg(F.min("period").alias("period"))
    return (
        latest_per_key(classified, _PAGE_KEY)
        .drop("fetched_at")
        .join(first_periods.hint("merge"), _PAGE_KEY)
    )


def extract_linked_articles(
    links: DataFrame, pages: DataFrame, profiles: Sequence[Profile]
) -> DataFrame:
    """Inner-join ``links`` to the ``record`` of each kept page from :func:`classify_linked_pages`."""
    return lookup(
        links,
        with_records(kept(pages), profiles).select(*_PAGE_KEY, "record"),
        _PAGE_KEY,
    )


def store_articles(articles: DataFrame, pages: DataFrame, output_dir: str) -> None:
    """Append the records to the ``articles`` store and the rejected pages to ``quarantine``."""
    get_rejected_pages(pages).write.parquet(f"{output_dir}/quarantine", mode="append")
    ArticleStore(articles.sparkSession, f"{output_dir}/articles").append(
        pages_to_documents(articles)
    )


def _summarize_fetch_history(fetches: DataFrame) -> DataFrame:
    """Return ``n_fetches``, ``has_page`` and the latest page's ``status`` for each URL."""
    has_html = col("html").isNotNull()
    deduplicated = fetches.select(
        "url", *FETCH_ORDER, "status", has_html.alias("has_page")
    ).distinct()
    latest = F.max(struct("has_page", *FETCH_ORDER, "status"))
    return deduplicated.groupBy("url").agg(
        count("*").alias("n_fetches"),
        latest["has_page"].alias("has_page"),
        latest["status"].alias("status"),
    )


def _fetch_failure_reason() -> Column:
    """Return the failure reason for a URL left-joined to its fetch history, or null if it was fetched successfully."""
    return (
        when(col("has_page").isNull(), "never_fetched")
        .when(~col("has_page"), "no_response")
        .when(col("status") >= 400, "error_status")
    )


@dataclass(frozen=True)
class Crawl:
    """The stages of a crawl. The two stages that parse HTML are materialized on first access and then reused.

    HTML is never shuffled: pages are filtered and parsed at scan time, and deduplication to the latest fetch per
    URL runs on the extracted rows.

    Links are joined to pages on URL, so a missing page cannot misalign articles and links. Spark cannot estimate
    the size of exploded periods and links, so merge hints prevent it from broadcasting them.
    """

    periods: DataFrame
    index_pages: DataFrame
    article_pages: DataFrame
    profiles: Sequence[Profile] = PROFILES

    @classmethod
    def of_sites(
        cls,
        sites: DataFrame,
        index_pages: DataFrame,
        article_pages: DataFrame,
        profiles: Sequence[Profile] = PROFILES,
    ) -> Crawl:
        """Validate the input schemas and create a crawl over each site's full archive range."""
        return cls(
            build_archive_periods(
                schemas.enforce_schema(sites, schemas.SITES_SCHEMA, "sites"), profiles
            ),
            schemas.enforce_schema(index_pages, schemas.FETCHES_SCHEMA, "index pages"),
            schemas.enforce_schema(
                article_pages, schemas.FETCHES_SCHEMA, "article pages"
            ),
            profiles,
        )

    @cached_property
    def listings(self) -> DataFrame:
        """The materialized result of :func:`extract_period_listings` for this crawl."""
        return materialize(
            extract_period_listings(self.periods, self.index_pages, self.profiles),
            "listings",
        )

    @cached_property
    def links(self) -> DataFrame:
        """One row per followed link: ``host``, ``profile``, ``period``, ``index_url``, ``pos`` and ``url``."""
        return get_followed_links(self.listings)

    @cached_property
    def pages(self) -> DataFrame:
        """The materialized result of :func:`classify_linked_pages` for the followed links."""
        return materialize(
            classify_linked_pages(self.links, self.article_pages, self.profiles),
            "pages",
        )

    @cached_property
    def articles(self) -> DataFrame:
        """The followed links that produce a ``record``."""
        return extract_linked_articles(self.links, self.pages, self.profiles)

    def with_article_pages(self, article_pages: DataFrame) -> Crawl:
        """Return a copy with different article fetches, reusing the listings to avoid rescanning the index pages."""
        crawl = replace(self, article_pages=article_pages)
        vars(crawl)["listings"] = self.listings
        return crawl

    def store(self, output_dir: str) -> DataFrame:
        """Write the crawl to ``output_dir`` and return ``index_url``, ``pos`` and the record of each article.

        Records are appended to ``articles`` and rejected pages to ``quarantine``. The uncapped link lists and the
        untrimmed bodies are written to a per-run directory under ``staging``.
        """
        staging_dir = f"{output_dir}/staging/{uuid.uuid4().hex}"
        write_partitioned_by_period(
            explode_links(cluster_by_period(self.listings, "index_url")),
            f"{staging_dir}/links",
        )
        pages = save(
            classify_linked_pages(self.links, self.article_pages, self.profiles),
            f"{staging_dir}/bodies",
        )
        articles = extract_linked_articles(self.links, pages, self.profiles)
        store_articles(articles, pages, output_dir)
        return articles.select("index_url", "pos", "record.*")

    def link_pages(self) -> DataFrame:
        """Return each followed link with the ``fetch_id`` and ``status`` of its latest page, or nulls if unmatched."""
        pages = get_latest_pages(self.article_pages)
        return lookup(self.links, pages, ["url"], "left").select(
            "index_url", "pos", "url", "fetch_id", "status"
        )

    def gaps(self) -> DataFrame:
        """Return the periods that have no links, with the ``reason``."""
        urls_with_links = self.listings.where(size("links") > 0).select("index_url")
        history = _summarize_fetch_history(self.index_pages).withColumnRenamed(
            "url", "index_url"
        )
        missing = self.periods.join(urls_with_links, "index_url", "left_anti").join(
            history, "index_url", "left"
        )
        return missing.select(
            "host",
            "period",
            "index_url",
            _fetch_failure_reason().otherwise("no_links").alias("reason"),
        )

    def refetch_queue(self) -> DataFrame:
        """Return the followed absolute URLs that need refetching, with ``reason``, ``n_links`` and ``n_fetches``."""
        link_counts = (
            self.links.where(is_absolute_url("url"))
            .groupBy("url")
            .agg(count("*").alias("n_links"))
        )
        queue = link_counts.join(
            _summarize_fetch_history(self.article_pages), "url", "left"
        ).select(
            "url",
            _fetch_failure_reason().alias("reason"),
            "n_links",
            coalesce("n_fetches", lit(0)).alias("n_fetches"),
        )
        return queue.where(col("reason").isNotNull())

    def yield_by_site(self, sites: DataFrame) -> DataFrame:
        """Return funnel counts of periods, index pages, links, pages and articles for each of ``sites``."""
        site_key = ["host", "profile"]
        periods = self.periods.groupBy(*site_key).agg(count("*").alias("n_periods"))
        listings = self.listings.groupBy(*site_key).agg(
            count("*").alias("n_indexes"),
            F.sum(size("links")).alias("n_links"),
            F.sum("n_followed").alias("n_followed"),
        )
        pages = (
            lookup(self.links, self.pages.select(*_PAGE_KEY, "outcome"), _PAGE_KEY)
            .groupBy(*site_key)
            .agg(
                count("*").alias("n_pages"),
                count_if(col("outcome") == "kept").alias("n_articles"),
            )
        )
        funnel = (
            sites.select(*site_key)
            .join(periods, site_key, "left")
            .join(listings, site_key, "left")
            .join(pages, site_key, "left")
        )
        return funnel.fillna(0)
