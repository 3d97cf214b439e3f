"""Extraction jobs over landed article pages. Jobs that write take ``output_dir``, which defaults to a scratch path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from newsloom.functions import jsonld
from newsloom.functions.markup import Selector
from newsloom.operators import articles, fetch_log, pages
from newsloom.operators.pages import filter_with_response, deduplicate_fetches
from newsloom.plans.inputs import load_assessed_fetches, load_fetch_outcomes
from newsloom.profiles import (
    JSONLD,
    META,
    JsonLdProfile,
    MetaProfile,
    Profile,
    matches_profiles,
)
from newsloom.sources.article_store import ArticleStore, pages_to_documents
from newsloom.sources.tables import read_table, restage_by_period
from newsloom.storage import materialize, new_scratch_path

HEADING = Selector("h1")
NAVIGATION = Selector("nav")
ADVERTISEMENT = Selector("div", {"class": "ad"})


def _read_pages(
    spark: SparkSession, data_dir: str, profile: Profile | None = None
) -> DataFrame:
    fetches = filter_with_response(
        read_table(spark, data_dir, "article_pages", spread=True)
    )
    return (fetches.where(matches_profiles([profile])) if profile else fetches).select(
        "fetch_id", "html"
    )


def _extract_articles(
    spark: SparkSession, data_dir: str, profile: Profile, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "extraction")
    extracted = materialize(
        load_assessed_fetches(spark, data_dir, [profile]).drop("body"), "assessed"
    )
    ArticleStore(spark, f"{output_dir}/articles").append(
        pages_to_documents(articles.kept(extracted))
    )
    articles.get_rejected_pages(extracted).write.parquet(
        f"{output_dir}/quarantine", mode="append"
    )
    return articles.kept(extracted).select("fetch_id", "record.*")


def _get_extraction_outcomes(
    spark: SparkSession, data_dir: str, profile: Profile, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "outcomes")
    outcomes = load_fetch_outcomes(spark, data_dir, [profile]).select(
        "fetch_id", "profile", "url", "outcome", "reason"
    )
    outcomes = materialize(outcomes.distinct(), "verdicts")
    articles.get_rejected_pages(outcomes).write.parquet(
        f"{output_dir}/quarantine", mode="append"
    )
    return outcomes.select("fetch_id", "outcome", "reason")


def articles_jsonld(
    spark: SparkSession,
    data_dir: str,
    profile: JsonLdProfile = JSONLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract and store cleaned news and politics records from JSON-LD pages, and quarantine malformed pages."""
    return _extract_articles(spark, data_dir, profile, output_dir)


def articles_meta(
    spark: SparkSession,
    data_dir: str,
    profile: MetaProfile = META,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract and store cleaned records from non-paywalled meta-tag pages, and quarantine malformed pages."""
    return _extract_articles(spark, data_dir, profile, output_dir)


def jsonld_page_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every JSON-LD fetch as kept, filtered or rejected, and quarantine the rejected ones."""
    return _get_extraction_outcomes(spark, data_dir, JSONLD, output_dir)


def meta_page_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every meta-tag fetch as kept, filtered or rejected, and quarantine the rejected ones."""
    return _get_extraction_outcomes(spark, data_dir, META, output_dir)


def page_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extraction outcomes and reasons by host and month, to detect site layout changes early."""
    return fetch_log.summarize_outcomes_by_host(load_fetch_outcomes(spark, data_dir))


def jsonld_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of each page's first JSON-LD script, without section filtering or cleaning."""
    parsed = articles.read_jsonld_fields(_read_pages(spark, data_dir, JSONLD))
    return deduplicate_fetches(
        parsed.select(
            "fetch_id", *(f"fields.{name}" for name in ("state", *jsonld.FIELD_KEYS))
        )
    )


def meta_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, author, date and paywall status of every meta-tag page."""
    return articles.read_meta_fields(
        _read_pages(spark, data_dir, META), META
    ).distinct()


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pages into a single table of their anchors, meta tags, paragraphs and JSON-LD scripts."""
    return pages.extract_element_rows(_read_pages(spark, data_dir))


def page_paragraphs(
    spark: SparkSession, data_dir: str, start_marker: str = META.start_marker
) -> DataFrame:
    """Split meta-tag pages into ordered, cleaned paragraphs and flag those in the article body."""
    return pages.extract_paragraph_rows(
        _read_pages(spark, data_dir, META), start_marker
    )


def first_element_text(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, Selector] | None = None
) -> DataFrame:
    """Extract the text of each selector's first match from every page. Defaults to the heading and the first ad."""
    selectors = selectors or {"heading": HEADING, "ad_text": ADVERTISEMENT}
    return pages.extract_first_texts(
        _read_pages(spark, data_dir), **selectors
    ).distinct()


def other_site_extraction(
    spark: SparkSession,
    data_dir: str,
    container: Selector = NAVIGATION,
    title: Selector = HEADING,
    start_marker: str | None = None,
) -> DataFrame:
    """Extract the title, links and text from a new site's possibly malformed pages, using the given selectors."""
    raw_pages = filter_with_response(
        read_table(spark, data_dir, "pages", spread=True)
    ).select("page_id", "html")
    return pages.preview_extraction(raw_pages, container, title, start_marker)


def page_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw pages by period so extraction can be rerun without refetching, and return their sizes and checksums."""
    output_dir = output_dir or new_scratch_path(spark, "snapshots")
    fetches = filter_with_response(read_table(spark, data_dir, "article_pages")).select(
        "fetch_id", "period", "url", "html"
    )
    staged = restage_by_period(
        pages.deduplicate_fetches_by_period(fetches), f"{output_dir}/pages"
    )
    n_bytes = octet_length("html").cast("bigint")
    return staged.select(
        "fetch_id",
        "period",
        "url",
        n_bytes.alias("n_bytes"),
        sha2("html", 256).alias("sha256"),
    )


def article_body_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage untrimmed JSON-LD bodies by period and measure the leftover script and trailer text removed by cleaning."""
    output_dir = output_dir or new_scratch_path(spark, "snapshots")
    fetches_with_body = load_assessed_fetches(spark, data_dir, [JSONLD]).where(
        col("body").isNotNull()
    )
    bodies = pages.deduplicate_fetches_by_period(
        fetches_with_body.select("fetch_id", "period", "body")
    )
    staged = restage_by_period(bodies, f"{output_dir}/bodies")
    return articles.measure_trimming(staged, JSONLD).select(
        "fetch_id", "n_raw", "n_front", "n_back", "txt"
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect headline and text changes between consecutive kept fetches of the same article."""
    return fetch_log.detect_revisions(load_assessed_fetches(spark, data_dir))
