"""Loaders for the input views shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.articles import extract_articles, classify_pages
from newsloom.operators.crawl import Crawl
from newsloom.profiles import PROFILES, Profile
from newsloom.sources.tables import read_table


def load_crawl(
    spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> Crawl:
    """Build a ``Crawl`` of ``sites`` from the fetches in ``index_pages`` and ``article_pages``."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sites", "index_pages", "article_pages")
    )
    return Crawl.of_sites(*tables, profiles)


def load_assessed_fetches(
    spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Load ``article_pages`` with each row's extraction outcome and, for kept rows, the article record."""
    fetches = read_table(spark, data_dir, "article_pages", spread=True)
    return extract_articles(
        fetches.drop("landed_at", "status", "attempts", "error"), profiles
    )


def load_fetch_outcomes(
    spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Load ``article_pages`` with each row's extraction outcome, without extracting the article text."""
    return classify_pages(
        read_table(spark, data_dir, "article_pages", spread=True),
        profiles,
        with_body=False,
    )


def load_stored_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load ``stored_articles`` with ``metadata`` flattened, keeping ``record_id`` and ``stored_at``."""
    return (
        read_table(spark, data_dir, "stored_articles", spread)
        .select("*", "metadata.*")
        .drop("metadata")
    )
