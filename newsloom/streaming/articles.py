"""Streaming article extraction from incoming page files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from newsloom import schemas
from newsloom.operators.articles import extract_articles, kept, get_rejected_pages
from newsloom.operators.ordering import FETCH_ORDER, latest_per_key
from newsloom.operators.store_reports import CONTENT_COLUMNS
from newsloom.profiles import PROFILES, Profile
from newsloom.sources.article_store import pages_to_documents
from newsloom.sources.batch_table import BatchTable
from newsloom.storage import cached
from newsloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    start,
)

_QUARANTINE_SCHEMA = "fetch_id bigint, profile string, url string, reason string"
_LATEST_ARTICLES_SCHEMA = (
    "collection string, page_url string, fetched_at timestamp, fetch_id bigint, "
    "date string, author string, title string, type string, txt string"
)


class ArticleIngest:
    """Appends the records of accepted pages to ``articles`` and malformed pages to ``quarantine``, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        profiles: Sequence[Profile] = PROFILES,
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._profiles = profiles
        self.articles = BatchTable(
            spark,
            f"{output_dir}/articles",
            schemas.COLLECTED_ARTICLE_SCHEMA,
            None,
            ["collection"],
        )
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def _publish(self, extracted_df: DataFrame, batch_name: str) -> None:
        with cached(extracted_df):
            self.articles.add(batch_name, pages_to_documents(kept(extracted_df)))
            self.quarantine.add(batch_name, get_rejected_pages(extracted_df))

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over the page files in ``landing_dir``."""
        pages = read_file_stream(
            self._spark, landing_dir, schemas.FETCHES_SCHEMA, trigger
        ).select("fetch_id", "profile", "url", "html")
        return start(
            extract_articles(pages, self._profiles).drop("body"),
            self._publish,
            self._output_dir,
            trigger,
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["collection", "page_url"])


class LatestArticles:
    """Maintains the latest accepted fetch of each URL in ``table``, regardless of arrival order.

    The table itself holds the state, which keeps article text out of the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        profiles: Sequence[Profile] = PROFILES,
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._profiles = profiles
        self.table = BatchTable(
            spark, f"{output_dir}/latest", _LATEST_ARTICLES_SCHEMA, _get_latest_versions
        )

    def start(
        self, landing_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the streaming query over the page files in ``landing_dir``."""
        pages = read_file_stream(
            self._spark, landing_dir, schemas.FETCHES_SCHEMA, trigger
        ).select("profile", "url", *FETCH_ORDER, "html")
        versions = kept(extract_articles(pages, self._profiles)).select(
            col("profile").alias("collection"),
            col("url").alias("page_url"),
            *FETCH_ORDER,
            *(f"record.{name}" for name in CONTENT_COLUMNS),
        )
        return start(
            versions,
            lambda batch_df, batch_name: self.table.add(
                batch_name, _get_latest_versions(batch_df)
            ),
            self._output_dir,
            trigger,
        )
