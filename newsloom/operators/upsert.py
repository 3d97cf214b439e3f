"""Upsert new crawls into an article store keyed by collection and URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from newsloom import schemas
from newsloom.operators.ordering import latest_per_key
from newsloom.operators.store_reports import CONTENT_COLUMNS, ARTICLE_KEY, has_url
from newsloom.sources.article_store import flatten, nest_records
from newsloom.sources.batch_table import BatchTable

_VERSION_SCHEMA = f"{schemas.COLLECTED_ARTICLE_SCHEMA}, as_of timestamp, source string, merge bigint, first_merge bigint"
_VERSION_COLUMNS = ("as_of", "source", "merge", "first_merge")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each key's latest version and the merge that first inserted the key. Ties go to the later merge."""
    latest_version = F.max(struct("as_of", "merge", "source", *CONTENT_COLUMNS)).alias(
        "winner"
    )
    deduplicated = (
        flatten(versions, *_VERSION_COLUMNS)
        .groupBy(*ARTICLE_KEY)
        .agg(latest_version, F.min("first_merge").alias("first_merge"))
    )
    return nest_records(
        deduplicated.select(*ARTICLE_KEY, "winner.*", "first_merge"), *_VERSION_COLUMNS
    )


class MergeOnReadArticleStore:
    """An article store that appends each merge without reading existing records and resolves versions on read.

    Each merge becomes visible atomically. Records without a URL are written to ``without_url``.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.versions = BatchTable(
            spark,
            f"{output_dir}/articles_by_url",
            _VERSION_SCHEMA,
            _get_latest_versions,
            ["collection"],
        )
        self.without_url = BatchTable(
            spark, f"{output_dir}/without_url", schemas.COLLECTED_ARTICLE_SCHEMA
        )

    def merge(
        self, source: str, records: DataFrame, timestamp_col: str, tie_break_col: str
    ) -> None:
        """Upsert flat ``records``, unless the stored version is newer. Each ``source`` is merged only once."""
        self.without_url.add(source, nest_records(records.where(~has_url())))
        merge_number = lit(self.versions.n_batches()).cast("bigint")
        latest = latest_per_key(
            records.where(has_url()), ARTICLE_KEY, [timestamp_col, tie_break_col]
        )
        version_metadata = dict(
            zip(
                _VERSION_COLUMNS,
                (col(timestamp_col), lit(source), merge_number, merge_number),
            )
        )
        self.versions.add(
            source,
            nest_records(latest.withColumns(version_metadata), *_VERSION_COLUMNS),
        )

    def read(self, source: str) -> DataFrame:
        """Return one flat record per key, with the ``action`` ``source`` took: ``inserted``, ``updated`` or ``kept``."""
        is_first_merge = col("merge") == col("first_merge")
        action = (
            when(col("source") != source, "kept")
            .when(is_first_merge, "inserted")
            .otherwise("updated")
        )
        return flatten(self.versions.read(), *_VERSION_COLUMNS).select(
            *ARTICLE_KEY, action.alias("action"), *CONTENT_COLUMNS
        )
