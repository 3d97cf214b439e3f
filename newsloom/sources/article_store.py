"""The article store: nested records partitioned by collection, as Parquet or JSON Lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from newsloom import schemas, storage
from newsloom.sources.batch_table import COMMITS_DIR, BatchTable

_FORMAT_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}


def nest_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert flat ``collection, date, author, title, type, url, txt`` columns to the nested store schema."""
    metadata = struct("author", "title", "type", col("url").alias("URL"))
    return records.select(
        "date", metadata.alias("metaData"), "txt", "collection", *passthrough_cols
    )


def flatten(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten the nested store schema. Null metadata yields four null columns."""
    metadata_cols = [
        col("metaData")[name].alias(name.lower())
        for name in ("author", "title", "type", "URL")
    ]
    return documents.select(
        *passthrough_cols, "collection", "date", *metadata_cols, "txt"
    )


def pages_to_documents(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert rows with ``profile`` and ``record`` columns to the store schema."""
    return nest_records(
        pages.select(col("profile").alias("collection"), "record.*", *passthrough_cols),
        *passthrough_cols,
    )


def table_to_documents(stored_articles: DataFrame) -> DataFrame:
    """Convert ``stored_articles``, whose field names are lowercase, to the store schema. Null metadata stays null."""
    metadata = col("metadata").cast(
        "struct<author: string, title: string, type: string, URL: string>"
    )
    return stored_articles.select(
        "date", metadata.alias("metaData"), "txt", "collection"
    )


class ArticleStore:
    """An append-only store with no primary key: appending the same records twice creates duplicates."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"unknown store format {file_format!r}; choose from {', '.join(_FORMAT_OPTIONS)}"
            )
        self._spark = spark
        self._path = path
        self._format = file_format

    def _layout(self) -> str:
        """Return ``empty``, ``plain`` or ``batches`` (streaming). Other layouts raise rather than count as empty."""
        names = storage.list_names(self._spark, self._path)
        visible_names = [name for name in names if not name.startswith(("_", "."))]
        if COMMITS_DIR in names:
            return "batches"
        if not all(name.startswith("collection=") for name in visible_names):
            raise schemas.SchemaError(
                f"{self._path} is not an article store; a resumable crawl has its CrawlJournal"
            )
        return "plain" if visible_names else "empty"

    def append(self, documents: DataFrame) -> None:
        """Append records without modifying existing files. Raise ``SchemaError`` on a schema mismatch."""
        documents = schemas.enforce_schema(
            documents, schemas.COLLECTED_ARTICLE_SCHEMA, "article batch", exact=True
        )
        layout = self._layout()
        if layout == "batches":
            raise schemas.SchemaError(
                f"{self._path} takes records only from the job that writes its batches"
            )
        if layout == "plain" and self._format == "parquet":
            existing_df = self._spark.read.parquet(self._path).drop("collection")
            schemas.enforce_schema(
                existing_df, schemas.ARTICLE_SCHEMA, f"store {self._path}", exact=True
            )
        # An empty batch adds no files to an existing store, but would still create the directory for a new one.
        if layout == "plain" or not documents.isEmpty():
            documents.write.save(
                self._path,
                self._format,
                "append",
                ["collection"],
                **_FORMAT_OPTIONS[self._format],
            )

    def read(self) -> DataFrame:
        """Read all records with the declared schema. Also supports the committed batches of an ingest stream."""
        layout = self._layout()
        if layout == "batches":
            return BatchTable(
                self._spark, self._path, schemas.COLLECTED_ARTICLE_SCHEMA
            ).read()
        if layout == "empty":
            return schemas.empty_table(self._spark, schemas.COLLECTED_ARTICLE_SCHEMA)
        return self._spark.read.load(
            self._path, self._format, schemas.COLLECTED_ARTICLE_SCHEMA, mode="FAILFAST"
        )


def insert_into_database(
    documents: DataFrame, collection: str, connector: str, options: Mapping[str, str]
) -> None:
    """Insert one collection's records through a Spark connector for a document database, such as ``mongodb``."""
    collection_df = schemas.enforce_schema(
        documents.where(col("collection") == collection),
        schemas.ARTICLE_SCHEMA,
        "article batch",
    )
    collection_df.write.format(connector).options(**options).option(
        "collection", collection
    ).mode("append").save()
