"""Declared schemas of the input tables and of the article record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

FETCHES_SCHEMA = (
    "fetch_id bigint, url string, host string, profile string, period date, fetched_at timestamp, "
    "landed_at timestamp, status int, attempts int, error string, html string"
)
REPLIES_SCHEMA = "url string, attempt int, status int, error string, body binary"
SITES_SCHEMA = "host string, profile string, first_day date, last_day date"
REVIEWS_SCHEMA = "review_id bigint, split string, text string, label int"
ENTRIES_SCHEMA = "i bigint, j bigint, v bigint"
ARTICLE_SCHEMA = "date string, metaData struct<author: string, title: string, type: string, URL: string>, txt string"
COLLECTED_ARTICLE_SCHEMA = f"{ARTICLE_SCHEMA}, collection string"

TABLE_SCHEMAS = {
    "sites": SITES_SCHEMA,
    "index_pages": FETCHES_SCHEMA,
    "article_pages": FETCHES_SCHEMA,
    "http_replies": REPLIES_SCHEMA,
    "site_replies": REPLIES_SCHEMA,
    "stored_articles": (
        "record_id bigint, collection string, stored_at timestamp, date string, "
        "metadata struct<author: string, title: string, type: string, url: string>, txt string"
    ),
    "reviews": REVIEWS_SCHEMA,
    "matrix_pairs": "pair_id bigint, n_rows int, n_inner int, n_cols int",
    "dense_rows": "pair_id bigint, side string, i bigint, vals array<bigint>",
    "sparse_entries": f"side string, {ENTRIES_SCHEMA}",
    "tall_rows": "j bigint, vals array<double>",
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, url string, html string",
}


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def enforce_schema(
    df: DataFrame, schema: str, context: str, exact: bool = False
) -> DataFrame:
    """Select the declared columns, raising ``SchemaError`` on missing, mistyped or (if ``exact``) extra columns."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if exact:
        errors += [
            f"column {name} is not expected"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError(f"{context}: {'; '.join(errors)}")
    return df.select(*expected_types)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)
