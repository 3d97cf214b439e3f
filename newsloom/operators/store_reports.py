"""Data quality checks and reports for flat article records ``(collection, date, author, title, type, url, txt, ...)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from newsloom.functions.dates import parse_record_date, parse_record_month
from newsloom.operators.articles import NO_AUTHOR, NO_DATE
from newsloom.operators.ordering import top_k_per_group
from newsloom.profiles import JSONLD, META

ARTICLE_KEY = ["collection", "url"]
CONTENT_COLUMNS = ["date", "author", "title", "type", "txt"]


def has_url() -> Column:
    """Return whether a record has a non-null, non-empty URL."""
    return coalesce(col("url") != "", lit(False))


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing the article format checks each record fails, empty for valid records."""
    collection = col("collection")
    date = col("date")
    checks = {
        "bad_date": parse_record_date(date).isNull()
        & ~((collection == META.name) & date.eqNullSafe(NO_DATE)),
        "no_url": ~has_url(),
        "null_field": isnull("author")
        | isnull("title")
        | isnull("type")
        | isnull("txt"),
        "line_feed": concat_ws("", "author", "title", "type").contains("\n"),
        "bad_type": (collection == JSONLD.name) & ~col("type").isin(*JSONLD.sections),
    }
    problems = array(*(when(failed, name) for name, failed in checks.items()))
    return records.withColumn("problems", array_compact(problems))


def find_duplicate_articles(records: DataFrame) -> DataFrame:
    """Return articles stored more than once, with their record and version counts and first and last record IDs.

    Versions are identified by a SHA-256 hash of all content columns, so no text is shuffled.
    """
    content_hash = unhex(sha2(to_json(struct(*CONTENT_COLUMNS)), 256))
    sort_key = struct("stored_at", "record_id")
    versions = (
        records.where(has_url())
        .groupBy(*ARTICLE_KEY, content_hash.alias("version"))
        .agg(
            count("*").alias("n"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    articles = versions.groupBy(*ARTICLE_KEY).agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_versions"),
        F.min("first")["record_id"].alias("first_record_id"),
        F.max("last")["record_id"].alias("last_record_id"),
    )
    return articles.where(col("n_records") > 1)


def summarize_volume_by_month(records: DataFrame) -> DataFrame:
    """Count records, distinct URLs, empty texts and characters per collection, type and month."""
    unknown = lit("unknown")
    with_length = records.select(
        "collection",
        coalesce("type", unknown).alias("type"),
        coalesce(parse_record_month(col("date")), unknown).alias("month"),
        when(has_url(), col("url")).alias("url"),
        coalesce(length("txt"), lit(0)).alias("length"),
    )
    return with_length.groupBy("collection", "type", "month").agg(
        count("*").alias("n_records"),
        count_distinct("url").alias("n_urls"),
        count_if(col("length") == 0).alias("n_empty"),
        F.sum("length").alias("n_chars"),
    )


def get_top_authors(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors in each collection by number of distinct URLs."""
    with_author = records.where(has_url() & ~col("author").isin("", NO_AUTHOR))
    counts = with_author.groupBy("collection", "author").agg(
        count_distinct("url").alias("n_articles")
    )
    top_authors = top_k_per_group(
        counts, ["collection"], [desc("n_articles"), "author"], k
    )
    return top_authors.select("collection", "rank", "author", "n_articles")
