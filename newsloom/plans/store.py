"""Jobs that load, upsert into, export, validate and report on the article store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size, xxhash64

from newsloom import storage
from newsloom.operators import store_reports
from newsloom.operators.articles import kept
from newsloom.operators.ordering import FETCH_ORDER
from newsloom.operators.upsert import MergeOnReadArticleStore
from newsloom.plans.inputs import load_assessed_fetches, load_stored_records
from newsloom.sources.article_store import (
    ArticleStore,
    pages_to_documents,
    table_to_documents,
    flatten,
)
from newsloom.sources.tables import read_table

# Flattens the stored records. day is null unless date is a valid calendar date in YYYY/MM/DD format.
STORED_RECORDS_SQL = r"""
SELECT record_id, collection, stored_at, date, metadata.author, metadata.title, metadata.type, metadata.url, txt,
       CASE WHEN regexp_full_match(date, '\d{4}/\d\d/\d\d') AND date >= '0001'
            THEN try_strptime(date, '%Y/%m/%d') END AS day
FROM stored_articles
"""


def article_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the existing records into a store, append the newly extracted articles and return the store's contents."""
    store = ArticleStore(
        spark, f"{output_dir or storage.new_scratch_path(spark, 'store')}/articles"
    )
    store.append(table_to_documents(read_table(spark, data_dir, "stored_articles")))
    store.append(pages_to_documents(kept(load_assessed_fetches(spark, data_dir))))
    return flatten(store.read())


def article_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new crawl into the store, keyed on collection and URL, so that reruns do not create duplicates.

    The first run loads the existing records. A crawl is identified by its content hash, so the merge is idempotent
    for both the articles and ``without_url``, the table of records that have no URL.
    """
    store = MergeOnReadArticleStore(
        spark, output_dir or storage.new_scratch_path(spark, "store")
    )
    store.merge("load", load_stored_records(spark, data_dir), "stored_at", "record_id")
    pages = kept(load_assessed_fetches(spark, data_dir))
    records = pages.select(col("profile").alias("collection"), "record.*", *FETCH_ORDER)
    digest = F.sum(xxhash64(*records.columns).cast("decimal(38, 0)")).cast("string")
    updates, metrics = storage.materialize_with_metrics(
        records, "crawled", digest=digest
    )
    source_id = f"crawl_{metrics['digest']}"
    store.merge(source_id, updates, *FETCH_ORDER)
    return store.read(source_id)


ARTICLE_JSON_EXPORT_SQL = f"SELECT collection, date, author, title, type, url, txt FROM ({STORED_RECORDS_SQL})"


def article_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the collections as nested JSON Lines for a document store, and read them back losslessly."""
    json_store = ArticleStore(
        spark,
        f"{output_dir or storage.new_scratch_path(spark, 'export')}/documents",
        "json",
    )
    json_store.append(
        table_to_documents(read_table(spark, data_dir, "stored_articles"))
    )
    return flatten(json_store.read())


ARTICLE_STORE_VALIDATION_SQL = f"""
SELECT * FROM (
    SELECT record_id, collection, unnest([
        CASE WHEN date IS NULL OR day IS NULL AND NOT (collection = 'meta' AND date = 'No date found')
             THEN 'bad_date' END,
        CASE WHEN coalesce(url, '') = '' THEN 'no_url' END,
        CASE WHEN author || title || type || txt IS NULL THEN 'null_field' END,
        CASE WHEN contains(concat(author, title, type), chr(10)) THEN 'line_feed' END,
        CASE WHEN collection = 'jsonld' AND type NOT IN ('news', 'politics') THEN 'bad_type' END]) AS problem
    FROM ({STORED_RECORDS_SQL}))
WHERE problem IS NOT NULL
"""


def article_store_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored records, write the valid ones, quarantine the rest and return one row per violation."""
    output_dir = output_dir or storage.new_scratch_path(spark, "validation")
    records = read_table(spark, data_dir, "stored_articles")
    validated = store_reports.validate_records(
        records.select("*", "metadata.*")
    ).select(*records.columns, "problems")
    validated.where(size("problems") == 0).drop("problems").write.parquet(
        f"{output_dir}/sound"
    )
    quarantined = storage.save(
        validated.where(size("problems") > 0), f"{output_dir}/quarantine"
    )
    return quarantined.select(
        "record_id", "collection", explode("problems").alias("problem")
    )


ARTICLE_RERUN_AUDIT_SQL = f"""
SELECT collection, url, count(*) AS n_records, count(DISTINCT [date, author, title, type, txt]) AS n_versions,
       first(record_id ORDER BY stored_at, record_id) AS first_record_id,
       last(record_id ORDER BY stored_at, record_id) AS last_record_id
FROM ({STORED_RECORDS_SQL}) WHERE url <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""


def article_rerun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles duplicated by reruns and report whether their content changed."""
    return store_reports.find_duplicate_articles(load_stored_records(spark, data_dir))


ARTICLE_VOLUME_BY_MONTH_SQL = f"""
SELECT collection, coalesce(type, 'unknown') AS type, coalesce(strftime(day, '%Y/%m'), 'unknown') AS month,
       count(*) AS n_records, count(DISTINCT nullif(url, '')) AS n_urls,
       count(*) FILTER (coalesce(txt, '') = '') AS n_empty, coalesce(sum(length(txt)), 0)::BIGINT AS n_chars
FROM ({STORED_RECORDS_SQL}) GROUP BY 1, 2, 3
"""


def article_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article counts and text volume by collection, type and month."""
    return store_reports.summarize_volume_by_month(load_stored_records(spark, data_dir))


TOP_AUTHORS_SQL = f"""
SELECT collection, (row_number() OVER (PARTITION BY collection ORDER BY n_articles DESC, author))::INT AS rank,
       author, n_articles
FROM (SELECT collection, author, count(DISTINCT url) AS n_articles FROM ({STORED_RECORDS_SQL})
      WHERE url <> '' AND author NOT IN ('', 'No author found') GROUP BY 1, 2)
QUALIFY rank <= 10
"""


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors per collection by distinct article URLs, so duplicates from reruns count once."""
    return store_reports.get_top_authors(load_stored_records(spark, data_dir), k)
