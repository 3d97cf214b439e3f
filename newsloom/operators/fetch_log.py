"""Reports built from the raw fetch log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    unhex,
)

from newsloom.functions.dates import truncate_to_utc_month
from newsloom.operators.articles import kept
from newsloom.operators.ordering import FETCH_ORDER, with_previous_row


def summarize_health_by_host(*logs: DataFrame) -> DataFrame:
    """Count failures, HTTP errors, retries and bytes per host and UTC month. Fetch IDs are scoped to each log."""
    month = truncate_to_utc_month("fetched_at").alias("month")
    size = octet_length("html").alias("size")
    fetches = (
        log.select("fetch_id", "host", month, "status", "attempts", size).distinct()
        for log in logs
    )
    return (
        reduce(DataFrame.unionByName, fetches)
        .groupBy("host", "month")
        .agg(
            count("*").alias("n_fetches"),
            count_if(col("size").isNull()).alias("n_failed"),
            count_if(col("status") >= 400).alias("n_http_errors"),
            count_if(col("attempts") > 1).alias("n_retried"),
            coalesce(F.sum("size"), lit(0)).alias("n_bytes"),
        )
    )


def summarize_outcomes_by_host(classified_pages: DataFrame) -> DataFrame:
    """Compute the count and ``share`` of fetches for each outcome and ``reason``, per host, profile and UTC month."""
    group_cols = ["host", "profile", "month"]
    fetches = classified_pages.withColumn(
        "month", truncate_to_utc_month("fetched_at")
    ).select("fetch_id", *group_cols, "outcome", "reason")
    counts = (
        fetches.distinct()
        .groupBy(*group_cols, "outcome", "reason")
        .agg(count("*").alias("n_fetches"))
    )
    return counts.withColumn(
        "share",
        col("n_fetches") / F.sum("n_fetches").over(Window.partitionBy(*group_cols)),
    )


def detect_revisions(classified_pages: DataFrame) -> DataFrame:
    """Return the kept fetches whose title or text changed since the previous kept fetch of the same URL.

    Texts are compared by SHA-256 digest to avoid shuffling their full content.
    """
    digest = unhex(sha2("record.txt", 256)).alias("digest")
    versions = (
        kept(classified_pages)
        .select("profile", "url", *FETCH_ORDER, "record.title", digest)
        .distinct()
    )
    change_flags = with_previous_row(versions, ["profile", "url"]).select(
        "fetch_id",
        "url",
        col("previous.fetch_id").alias("previous_fetch_id"),
        (col("title") != col("previous.title")).alias("title_changed"),
        (col("digest") != col("previous.digest")).alias("txt_changed"),
    )
    return change_flags.where(col("title_changed") | col("txt_changed"))
