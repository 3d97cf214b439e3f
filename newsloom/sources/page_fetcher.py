"""Build page table rows from URLs: fetch them, decode the responses and assign fetch IDs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from newsloom import schemas, storage
from newsloom.functions.charset import decode_body, sniff_charset
from newsloom.operators.bloom import BloomFilter
from newsloom.sources import fetch


@dataclass(frozen=True)
class PageFetcher:
    """Fetch pages through a ``transport``. If ``recording`` is set, its replies are joined to the requests by URL."""

    transport: fetch.Transport
    max_concurrency: int = fetch.MAX_CONCURRENCY
    recording: DataFrame | None = None

    def responses(self, urls_df: DataFrame) -> DataFrame:
        """Fetch each absolute URL in ``urls_df`` (``url, profile, period``) once, keeping its earliest listing."""
        first_listing = F.min(struct("period", "profile")).alias("listing")
        requests = (
            urls_df.where(fetch.is_absolute_url("url"))
            .groupBy("url")
            .agg(first_listing)
            .select("url", "listing.*")
        )
        if self.recording is not None:
            replies = fetch.build_replay_requests(
                BloomFilter(urls_df, "url").possible(self.recording)
            )
            requests = requests.join(replies.hint("merge"), "url", "left")
        path = storage.new_scratch_path(urls_df.sparkSession, "responses")
        return fetch.fetch_urls(
            requests,
            self.transport,
            path,
            self.max_concurrency,
            carried=("period", "profile"),
        )


def responses_to_pages(responses: DataFrame) -> DataFrame:
    """Decode responses into the page table schema. ``fetch_id`` is a hash of the URL and the fetch timestamp."""
    body = coalesce("body", when(col("status").isNotNull(), lit(b"")))
    columns = {
        "fetch_id": xxhash64("url", "fetched_at"),
        "host": regexp_extract("url", r"://([^/?#]*)", 1),
        "landed_at": col("fetched_at"),
        "html": decode_body(body, col("charset")),
    }
    pages = responses.withColumn("charset", sniff_charset(body)).withColumns(columns)
    return schemas.enforce_schema(pages, schemas.FETCHES_SCHEMA, "fetched pages")
