"""Test live crawls by replaying recorded HTTP responses in-process. All pages are synthetic test data."""

import codecs
import json
from collections import namedtuple
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from newsloom import storage
from newsloom.plans import crawls
from newsloom.sources.article_store import ArticleStore, flatten
from tests.brute_force import (
    REJECTION_REASONS,
    ReferenceTables,
    assess_fetch,
    extract_listed_links,
    tree,
)
from tests.compare import assert_rows
from tests.odd_tables import story

Page = namedtuple("Page", "fetch_id url fetched_at status body html")


def decode_body(body):
    for encoding in ("utf-8", "utf-16le", "utf-16be"):
        if body.startswith("﻿".encode(encoding)):
            return body.decode(encoding, "replace")[1:]
    for meta in tree(body[:1024].decode("latin-1")).all("meta"):
        encoding = (
            meta.attrs.get("charset")
            or meta.attrs.get("content", "").lower().partition("charset=")[2]
        )
        try:
            return body.decode(codecs.lookup(encoding).name, "replace")
        except LookupError:
            continue
    return body.decode("utf-8", "replace")


def get_recorded_pages(tables):
    """Return the first response received within three attempts for each URL."""
    pages = {}
    max_timestamp = datetime.max.replace(tzinfo=UTC)
    for index, reply in enumerate(
        sorted(tables.site_replies, key=lambda reply: -reply.attempt), 1
    ):
        if reply.attempt in (1, 2, 3) and reply.status is not None:
            pages[reply.url] = Page(
                -index,
                reply.url,
                max_timestamp,
                reply.status,
                reply.body,
                decode_body(reply.body or b""),
            )
    return pages


def with_pages(tables, index_pages, article_pages):
    updated_tables = ReferenceTables(tables.folder)
    updated_tables.index_pages, updated_tables.article_pages = list(index_pages), list(
        article_pages
    )
    return updated_tables


def expected_live_records(tables):
    pages = get_recorded_pages(tables).values()
    crawled = with_pages(tables, pages, pages).crawled
    return [
        (link.period, link.index_url, link.pos, link.profile, *record)
        for link, record in crawled
    ]


def test_replayed_crawl_matches_reference(spark, data_dir, tables):
    assert expected_live_records(tables)
    assert_rows(
        crawls.crawl_live_sites(spark, data_dir, wave="year"),
        expected_live_records(tables),
    )


def test_restart_does_not_duplicate_requests_or_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = ReferenceTables(odd_dir)
    request_log = tmp_path / "requests"
    database_dir = tmp_path / "database"
    responses = {
        url: (page.status, page.body)
        for url, page in get_recorded_pages(tables).items()
    }
    original_create_marker = storage.create_marker

    def transport(request, attempt):
        with request_log.open("a") as log_file:
            log_file.write(f"{request['url']} {attempt}\n")
        return responses[request["url"]]

    def fail_on_july_marker(session, path):
        if path.endswith("2024-07-02"):
            raise OSError("stopped")
        original_create_marker(session, path)

    def run_crawl():
        options = {
            "connector": "json",
            "connector_options": {"path": str(database_dir)},
        }
        return crawls.crawl_live_sites(
            spark, odd_dir, transport, output_dir=f"{tmp_path}/crawl", **options
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "create_marker", fail_on_july_marker)
        run_crawl()
    assert (
        story("dead") in request_log.read_text()
        and "august" not in request_log.read_text()
    )
    for _ in range(2):
        assert_rows(run_crawl(), expected_live_records(tables))
    requests = request_log.read_text().splitlines()
    assert len(requests) == len(set(requests))
    documents = [
        json.loads(line)
        for part_file in database_dir.glob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert [list(document) for document in documents] == [
        ["date", "metaData", "txt"]
    ] * len(expected_live_records(tables))


def test_backfill_fetches_only_missing_pages_and_stores_recovered_articles(
    spark, data_dir, tables, tmp_path
):
    successful_pages = {
        url: page
        for url, page in get_recorded_pages(tables).items()
        if page.status < 400 and page.body is not None
    }
    indexes = tables.current_indexes
    articles = tables.current_articles
    missing_index_urls = {
        url
        for _, profile, _, url in tables.periods
        if url not in indexes or not extract_listed_links(indexes[url].html, profile)
    }
    index_pages = [
        *tables.index_pages,
        *(
            successful_pages[url]
            for url in missing_index_urls & successful_pages.keys()
        ),
    ]
    linked_urls = {link.url for link in with_pages(tables, index_pages, []).links}
    missing_article_urls = {
        url
        for url in linked_urls
        if url not in articles or (articles[url].status or 0) >= 400
    }
    backfilled = with_pages(
        tables,
        index_pages,
        [
            *tables.article_pages,
            *(
                successful_pages[url]
                for url in missing_article_urls & successful_pages.keys()
            ),
        ],
    )
    recovered_urls = (
        missing_index_urls | missing_article_urls
    ) & successful_pages.keys()

    def get_recovery_type(link):
        return [[None, "article"], ["index", "both"]][link.index_url in recovered_urls][
            link.url in recovered_urls
        ]

    recovered_articles = [
        (link, record) for link, record in backfilled.crawled if get_recovery_type(link)
    ]
    expected = [
        (link.profile, link.index_url, link.pos, get_recovery_type(link), *record)
        for link, record in recovered_articles
    ]
    assert expected
    assert_rows(
        crawls.crawl_backfill(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    stored_df = flatten(ArticleStore(spark, f"{tmp_path}/articles").read())
    assert_rows(
        stored_df, [(link.profile, *record) for link, record in recovered_articles]
    )
    fetched_df = spark.read.parquet(*map(str, tmp_path.glob("fetched/*/*.parquet")))
    assert_rows(
        fetched_df.select("url", "html"),
        [(url, successful_pages[url].html) for url in recovered_urls],
    )
    links_with_pages = [
        link
        for link in backfilled.links
        if get_recovery_type(link) and link.url in backfilled.current_articles
    ]
    reason_rows = {
        (
            link.profile,
            link.url,
            assess_fetch(backfilled.current_articles[link.url], link.profile)[0],
        )
        for link in links_with_pages
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("fetch_id"),
        [row for row in reason_rows if row[2] in REJECTION_REASONS],
    )
