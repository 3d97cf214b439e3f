"""Test page-level jobs against the brute-force reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length

from newsloom.operators.upsert import MergeOnReadArticleStore
from newsloom.plans import extraction, store, streams, words
from newsloom.plans.inputs import load_stored_records
from newsloom.schemas import COLLECTED_ARTICLE_SCHEMA
from newsloom.sources.article_store import ArticleStore, flatten
from newsloom.sources.batch_table import BatchTable
from tests import brute_force as model
from tests.brute_force import (
    REJECTION_REASONS,
    get_answered_fetches,
    stored_record,
    tree,
)
from tests.compare import assert_rows
from tests.odd_tables import build_fetch_rows, build_meta_page, story, write_tables

OUTCOMES = {"ok": "kept", **dict.fromkeys(REJECTION_REASONS, "rejected")}


@pytest.mark.parametrize(
    ("job", "profile"),
    [(extraction.articles_jsonld, "jsonld"), (extraction.articles_meta, "meta")],
)
def test_articles_are_returned_stored_and_quarantined(
    spark, data_dir, tables, tmp_path, job, profile
):
    expected = [
        (fetch.fetch_id, *record)
        for fetch, record in tables.kept
        if fetch.profile == profile
    ]
    assert_rows(job(spark, data_dir, output_dir=str(tmp_path)), expected)
    assert_rows(
        flatten(ArticleStore(spark, f"{tmp_path}/articles").read()),
        [(profile, *row[1:]) for row in expected],
    )
    reason_rows = [
        (f.fetch_id, profile, f.url, model.assess_fetch(f)[0])
        for f in tables.article_pages
        if f.profile == profile
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [row for row in reason_rows if row[-1] in REJECTION_REASONS],
    )


@pytest.mark.parametrize(
    ("job", "profile"),
    [
        (extraction.jsonld_page_outcomes, "jsonld"),
        (extraction.meta_page_outcomes, "meta"),
    ],
)
def test_every_page_has_one_outcome(spark, data_dir, tables, tmp_path, job, profile):
    reasons = {
        fetch.fetch_id: model.assess_fetch(fetch)[0]
        for fetch in tables.article_pages
        if fetch.profile == profile
    }
    expected = [
        (fetch_id, OUTCOMES.get(reason, "filtered"), reason)
        for fetch_id, reason in reasons.items()
    ]
    assert_rows(job(spark, data_dir, str(tmp_path)), expected)
    reason_rows = {
        (f.fetch_id, profile, f.url, reasons.get(f.fetch_id))
        for f in tables.article_pages
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [row for row in reason_rows if row[-1] in REJECTION_REASONS],
    )


def test_page_outcomes_by_host(spark, data_dir, tables):
    reason_counts = defaultdict(Counter)
    for fetch in {
        fetch for fetch in tables.article_pages if fetch.profile in ("jsonld", "meta")
    }:
        reason_counts[
            fetch.host, fetch.profile, fetch.fetched_at.date().replace(day=1)
        ][model.assess_fetch(fetch)[0]] += 1
    expected = [
        (*site_month, OUTCOMES.get(reason, "filtered"), reason, n, n / counts.total())
        for site_month, counts in reason_counts.items()
        for reason, n in counts.items()
    ]
    assert_rows(extraction.page_outcomes_by_host(spark, data_dir), expected)


def test_jsonld_fields(spark, data_dir, tables):
    expected = []
    for fetch in get_answered_fetches(tables.article_pages, "jsonld"):
        parse_status, document = model.parse_jsonld(fetch.html)
        keys = ("articleSection", "headline", "datePublished", "url", "articleBody")
        fields = [
            model.get_json_text(document, key) if parse_status == "ok" else None
            for key in keys
        ]
        expected.append((fetch.fetch_id, parse_status, *fields))
    assert_rows(extraction.jsonld_fields(spark, data_dir), expected)


def test_meta_fields(spark, data_dir, tables):
    expected = [
        (fetch.fetch_id, *model.parse_meta_tags(fetch.html))
        for fetch in get_answered_fetches(tables.article_pages, "meta")
    ]
    assert_rows(extraction.meta_fields(spark, data_dir), expected)


def test_page_fields(spark, data_dir, tables):
    def get_meta_name(attrs):
        return next(
            (attrs[key] for key in ("property", "name", "itemprop") if key in attrs),
            None,
        )

    expected = []
    for fetch in get_answered_fetches(tables.article_pages):
        page = tree(fetch.html)
        fields_by_kind = {
            "a": [
                (node.attrs.get("class"), node.attrs.get("href"))
                for node in page.all("a")
            ],
            "meta": [
                (get_meta_name(node.attrs), node.attrs.get("content"))
                for node in page.all("meta")
            ],
            "p": [(node.attrs.get("id"), node.stripped()) for node in page.all("p")],
            "jsonld": [
                (None, node.text())
                for node in page.all("script", type="application/ld+json")
            ],
        }
        expected += [
            (fetch.fetch_id, kind, pos, *row)
            for kind, rows in fields_by_kind.items()
            for pos, row in enumerate(rows)
        ]
    assert_rows(extraction.page_fields(spark, data_dir), expected)


def test_page_paragraphs(spark, data_dir, tables):
    expected = [
        (f.fetch_id, *row)
        for f in get_answered_fetches(tables.article_pages, "meta")
        for row in model.parse_paragraphs(f.html)
    ]
    assert_rows(extraction.page_paragraphs(spark, data_dir), expected)


def test_first_element_text(spark, data_dir, tables):
    pages = [
        (fetch.fetch_id, tree(fetch.html))
        for fetch in get_answered_fetches(tables.article_pages)
    ]
    expected = [
        (fetch_id, page.first("h1").text(), page.first("div", "ad").text())
        for fetch_id, page in pages
    ]
    assert_rows(extraction.first_element_text(spark, data_dir), expected)


def test_other_site_extraction(spark, data_dir, tables):
    expected = []
    for row in (row for row in tables.pages if row.html is not None):
        page, text = tree(row.html), "\n".join(
            text for _, text, _ in model.parse_paragraphs(row.html) if text
        )
        expected.append(
            (row.page_id, page.first("h1").text(), page.first("nav").hrefs(), text)
        )
    assert_rows(extraction.other_site_extraction(spark, data_dir), expected)


def test_page_snapshots_round_trip(spark, data_dir, tables, tmp_path):
    fetches = get_answered_fetches(tables.article_pages)
    bodies = [fetch.html.encode() for fetch in fetches]
    expected = [
        (f.fetch_id, f.period, f.url, len(body), sha256(body).hexdigest())
        for f, body in zip(fetches, bodies)
    ]
    assert_rows(extraction.page_snapshots(spark, data_dir, str(tmp_path)), expected)
    assert {path.name for path in tmp_path.glob("pages/period=*")} == {
        f"period={f.period}" for f in fetches
    }


def test_article_body_snapshots(spark, data_dir, tables):
    expected = []
    for fetch in get_answered_fetches(tables.article_pages, "jsonld"):
        document = model.parse_jsonld(fetch.html)[1] or {}
        body = model.get_json_text(document, "articleBody")
        if body and document.get("articleSection") in ("news", "politics"):
            partly_trimmed, text = model.trim_body_in_stages(body)
            expected.append(
                (
                    fetch.fetch_id,
                    len(body),
                    len(body) - len(partly_trimmed),
                    len(partly_trimmed) - len(text),
                    text,
                )
            )
    assert_rows(extraction.article_body_snapshots(spark, data_dir), expected)


def test_article_revisions(spark, data_dir, tables):
    latest_by_key, expected = {}, []
    for fetch, record in tables.kept:
        previous_id, previous = latest_by_key.get(
            (fetch.profile, fetch.url), (None, record)
        )
        if (previous.title, previous.txt) != (record.title, record.txt):
            change_flags = previous.title != record.title, previous.txt != record.txt
            expected.append((fetch.fetch_id, fetch.url, previous_id, *change_flags))
        latest_by_key[fetch.profile, fetch.url] = fetch.fetch_id, record
    assert_rows(extraction.article_revisions(spark, data_dir), expected)


def test_crawled_article_top_words(spark, data_dir, tables):
    latest_records = {
        (fetch.profile, fetch.url): record for fetch, record in tables.kept
    }.values()
    article_types = {record.type for record in latest_records}
    expected = [
        (article_type, *row)
        for article_type in article_types
        for row in model.top_ten_words(
            r.txt for r in latest_records if r.type == article_type
        )
    ]
    assert_rows(words.crawled_article_top_words(spark, data_dir), expected)


def test_article_append_keeps_existing_and_new_rows(spark, data_dir, tables):
    existing_rows = [
        (row.collection, *stored_record(row)) for row in tables.stored_articles
    ]
    assert_rows(
        store.article_append(spark, data_dir),
        existing_rows + [(f.profile, *record) for f, record in tables.kept],
    )


def test_article_upsert_merges_by_url_and_is_idempotent(
    spark, data_dir, tables, tmp_path
):
    stored_rows = sorted(
        tables.stored_articles, key=lambda row: (row.stored_at, row.record_id)
    )
    target = {(row.collection, stored_record(row).url): row for row in stored_rows}
    merged = {key: ("kept", stored_record(row)) for key, row in target.items()}
    for fetch, record in tables.kept:
        key = fetch.profile, record.url
        if key not in target or fetch.fetched_at >= target[key].stored_at:
            merged[key] = "updated" if key in target else "inserted", record
    expected = [
        (*key, action, *record[:4], record.txt)
        for key, (action, record) in merged.items()
        if key[1]
    ]
    records = [*map(stored_record, stored_rows), *(record for _, record in tables.kept)]
    for _ in range(2):
        assert_rows(store.article_upsert(spark, data_dir, str(tmp_path)), expected)
        missing_url_df = BatchTable(
            spark, f"{tmp_path}/without_url", COLLECTED_ARTICLE_SCHEMA
        ).read()
        assert missing_url_df.count() == sum(not record.url for record in records)


def test_single_key_upsert_writes_one_row(spark, odd_dir, tmp_path):
    table = MergeOnReadArticleStore(spark, str(tmp_path))
    records_df = load_stored_records(spark, odd_dir)
    table.merge("load", records_df, "stored_at", "record_id")
    initial_files = set(tmp_path.rglob("*.parquet"))
    updates_df = records_df.where(
        (col("collection") == "meta") & (col("url") == story("x"))
    )
    updates_df = updates_df.withColumn("txt", lit("new"))
    table.merge("revision", updates_df, "stored_at", "record_id")
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - initial_files
        )
        == 1
    )
    changed_df = (
        table.read("revision")
        .where("action != 'kept'")
        .select("collection", "url", "action", "txt")
    )
    assert_rows(changed_df, [("meta", story("x"), "updated", "new")])


def test_deeply_nested_paragraphs_do_not_fail_jobs_or_truncate_text(spark, tmp_path):
    # Deliberately malformed pages. In each of the first two, the unclosed paragraphs expand to 2.4 GB of text.
    nested_html = ("<p>" + "x" * 40) * 11_000
    marker = "<p id=MainContent></p>"
    pages = [
        build_meta_page(nested_html),
        build_meta_page(marker + nested_html),
        build_meta_page(marker + nested_html[: 43 * 300]),
        build_meta_page(),
    ]
    fetches = build_fetch_rows(
        [(story(n), "meta", n, 200, html) for n, html in enumerate(pages)]
    )[:4]
    input_dir = write_tables(
        tmp_path, article_pages=fetches, pages=[(0, None, pages[0])]
    )
    expected_texts = [
        (0, ""),
        (2, "\n".join("x" * 40 * n for n in range(300, 0, -1))),
        (3, "the text"),
    ]

    assert_rows(
        extraction.articles_meta(spark, input_dir).select("fetch_id", "txt"),
        expected_texts,
    )
    assert_rows(
        streams.incremental_ingest(spark, input_dir).select("txt"),
        [(text,) for _, text in expected_texts],
    )
    expected_outcomes = [
        (1, "rejected", "oversized"),
        *((fetch_id, "kept", "ok") for fetch_id, _ in expected_texts),
    ]
    assert_rows(extraction.meta_page_outcomes(spark, input_dir), expected_outcomes)
    paragraphs_df = extraction.page_fields(spark, input_dir).where(
        "fetch_id = 0 AND kind = 'p'"
    )
    assert_rows(
        paragraphs_df.select("pos", octet_length("value")),
        [(n, 40 * (11_000 - n)) for n in range(11_000)],
    )
    assert extraction.other_site_extraction(spark, input_dir).first().txt is None
