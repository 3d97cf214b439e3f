"""Test physical plan properties that affect performance at scale."""

from newsloom.operators.articles import extract_articles, kept
from newsloom.operators.crawl import classify_linked_pages, extract_period_listings
from newsloom.plans import extraction, store, words
from newsloom.plans.inputs import load_crawl
from newsloom.sources.tables import read_table
from tests.compare import get_query_plan, get_shuffled_columns


def test_extraction_scans_once_parses_once_and_never_shuffles(spark, odd_dir):
    plan = get_query_plan(
        kept(extract_articles(read_table(spark, odd_dir, "article_pages"))).select(
            "record.*"
        )
    )
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert plan.count("from_json(ArrayType(StructType(StructField(articleSection") == 1
    assert "ReadSchema: struct<url:string,profile:string,html:string>" in plan


def test_top_words_avoids_python_udfs_and_global_sort(spark, odd_dir):
    plan = get_query_plan(words.corpus_top_words(spark, odd_dir))
    assert "Python" not in plan and "rangepartitioning" not in plan
    assert all(
        fragment in plan
        for fragment in (
            "partial_count",
            "TakeOrderedAndProject",
            "EqualTo(split,train)",
        )
    )


def test_crawl_parses_in_scan_stage_and_does_not_shuffle_html(spark, odd_dir):
    crawl = load_crawl(spark, odd_dir)
    listings_df = extract_period_listings(
        crawl.periods, crawl.index_pages, crawl.profiles
    )
    for df in (
        listings_df,
        classify_linked_pages(crawl.links, crawl.article_pages, crawl.profiles),
    ):
        assert get_shuffled_columns(df) and not any(
            "html" in columns for columns in get_shuffled_columns(df)
        )
        plan = get_query_plan(df)
        assert (
            plan.index("Partial")
            < plan.index("ArrowEvalPython")
            < plan.index("LeftSemi")
        )


def test_page_snapshots_shuffles_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(extraction, "restage_by_period", lambda df, path: df)
    assert len(get_shuffled_columns(extraction.page_snapshots(spark, odd_dir))) == 1


def test_author_ranking_prunes_text_column(spark, odd_dir):
    plan = get_query_plan(store.top_authors(spark, odd_dir))
    assert (
        "ReadSchema: struct<collection:string,metadata:struct<author:string,url:string>>"
        in plan
    )
