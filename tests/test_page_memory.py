"""Test that Python memory usage stays bounded when parsing any number of pages. All HTML is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, rpad

from newsloom.functions import markup
from newsloom.functions.markup import ElementQuery, Selector, extract_elements
from newsloom.operators.articles import classify_pages
from newsloom.operators.links import extract_link_lists
from newsloom.operators.pages import extract_first_texts

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def new_session(spark):
    return spark.newSession()


def create_large_pages_df(session, profile, html_prefix):
    """Create a single-partition DataFrame of 300 pages, each about 100 kB."""
    html = concat(lit(html_prefix), rpad(col("id").cast("string"), 100_000, " "))
    return session.range(300, numPartitions=1).withColumns(
        {"url": lit("u"), "profile": lit(profile), "html": html}
    )


@pytest.fixture
def refuse_large_batches(monkeypatch):
    arrow_udf = F.arrow_udf

    def size_checked_arrow_udf(func, return_type):
        def wrapper(pages: pa.Array) -> pa.Array:
            if pages.nbytes > 5 * 2**20:
                raise ValueError(f"{pages.nbytes} bytes of pages in one batch")
            return func(pages)

        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(markup.F, "arrow_udf", size_checked_arrow_udf)


def test_article_pages_are_parsed_in_small_arrow_batches(
    new_session, refuse_large_batches
):
    classified_df = classify_pages(create_large_pages_df(new_session, "meta", "<div>"))
    assert [row.reason for row in classified_df.collect()] == ["no_paragraphs"] * 300


def test_monthly_archives_are_parsed_in_small_arrow_batches(
    new_session, refuse_large_batches
):
    links_df = extract_link_lists(
        create_large_pages_df(
            new_session, "jsonld", "<main class=MonthPage><a href=story>"
        )
    )
    assert [row.links for row in links_df.collect()] == [["story"]] * 300


def test_configured_batch_size_is_preserved_and_larger_pages_are_not_truncated(
    new_session,
):
    new_session.conf.set(BATCH_SETTING, "1000")
    texts_df = extract_first_texts(
        create_large_pages_df(new_session, "meta", "<h1>"), title=Selector("h1")
    )
    assert texts_df.agg(F.sum(length("title"))).first()[0] == 300 * 100_000
    assert new_session.conf.get(BATCH_SETTING) == "1000"


def test_extract_elements_does_not_materialize_full_batch_as_python_objects(
    spark, monkeypatch
):
    udf_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        markup.F,
        "arrow_udf",
        lambda func, return_type: udf_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    extract_elements("html", paragraphs=ElementQuery(Selector("p"), text="raw"))
    texts = [f"{i} {'word ' * 2_000}" if i % 7 else None for i in range(2_000)]
    pages = pa.array([text and f"<p>{text}</p>" for text in texts])
    tracemalloc.start()
    try:
        extracted = udf_funcs[0](pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert extracted.to_pylist() == [
        text and {"paragraphs": [{"text": text}]} for text in texts
    ]
    assert peak_bytes < pages.nbytes / 10
