"""Check the physical plans of the corpus operators for shuffles and Python execution."""

import pytest
from newsloom.llm import lines
from newsloom.llm.search import find_top_inner_products
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.llm.token_counts import count_tokens
from newsloom.llm.toxicity import score_toxicity
from tests.compare import get_query_plan, get_shuffled_columns


@pytest.fixture
def docs(spark, sample_root):
    return spark.read.parquet(str(sample_root / "sf0.001/documents.parquet"))


@pytest.mark.parametrize("scan", [count_tokens, score_toxicity])
def test_scans_prune_columns_and_do_not_shuffle(docs, scan):
    plan = get_query_plan(scan(docs))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_line_dedup_runs_entirely_in_the_jvm(docs, monkeypatch):
    monkeypatch.setattr(lines, "materialize", lambda df, label: df)
    plan = get_query_plan(lines.drop_common_lines(docs))
    assert "Generate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_substring_dedup_shuffles_texts_hashes_and_flags_once_each(docs):
    cleaned_df = remove_repeated_passages(docs)
    cleaned_df.collect()
    final_plan = get_query_plan(cleaned_df).partition("Initial Plan")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("ReusedExchange")) == (
        3,
        1,
    )


def test_search_shuffles_each_side_once(spark):
    vectors_df = spark.range(100).selectExpr("id AS vec_id", "array(id) AS vector")
    result_df = find_top_inner_products(
        vectors_df.where("vec_id < 50"), vectors_df, k=5, block_rows=20
    )
    assert sum("vector" in columns for columns in get_shuffled_columns(result_df)) == 2
