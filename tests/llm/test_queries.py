"""Test the built-in reports on the sample tables against equivalent SQL, reference code, or held-out labels."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.llm import queries, sql
from tests.compare import assert_rows
from tests.llm.test_licenses import brute_force_license_matches


@pytest.fixture(
    scope="module",
    params=sorted({*os.environ.get("TEST_TABLES", "sf0.01").split(",")} - {"built"}),
)
def sample_dir(sample_root, request):
    return str(sample_root / request.param)


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
        (queries.common_lines, sql.COMMON_LINES_SQL),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, sample_dir, report, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    result_df = report(spark, sample_dir)
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_rows(result_df, expected.to_pylist())


def test_document_licenses(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = []
    for doc_id, n_words, mentions, _, labels, score in brute_force_license_matches(
        texts.items()
    ):
        positions = [pos for pos, _ in mentions]
        mentioned_labels = ",".join(sorted({label for _, label in mentions}))
        position_range = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                *position_range,
                mentioned_labels,
                ",".join(labels),
                score,
            )
        )
    assert_rows(queries.document_licenses(spark, sample_dir), expected)


def test_held_out_language_accuracy(spark, sample_dir):
    languages, texts = (
        read_column_by_id(sample_dir, "documents", column)
        for column in ("lang", "text")
    )
    languages |= {
        doc_id: "und"
        for doc_id, text in texts.items()
        if not any(map(str.isalpha, text or ""))
    }
    report = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in report
        if row.held_out and languages[row.doc_id]
    ]
    assert (
        len(report) == len(languages)
        and len(is_correct) > 100
        and sum(is_correct) >= 0.98 * len(is_correct)
    )


def test_held_out_toxicity_recall_and_precision(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    report = queries.document_toxicity(spark, data_dir).collect()
    held_out = [row for row in report if row.held_out and row.doc_id in labels]
    toxic = {row for row in held_out if labels[row.doc_id]}
    flagged = {row for row in held_out if row.predicted}
    assert len(toxic & flagged) >= 0.9 * len(toxic) > 0 and len(
        toxic & flagged
    ) >= 0.97 * len(flagged)


def test_training_batches_cover_all_documents_with_low_padding(spark, sample_dir):
    batches = queries.training_batches(spark, sample_dir).toPandas()
    assert set(batches.doc_id) == set(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert batches.n_tokens.sum() > 0.9 * batches.padded_length.sum()
