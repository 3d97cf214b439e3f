"""Test the pipeline on a corpus with one injected data quality issue per stage. All texts are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from newsloom.storage import materialize
from tests.compare import assert_rows
from tests.llm.corpora import documents, generate_text

FOOTER = "Accept all cookies to go on reading this page"
QUESTION = generate_text(15, 50)
TEXTS = {
    1: generate_text(200, 1),
    2: f"{generate_text(200, 1)} and more",
    3: f"{generate_text(200, 1)}\n{FOOTER}",
    4: f"{generate_text(30, 4)} you worthless idiot",
    5: f"{generate_text(80, 5)} {QUESTION}",
    6: FOOTER,
    7: None,
    8: "",
    9: generate_text(20_000, 9),
    **{n: f"{generate_text(40, n)}\n{FOOTER}" for n in range(10, 14)},
    None: generate_text(20, 20),
}


def write_inputs(spark, data_dir, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(metadata_columns),
        "labels": spark.createDataFrame(
            [(1, 0), (4, 1), (5, None)], "doc_id bigint, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_issue(spark, tmp_path):
    rows = [*TEXTS.items(), (10, TEXTS[10])]
    docs = input_df = write_inputs(spark, tmp_path, rows)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{4}, {6}, {2, 3}, {5}]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        rows = [(doc_id, text) for doc_id, text in rows if doc_id not in dropped_ids]
        if name == "line_dedup":
            rows = [
                (
                    doc_id,
                    text.removesuffix(f"\n{FOOTER}") if text and doc_id != 13 else text,
                )
                for doc_id, text in rows
            ]
        assert docs.dtypes == input_df.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text), "clash")
            for doc_id, text in rows
        ]
        assert_rows(docs.select("doc_id", "text", "n_chars", "score"), expected)
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in packed if row.batch_id is not None} == {
        doc_id for doc_id, text in rows if text
    }


@pytest.mark.parametrize(("given", "kept"), [([], []), ([1, 2, 4, 5, 7], [1, 7])])
def test_pipeline_end_to_end(spark, tmp_path, given, kept):
    write_inputs(spark, tmp_path, [(doc_id, TEXTS[doc_id]) for doc_id in given])
    assert (
        sorted(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == kept
    )
