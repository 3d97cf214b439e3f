"""Ready-to-run reports. Each applies one operator to a full table in ``data_dir`` and summarizes the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)
from newsloom.llm.decontamination import detect_contamination
from newsloom.llm.language import fit_language_model, identify_languages
from newsloom.llm.licenses import scan_licenses
from newsloom.llm.lines import drop_common_lines
from newsloom.llm.near_duplicates import cluster_near_duplicates
from newsloom.llm.packing import pack_batches
from newsloom.llm.positional_index import PositionalIndex
from newsloom.llm.search import quantize, find_top_inner_products
from newsloom.llm.substrings import remove_repeated_passages
from newsloom.llm.token_counts import count_tokens
from newsloom.llm.toxicity import REJECT_THRESHOLD, fit_lexicon, score_toxicity
from newsloom.sources.tables import repartition_small_input, get_table_path


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        _read_table(spark, data_dir, "documents"), get_table_path(data_dir, "documents")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose 3-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), width=3, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 35-word windows, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), width=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    scored = score_toxicity(
        docs, fit_lexicon(docs, _read_table(spark, data_dir, "labels").where(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-word benchmark window, and hash the matched item IDs."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    return detect_contamination(
        index, _read_table(spark, data_dir, "benchmark"), width=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_batches(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Split documents into sequences and return the length bucket, batch and slot of each sequence."""
    return pack_batches(count_tokens(_read_documents(spark, data_dir), rank_file))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document, and hash the remaining text."""
    cleaned = drop_common_lines(
        _read_documents(spark, data_dir), min_length=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for each vector whose ID is divisible by 50."""
    vectors = quantize(_read_table(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions (the ``base`` columns) and those whose notices it also contains."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
