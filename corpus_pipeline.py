"""Pipeline that turns raw documents into training batches.

The stages filter toxic documents, remove boilerplate lines, drop near duplicates, filter documents that contain
benchmark passages, and pack the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
directory of input tables. All stages except the last preserve the columns of ``docs``.

``doc_id`` is the document key. Filters keep or drop all rows with the same key together and never drop rows with a
null key. Null and empty texts pass every filter, and all stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, when

from newsloom.llm.decontamination import WINDOW_WORDS
from newsloom.llm.lines import drop_common_lines
from newsloom.llm.near_duplicates import cluster_near_duplicates
from newsloom.llm.packing import pack_batches
from newsloom.llm.positional_index import PositionalIndex
from newsloom.llm.texts import BLANKS
from newsloom.llm.token_counts import count_tokens
from newsloom.llm.toxicity import REJECT_THRESHOLD, fit_lexicon, score_toxicity
from newsloom.operators.bloom import bloom_anti_join
from newsloom.sources.tables import get_table_path
from newsloom.storage import materialize


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return bloom_anti_join(
        docs, materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the lexicon on the ``labels`` table and drop documents that score at or above the rejection threshold."""
    lexicon = fit_lexicon(docs, spark.read.parquet(get_table_path(sf_dir, "labels")))
    return _drop_rejected(
        docs, score_toxicity(docs, lexicon).where(col("score") >= REJECT_THRESHOLD)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines and update ``n_chars``. Documents that become blank as a result are dropped."""
    is_changed = col("n_dropped") > 0
    cleaned = drop_common_lines(docs).where(
        ~is_changed | (btrim("kept_text", lit(BLANKS)) != "")
    )
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    columns = {name: col("original")[name] for name in docs.columns}
    columns |= {
        name: when(is_changed, new).otherwise(columns[name])
        for name, new in updates.items()
        if name in columns
    }
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents with at least 80% similarity on 5-word shingles and keep the smallest id per cluster."""
    return _drop_rejected(
        docs, cluster_near_duplicates(docs, width=5, threshold=0.8).where(~col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact n-gram match with the ``benchmark`` table."""
    benchmark = spark.read.parquet(get_table_path(sf_dir, "benchmark"))
    return _drop_rejected(
        docs, PositionalIndex.build(docs).search(benchmark, WINDOW_WORDS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training batches."""
    return pack_batches(count_tokens(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read back by the next stage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
