"""Remove boilerplate lines shared by many documents. Runs entirely in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from newsloom.llm.texts import BLANKS, select_id_and_text, sanitize_text
from newsloom.operators.skew import lookup
from newsloom.storage import materialize


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate`` and is equivalent on pure ASCII lines."""
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit key hash of each line with at least ``min_length`` characters after trimming."""
    lines_df = rows.select(
        "row", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", btrim("line", lit(BLANKS))).where(
        length("line") >= min_length
    )
    keys_df = trimmed_df.withColumn("key", _lower_ascii(col("line")))
    return keys_df.select(
        "row",
        "position",
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low"),
    )


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_lines`` before dropping, ``n_dropped``, ``kept_text`` and the ``original`` for each row.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_length`` code points and occurs in at least ``min_documents`` distinct documents, its
    lines are dropped from all of them except the one with the largest ``doc_id``. Only hashes are counted and hot
    keys are salted; the texts are shuffled once, by row.

    A null or empty text is treated as one empty line. Rows that share an ID count as one document, but each is
    cleaned based on its own text. A row with a null ID is cleaned but does not count towards document frequency.
    Empty input returns an empty result.
    """
    rows = select_id_and_text(docs, struct("*").alias("original"))
    rows = rows.withColumn("row", struct("doc_id", xxhash64("text").alias("version")))
    line_hashes_df = materialize(_hash_lines(rows, min_length), "line-hashes")
    doc_id = col("row.doc_id")
    key_stats_df = line_hashes_df.groupBy("high", "low").agg(
        count_distinct(doc_id).alias("holders"), F.max(doc_id).alias("keeper")
    )
    common_lines_df = lookup(
        line_hashes_df,
        key_stats_df.where(col("holders") >= min_documents),
        ["high", "low"],
    )
    duplicate_lines_df = common_lines_df.where(~doc_id.eqNullSafe(col("keeper")))
    drop_positions_df = duplicate_lines_df.groupBy("row").agg(
        collect_set("position").alias("dropped")
    )

    joined_df = rows.select("row", "original").join(drop_positions_df, "row", "left")
    lines = split(sanitize_text(col("original.text")), "\n")
    flagged_df = joined_df.select(
        doc_id,
        "original",
        lines.alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return flagged_df.select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
        array_join(
            transform(kept_positions, lambda position: get("lines", position)), "\n"
        ).alias("kept_text"),
        "original",
    )
