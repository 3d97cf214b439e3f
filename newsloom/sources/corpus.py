"""Read and write text corpora as Parquet, JSON Lines, CSV or plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from newsloom import schemas
from newsloom.sources.tables import repartition_small_input

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "quoteAll": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "text": {},
}
FORMATS = tuple(_FORMAT_OPTIONS)
# CSV cannot distinguish null from '', and any sentinel could collide with real text, so a flag column marks nulls.
_NULL_FLAG_COLUMN = "text_is_null"


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown corpus format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return _FORMAT_OPTIONS[file_format]


def _to_text_lines(texts: DataFrame, text_column: str) -> DataFrame:
    """Convert each text to one line. Readers strip a BOM (U+FEFF) at the start of a file, so one there is doubled."""
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    is_first_row = (monotonically_increasing_id() == first_row_id).alias("opens")
    lines = texts.select(
        translate(coalesce(text_column, lit("")), "\r\n", "  ").alias("line"),
        is_first_row,
    )
    extra_bom = when(col("opens") & col("line").startswith("\ufeff"), "\ufeff")
    return lines.select(concat_ws("", extra_bom, "line"))


def write_corpus(
    corpus: DataFrame, path: str, file_format: str, text_column: str = "text"
) -> None:
    """Write the texts as new UTF-8 files. The plain text format has one text per line, so line breaks become spaces."""
    options = _get_format_options(file_format)
    texts = schemas.enforce_schema(corpus, f"`{text_column}` string", "corpus")
    if file_format == "csv":
        texts = texts.withColumn(_NULL_FLAG_COLUMN, col(text_column).isNull())
    elif file_format == "text":
        texts = _to_text_lines(texts, text_column)
    texts.write.save(path, file_format, **options)


def _load_files(
    spark: SparkSession, path: str, file_format: str, columns: list[str]
) -> DataFrame:
    """Load files with an explicit string schema instead of inferring one. Columns absent from the files are omitted."""
    options = _get_format_options(file_format)
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format == "text":
        return spark.read.text(path).toDF(columns[0])
    lines = spark.read.text(path)
    if lines.isEmpty():
        available_cols = columns
    elif file_format == "csv":
        available_cols = spark.read.load(path, "csv", **options).columns
    else:
        keys = json_object_keys("value")
        available_cols = [
            name
            for name in columns
            if not lines.where(array_contains(keys, name)).isEmpty()
        ]
    schema = StructType([StructField(name, StringType()) for name in available_cols])
    return spark.read.load(path, file_format, schema, mode="FAILFAST", **options)


def read_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    text_column: str = "text",
    split: str | None = None,
) -> DataFrame:
    """Read a corpus as a single ``text`` column, optionally filtered to one ``split``.

    Raise an error if the format is unknown, or if the text column is missing or not a string column.
    """
    columns = [text_column] if split is None else [text_column, "split"]
    df = _load_files(spark, path, file_format, columns)
    schemas.enforce_schema(
        df, ", ".join(f"`{name}` string" for name in columns), f"corpus {path}"
    )
    if split is not None:
        df = df.where(col("split") == split)
    text = col(text_column)
    if file_format == "csv" and _NULL_FLAG_COLUMN in df.columns:
        text = when(col(_NULL_FLAG_COLUMN) == "false", coalesce(text, lit("")))
    return repartition_small_input(df.select(text.alias("text")), path)
