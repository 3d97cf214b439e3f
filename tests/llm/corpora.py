"""Small synthetic corpora for the tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, added to inputs to test for name collisions.
CLASHING_NAMES = """row original block bucket score kept component_id n_words n_tokens hits spans lines dropped rank
    shard toxic labels mentions segment term fingerprint root node vector total piece draw""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é x",
    "😀 日本語",
    "a\x00b",
    "!!! ???",
    "12 34",
]


def lower_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))


def generate_text(n_words, seed, vocabulary=10**9):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_clashing_columns(df):
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit("clash") for name in [*extra_columns, "odd.name"]})


def documents(spark, rows, n_partitions=3):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))
