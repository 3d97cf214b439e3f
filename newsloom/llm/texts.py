"""Shared helpers for text operators: size-bounded Arrow batches, word tokenization and Rabin-Karp span hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.session import limit_arrow_batches

BLANKS = " \t\n\v\f\r"
# Bytes of text a Python worker processes at a time. Its intermediate arrays use about twenty times as much memory.
CHUNK_BYTES = 2**20
_RABIN_KARP_BASE = 0x9E3779B97F4A7C15


def sanitize_text(text: Column) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, the only columns most operators need, plus any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(col("text")).alias("text"),
        *extra_cols,
    )


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Operators use it to choose their number of blocks."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices that each cost at most ``budget``, excluding their last element."""
    slice_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(costs)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows holding about ``chunk_bytes`` of ``text``, without a shuffle.

    ``func`` must return the columns of the ``ddl`` schema.
    """
    schema, chunk_bytes = arrow_schema(ddl), chunk_bytes or CHUNK_BYTES
    limit_arrow_batches(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                yield pa.record_batch(list(func(batch[row_slice])), schema=schema)
        # Python workers are reused, so memory retained by Arrow's pool would otherwise add to the next job's usage.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, ddl)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer settings. Words are split on ASCII ``separators``, including space; ``lower`` lowercases A-Z only."""

    separators: bytes
    lower: bool


SPACED = WordTokenizer(BLANKS.encode(), lower=False)
SPACED_LOWER = WordTokenizer(BLANKS.encode(), lower=True)
ALPHANUMERIC = WordTokenizer(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of concatenated texts: text ``n`` is ``vocabulary[codes[bounds[n]:bounds[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, tokenizer: WordTokenizer
    ) -> TokenizedTexts:
        """Tokenize texts without creating a Python object per word. ``texts`` must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b""])
        in_word = np.frombuffer(
            joined.translate(
                bytes(code not in tokenizer.separators for code in range(256))
            ),
            bool,
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2], edges[1::2]
        word_bytes = (joined.lower() if tokenizer.lower else joined).translate(
            None, tokenizer.separators
        )
        offsets = pa.py_buffer(lengths_to_offsets(ends - starts))
        words = pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(word_bytes)
        ).dictionary_encode()
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(
        self, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of every sliding window of ``width`` words.

        With ``short_texts``, a non-empty text shorter than ``width`` produces a single window.
        """
        counts = self.counts
        text_idx, offsets = expand_runs(
            np.maximum(counts - width + 1, (counts > 0) & short_texts)
        )
        starts = self.bounds[text_idx] + offsets
        return text_idx, starts, starts + np.minimum(counts, width)[text_idx]

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return Rabin-Karp hashes modulo 2**64 of non-empty spans, using seeded word hashes as coefficients.

        The rolling hash is vectorized over all spans as differences of prefix sums scaled by powers of the base.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes], np.uint64
        )[self.codes]
        powers = np.cumprod(np.full(len(word_hashes), _RABIN_KARP_BASE, np.uint64))
        word_hashes *= np.cumprod(
            np.full(len(word_hashes), pow(_RABIN_KARP_BASE, -1, 2**64), np.uint64)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
        return ((prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]).view(
            np.int64
        )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last span in each run of overlapping or adjacent spans within a group.

    Spans must be sorted by group key and start, and all spans in a group must have the same length.
    """
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > ends[:-1]) | (group_keys[1:] != group_keys[:-1])
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))
