"""Remove duplicate passages by counting the Rabin-Karp hashes of all sliding word windows.

There are about as many windows as words, so the job is designed to minimize the shuffle cost per window:

1. Documents are hash-partitioned into blocks. Each block sends its distinct hashes (eight bytes each, without
   positions) to the buckets that count them. Even a passage found in a third of all documents therefore reaches its
   bucket only once per block.
2. Each bucket counts its hashes and returns one duplicate flag per hash to each block.
3. Each block rehashes its windows, looks up the flags and merges the repeated windows into intervals.

The bucket is chosen by a second, independent hash, and the number of buckets grows with the corpus. The collision
probability for a given window therefore stays near 1e-13 at any scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from newsloom.llm import texts
from newsloom.llm.texts import TokenizedTexts, to_list_array, lengths_to_offsets
from newsloom.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
_BLOCKS_PER_TASK = 4

_HASHES_SCHEMA = "bucket int, block int, hashes array<bigint>"
_REPEAT_FLAGS_SCHEMA = "block int, bucket int, repeated array<boolean>"
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start_word: bigint, end_word: bigint>>, kept_text string"""


@dataclass(frozen=True)
class _BlockWindows:
    """A block's windows and their distinct fingerprints, sorted so their order is independent of input row order."""

    words: TokenizedTexts
    text: np.ndarray
    starts: np.ndarray
    fingerprint: np.ndarray
    buckets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int, n_buckets: int) -> _BlockWindows:
        words = TokenizedTexts.split(block["text"], texts.SPACED)
        text_idx, starts, ends = words.windows(width)
        hashes = words.span_hashes(starts, ends)
        buckets = (words.span_hashes(starts, ends, seed=1) >> 24) % n_buckets
        order = np.argsort(hashes)
        order = order[
            np.argsort(
                buckets[order].astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
        ]
        buckets, hashes = buckets[order], hashes[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
        fingerprint_idx = np.empty_like(order)
        fingerprint_idx[order] = np.cumsum(is_first) - 1
        return cls(
            words,
            text_idx,
            starts,
            fingerprint_idx,
            buckets[is_first],
            hashes[is_first],
        )


def _group_hashes_by_bucket(windows: _BlockWindows, block_id: int) -> list:
    buckets, sizes = np.unique(windows.buckets, return_counts=True)
    return [
        buckets,
        np.full(len(buckets), block_id),
        to_list_array(lengths_to_offsets(sizes), windows.hashes),
    ]


def _flag_repeated_hashes(rows: pa.Table) -> list:
    _, inverse, counts = np.unique(
        pc.list_flatten(rows["hashes"]).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    offsets = lengths_to_offsets(pc.list_value_length(rows["hashes"]).to_numpy())
    return [
        rows["block"],
        rows["bucket"],
        to_list_array(offsets, (counts > 1)[inverse]),
    ]


def _remove_repeated_spans(
    windows: _BlockWindows, block_flags: pa.Table, width: int
) -> list:
    """Return the word counts, maximal removed intervals and remaining text for each document in a block."""
    words = windows.words
    in_other_block = pc.list_flatten(
        block_flags.sort_by("bucket")["repeated"]
    ).to_numpy()
    is_repeated = (in_other_block | (np.bincount(windows.fingerprint) > 1))[
        windows.fingerprint
    ]
    text_idx = windows.text[is_repeated]
    starts = windows.starts[is_repeated]
    first, last = texts.merge_spans(starts, starts + width, text_idx)
    text_idx, starts, ends = text_idx[first], starts[first], starts[last] + width

    keep_mask = np.ones(len(words.codes), bool)
    interval_idx, offsets = texts.expand_runs(ends - starts)
    keep_mask[starts[interval_idx] + offsets] = False
    kept_bounds = lengths_to_offsets(keep_mask)[words.bounds]
    kept_words = to_list_array(
        kept_bounds, words.vocabulary.take(words.codes[keep_mask]).cast(pa.string())
    )
    doc_starts = words.bounds[text_idx]
    intervals = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start_word", "end_word"]
    )
    removed = to_list_array(
        np.searchsorted(text_idx, np.arange(len(words.bounds))), intervals
    )
    return [
        words.counts,
        words.counts - np.diff(kept_bounds),
        removed,
        pc.binary_join(kept_words, " "),
    ]


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals and ``kept_text`` for each input row.

    Words are split on ASCII whitespace and are case-sensitive. A word is removed if it falls in a window of ``width``
    words that also occurs anywhere else in the input, including the same document. All occurrences are removed, even
    the first. Intervals are zero-based, half-open word ranges that never overlap or adjoin. The remaining words are
    joined with single spaces.

    Null and empty texts have no words, and nothing is removed from a text shorter than one window. IDs are only passed
    through, so they may be null, and duplicate rows count as repeats of each other. Empty input gives an empty result.
    Each task holds about ``block_bytes`` of text at a time, or one whole text if that is larger.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    min_blocks = texts.count_text_bytes(docs) // block_bytes + 1
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(min_blocks / _BLOCKS_PER_TASK),
    )
    n_blocks = n_buckets = n_tasks * math.ceil(min_blocks / n_tasks)
    hash_schema, flag_schema, result_schema = map(
        texts.arrow_schema, (_HASHES_SCHEMA, _REPEAT_FLAGS_SCHEMA, _RESULT_SCHEMA)
    )

    def emit_hashes(block: pa.Table) -> pa.Table:
        columns = _group_hashes_by_bucket(
            _BlockWindows.of(block, width, n_buckets), block["block"][0].as_py()
        )
        return pa.table(columns, schema=hash_schema)

    def flag_repeats(rows: pa.Table) -> pa.Table:
        return pa.table(_flag_repeated_hashes(rows), schema=flag_schema)

    def remove_repeats(block: pa.Table, block_flags: pa.Table) -> pa.Table:
        columns = _remove_repeated_spans(
            _BlockWindows.of(block, width, n_buckets), block_flags, width
        )
        return pa.table([block["doc_id"], *columns], schema=result_schema)

    def group_round_robin(df: DataFrame, key_col: str) -> GroupedData:
        """Group by ``key_col`` and assign groups to tasks round-robin, avoiding the skew of hash partitioning."""
        return df.repartitionById(n_tasks, key_col).groupBy(key_col)

    def group_docs_by_block() -> GroupedData:
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        return group_round_robin(
            texts.select_id_and_text(docs).withColumn("block", block), "block"
        )

    flags = group_round_robin(
        group_docs_by_block().applyInArrow(emit_hashes, _HASHES_SCHEMA), "bucket"
    ).applyInArrow(flag_repeats, _REPEAT_FLAGS_SCHEMA)
    return (
        group_docs_by_block()
        .cogroup(group_round_robin(flags, "block"))
        .applyInArrow(remove_repeats, _RESULT_SCHEMA)
    )
