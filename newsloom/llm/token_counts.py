"""Count the tokens in each text using a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from newsloom.llm.texts import select_id_and_text, map_chunks, lengths_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that these vocabularies apply before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECE_CACHE_SIZE = 2**17


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a BPE rank file on the driver. Defaults to ``DEFAULT_RANK_FILE`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer's rank file, or set TOKENIZER_DIR")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _pretokenize(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before every space adjacent to visible ASCII, returning the pieces and each text's piece offset.

    No token crosses these boundaries, and pieces repeat so often that encoding each distinct one once is much faster.
    """
    encoded = column.cast(pa.large_binary()).to_pylist()
    joined = b"".join(encoded)
    text_starts = lengths_to_offsets([len(text) for text in encoded])
    byte_values = np.frombuffer(b" " + joined + b"  ", np.uint8)
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_boundary = (byte_values[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return pieces.dictionary_encode(), np.searchsorted(boundaries, text_starts)


@dataclass(frozen=True)
class _TokenCounter:
    """Count tokens per document. Each task builds its own encoder from the broadcast ``ranks``."""

    ranks: Broadcast

    @cached_property
    def _length_of(self) -> Callable[[str], int]:
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )
        return lru_cache(_PIECE_CACHE_SIZE)(
            lambda piece: len(encoding.encode_ordinary(piece))
        )

    def count(self, chunk: pa.RecordBatch) -> list:
        pieces, bounds = _pretokenize(chunk["text"])
        lengths = np.fromiter(
            map(self._length_of, pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return [
            chunk["doc_id"],
            np.diff(lengths_to_offsets(lengths[pieces.indices.to_numpy()])[bounds]),
        ]


def count_tokens(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the exact ``n_tokens`` per input row, without a shuffle. Null and empty texts count 0."""
    counter = _TokenCounter(
        docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    )
    return map_chunks(
        select_id_and_text(docs), counter.count, "doc_id bigint, n_tokens bigint"
    )
