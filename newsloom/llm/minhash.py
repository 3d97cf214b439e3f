"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, ICML 2022)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from newsloom.llm import texts
from newsloom.llm.texts import TokenizedTexts, to_list_array, lengths_to_offsets

# Shingles are hashed into a universe small enough to keep both permutations in memory. Collisions only add candidates.
_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * rows`` from only two permutations.

    The first permutation randomises the positions of a set's elements in the universe. Signature value ``k`` is the
    minimum of the second permutation, circularly shifted by ``k``, over those positions. An element's values for all
    shifts are therefore contiguous in memory.
    """

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, similarity: float, false_negative_rate: float = 1e-9, rows: int = 5
    ) -> CirculantMinHash:
        """Create an instance with enough bands to meet ``false_negative_rate`` for pairs at the threshold."""
        bands = (
            1
            if similarity == 1
            else math.ceil(
                math.log(false_negative_rate) / math.log1p(-(similarity**rows))
            )
        )
        return cls(bands, rows)

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and the circulant permutation. Each task generates them from the seed."""
        rng = np.random.RandomState(self.seed)
        return tuple(
            rng.permutation(2**_UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        length = self.bands * self.rows
        return sliding_window_view(
            np.resize(self.permutations[1], 2**_UNIVERSE_BITS + length), length
        )

    @staticmethod
    def elements(shingles: np.ndarray) -> np.ndarray:
        """Map shingle hashes to indices in the universe."""
        return shingles.view(np.uint64) >> (64 - _UNIVERSE_BITS)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        permuted = self.permutations[0][self.elements(shingles)]
        min_hashes = np.full(self.bands * self.rows, 2**_UNIVERSE_BITS, np.uint32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[permuted[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit LSH bucket. Each band uses its own multipliers."""
        multipliers = np.random.RandomState(self.seed).randint(
            2**64, size=(self.bands, self.rows), dtype=np.uint64
        )
        return (
            ((signatures.reshape(-1, self.bands, self.rows) + 1) * multipliers)
            .sum(axis=2)
            .view(np.int64)
        )


def hash_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts.split(column, texts.SPACED_LOWER)
    text_idx, starts, ends = words.windows(width, short_texts=True)
    for hashes in np.split(
        words.span_hashes(starts, ends),
        np.searchsorted(text_idx, np.arange(1, len(column))),
    ):
        hashes.sort()
        yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def build_shingle_sets(df: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the full set of ``shingles`` for each row."""

    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        shingle_sets = list(hash_shingle_sets(chunk["text"], width))
        return [
            chunk["doc_id"],
            to_list_array(
                lengths_to_offsets([len(s) for s in shingle_sets]),
                np.concatenate(shingle_sets),
            ),
        ]

    return texts.map_chunks(df, shingle_chunk, "doc_id bigint, shingles array<bigint>")


def compute_sketches(df: DataFrame, width: int, minhash: CirculantMinHash) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's 128-bit ``fingerprint`` and LSH ``buckets`` for each row."""

    def sketch_chunk(chunk: pa.RecordBatch) -> list:
        shingle_sets = list(hash_shingle_sets(chunk["text"], width))
        buckets = minhash.buckets(
            np.stack([minhash.signature(shingles) for shingles in shingle_sets])
        )
        return [
            chunk["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            to_list_array(
                np.arange(len(shingle_sets) + 1) * minhash.bands, buckets.ravel()
            ),
        ]

    return texts.map_chunks(df, sketch_chunk, _SKETCH_SCHEMA)
