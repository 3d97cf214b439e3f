"""A positional inverted index over a corpus, with phrase and proximity search.

The index is a document-partitioned table. A *segment* is a few megabytes of consecutive documents whose words share
one position space, and each row holds the posting list of one term in one segment. Building the index needs no
shuffle, and even the most frequent term's posting list is bounded by the segment size. Each segment also has a
directory row, with a null term, that lists its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from newsloom.llm import texts
from newsloom.llm.texts import TokenizedTexts, to_list_array, lengths_to_offsets
from newsloom.storage import new_scratch_path

SEGMENT_BYTES = 4 * 2**20
# Test sets are searched in blocks of about this many bytes of text, and broadcast only if they fit in a single block.
ITEM_BLOCK_BYTES = 2**20
_CANDIDATES_AT_ONCE = 2**19

_POSTINGS = "segment bigint, term string, positions array<int>, doc_ids array<bigint>"
_MATCHES = (
    "doc_id bigint, item_id string, start_word bigint, end_word bigint, gaps bigint"
)


def _build_postings(chunk: pa.RecordBatch) -> list:
    words = TokenizedTexts.split(chunk["text"], texts.ALPHANUMERIC)
    n_terms = len(words.vocabulary)
    sorted_postings = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    lengths = np.append(np.bincount(words.codes), len(words.bounds))
    return [
        np.full(n_terms + 1, chunk["row"][0].as_py()),
        pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.nulls(1, pa.string())]
        ),
        to_list_array(
            lengths_to_offsets(lengths),
            np.append(sorted_postings, words.bounds).astype(np.int32),
        ),
        to_list_array(
            np.append(np.zeros(n_terms + 1, int), len(chunk)), chunk["doc_id"]
        ),
    ]


def _extract_item_terms(chunk: pa.RecordBatch) -> list:
    words = TokenizedTexts.split(chunk["text"], texts.ALPHANUMERIC)
    return [
        np.repeat(chunk["block"].to_numpy(), words.counts),
        words.vocabulary.take(words.codes),
    ]


class _Segment:
    """One segment's posting lists for the terms in a block of items."""

    def __init__(self, rows: pa.Table):
        directory = rows.filter(rows["term"].is_null())
        postings = rows.filter(rows["term"].is_valid())
        self.doc_ids = pc.list_flatten(directory["doc_ids"])
        self.bounds = pc.list_flatten(directory["positions"]).to_numpy()
        self._terms = postings["term"].combine_chunks().cast(pa.large_string())
        # Append an empty posting list, shared by all terms missing from the segment.
        self.sizes = np.append(
            pc.list_value_length(postings["positions"]).to_numpy(), 0
        )
        self._offsets = lengths_to_offsets(self.sizes)
        self._positions = (
            pc.list_flatten(postings["positions"]).to_numpy().astype(np.int64)
        )
        keys = np.repeat(np.arange(len(self.sizes)) << 32, self.sizes) + self._positions
        self._keys = np.concatenate([[-(2**32)], keys, [len(self.sizes) << 32]])

    def list_numbers(self, words: TokenizedTexts) -> np.ndarray:
        term_ids = pc.index_in(words.vocabulary, self._terms).fill_null(
            len(self._terms)
        )
        return term_ids.to_numpy().astype(np.int64)[words.codes]

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the first posting at or after each position, or a value far past the segment end if there is none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the last posting at or before each position, or a large negative value if there is none."""
        return self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions, "right") - 1
        ] - (term_ids << 32)

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings of each phrase's rarest term that align with all other terms, checked rarest first."""
        by_rarity = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        phrase_idx, posting_idx = texts.expand_runs(self.sizes[rarest])
        anchors = self._positions[self._offsets[rarest][phrase_idx] + posting_idx]
        for offsets in by_rarity.T[1:]:
            shift = (offsets - by_rarity[:, 0])[phrase_idx]
            earliest = anchors + shift - slop * (shift < 0)
            is_aligned = (
                self._next(phrases[phrase_idx, offsets[phrase_idx]], earliest)
                <= earliest + slop
            )
            phrase_idx = phrase_idx[is_aligned]
            anchors = anchors[is_aligned]
        return phrase_idx, by_rarity[phrase_idx, 0], anchors

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, start and end of the shortest match around each anchor, if within ``slop``."""
        width = phrases.shape[1]
        segment_end = self.bounds[-1]
        phrase_idx, anchor_offsets, anchors = self._intersect(phrases, slop)
        first, last = anchors.copy(), anchors.copy()
        for offset in range(width):
            later = offset > anchor_offsets
            last[later] = np.minimum(
                self._next(phrases[phrase_idx[later], offset], last[later] + 1),
                segment_end,
            )
        for offset in reversed(range(width)):
            earlier = offset < anchor_offsets
            first[earlier] = np.maximum(
                self._previous(
                    phrases[phrase_idx[earlier], offset], first[earlier] - 1
                ),
                -1,
            )
        is_match = (last - first < width + slop) & (
            self.document_at(first) == self.document_at(last)
        )
        return phrase_idx[is_match], first[is_match], last[is_match] + 1


def _search_segment(
    segment: _Segment, items: pa.Table, width: int, slop: int
) -> Iterator[list]:
    """Yield match columns for bounded batches of candidates, merging an item's adjacent windows into one span."""
    words = TokenizedTexts.split(items["text"], texts.ALPHANUMERIC)
    term_ids = segment.list_numbers(words)
    window_items, window_starts, window_ends = words.windows(width, short_texts=True)
    for length in np.unique(window_ends - window_starts):
        mask = window_ends - window_starts == length
        phrase_items = window_items[mask]
        phrases = term_ids[window_starts[mask, None] + np.arange(length)]
        for batch in texts.slice_by_budget(
            segment.sizes[phrases].min(axis=1), _CANDIDATES_AT_ONCE
        ):
            phrase_idx, starts, ends = segment.occurrences(phrases[batch], slop)
            item_idx = phrase_items[batch][phrase_idx]
            gaps = ends - starts - length
            doc_idx = segment.document_at(starts)
            group_keys = (item_idx * (slop + 1) + gaps) * len(segment.bounds) + doc_idx
            order = np.lexsort((starts, group_keys))
            first, last = (
                order[idx]
                for idx in texts.merge_spans(
                    starts[order], ends[order], group_keys[order]
                )
            )
            doc_starts = segment.bounds[doc_idx[first]]
            ids = segment.doc_ids.take(doc_idx[first]), items["item_id"].take(
                item_idx[first]
            )
            yield [
                *ids,
                starts[first] - doc_starts,
                ends[last] - doc_starts,
                gaps[first],
            ]


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word of every row into a new Parquet table at ``path``, by default in shared scratch space.

        Null and empty texts have no words. IDs are stored as is, including nulls and duplicates. Empty input is valid.
        """
        path = path or new_scratch_path(docs.sparkSession, "postings")
        rows = texts.select_id_and_text(
            docs, monotonically_increasing_id().alias("row")
        )
        postings = texts.map_chunks(rows, _build_postings, _POSTINGS, SEGMENT_BYTES)
        postings.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an index written by :meth:`build`, to check more test sets without rescanning the corpus."""
        return cls(spark.read.schema(_POSTINGS).parquet(path))

    def _directories(self) -> DataFrame:
        return self.postings.where(col("term").isNull())

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row."""
        bounds = col("positions")
        doc_lengths = transform(
            "doc_ids",
            lambda doc_id, i: struct(
                doc_id, (bounds[i + 1] - bounds[i]).cast("bigint")
            ),
        )
        return self._directories().select(
            inline(doc_lengths).alias("doc_id", "n_words")
        )

    def search(self, items: DataFrame, width: int, slop: int = 0) -> DataFrame:
        """Find the word windows of ``items`` (``item_id``, ``text``) in the index.

        Returns ``doc_id, item_id, start_word, end_word, gaps``, with ``item_id`` cast to a string.

        A window is ``width`` consecutive words of an item, or the whole item if it is shorter; an item without words
        has no windows. A window matches where its words appear in order with at most ``slop`` intervening words.
        ``gaps`` counts the intervening words, so it is 0 for an exact phrase match. Spans are zero-based, half-open
        word ranges and may overlap; one span may cover several overlapping windows.
        """
        if width < 1 or slop < 0:
            raise ValueError("width must be positive and slop must not be negative")
        n_blocks = texts.count_text_bytes(items) // ITEM_BLOCK_BYTES + 1
        maybe_broadcast = broadcast if n_blocks == 1 else lambda df: df
        block = (
            pmod(xxhash64("item_id", "text"), lit(n_blocks)).cast("int").alias("block")
        )
        items = items.where(F.length("text") > 0).select(
            block, col("item_id").cast("string"), make_valid_utf8("text").alias("text")
        )
        terms = texts.map_chunks(
            items, _extract_item_terms, "block int, term string"
        ).distinct()
        all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
        directories = self._directories().withColumn("block", all_blocks)
        block_postings = self.postings.join(maybe_broadcast(terms), "term").unionByName(
            directories
        )
        segment_blocks = directories.select(
            col("segment").alias("visited"), col("block").alias("visitor")
        )
        segment_items = segment_blocks.join(
            maybe_broadcast(items.withColumnRenamed("block", "visitor")), "visitor"
        )
        schema = texts.arrow_schema(_MATCHES)

        def search_group(rows: pa.Table, block_items: pa.Table) -> pa.Table:
            matches = _search_segment(_Segment(rows), block_items, width, slop)
            return pa.concat_tables(
                [
                    schema.empty_table(),
                    *(pa.table(columns, schema=schema) for columns in matches),
                ]
            )

        cogrouped = block_postings.groupBy("segment", "block").cogroup(
            segment_items.groupBy("visited", "visitor")
        )
        return cogrouped.applyInArrow(search_group, _MATCHES)
