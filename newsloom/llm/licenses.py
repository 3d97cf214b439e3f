"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block is a paragraph, and its tokens are its word bigrams. A block matches a template if it contains a given
fraction of the template's tokens. Tokens are ordered by ascending corpus frequency, and the prefix, length and
positional filters of PPJoin (Xiao et al., WWW 2008) prune candidate pairs without false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.llm import texts
from newsloom.llm.license_templates import LICENSE_NAMES, TEMPLATES
from newsloom.llm.texts import TokenizedTexts, to_list_array, lengths_to_offsets
from newsloom.storage import materialize

# Templates are broadcast, so their total size is limited.
MAX_TEMPLATE_WORDS = 1_000_000
# Score for a document that mentions a license by name but contains no notice.
MENTION_SCORE = 0.5
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
_SCAN_SCHEMA = """doc_id bigint, n_words bigint,
    mentions array<struct<word: bigint, label: string>>, blocks array<array<int>>"""


class _LicenseCatalogue:
    """Encodes templates as sets of token IDs and license names as word ID sequences, using a small shared vocabulary."""

    def __init__(self, templates: Sequence[tuple[str, str]], names: Mapping[str, str]):
        words = TokenizedTexts.split(
            pa.array([*(text for _, text in templates), *names], pa.string()),
            texts.ALPHANUMERIC,
        )
        phrases = np.split(words.codes.astype(np.int64), words.bounds[1:])[:-1]
        template_phrases = phrases[: len(templates)]
        name_phrases = phrases[len(templates) :]
        if len(words.codes) > MAX_TEMPLATE_WORDS or any(
            len(phrase) < 2 for phrase in template_phrases
        ):
            raise ValueError(
                f"templates need two words each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._vocabulary = words.vocabulary
        self._names = [
            (phrase, label)
            for phrase, label in zip(name_phrases, names.values())
            if len(phrase)
        ]
        template_bigrams = [
            self._pair(phrase[:-1], phrase[1:]) for phrase in template_phrases
        ]
        self._tokens = np.unique(
            np.concatenate([np.zeros(0, np.int64), *template_bigrams])
        )
        self.n_tokens = len(self._tokens)
        self.token_sets = [
            np.searchsorted(self._tokens, np.unique(bigrams))
            for bigrams in template_bigrams
        ]

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self._vocabulary) + second

    def _mentions(
        self, word_ids: np.ndarray, doc_bounds: np.ndarray
    ) -> list[list[tuple[int, str]]]:
        mentions = [[] for _ in doc_bounds[1:]]
        for phrase, label in self._names:
            starts = np.flatnonzero(
                word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
            )
            starts = starts[
                (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            for start, doc_idx in zip(
                starts, np.searchsorted(doc_bounds, starts, "right") - 1
            ):
                if start + len(phrase) <= doc_bounds[doc_idx + 1]:
                    mentions[doc_idx].append((start - doc_bounds[doc_idx], label))
        return mentions

    def _block_tokens(self, word_ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Return the distinct template tokens in each block. Other tokens cannot affect containment and are dropped."""
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        block_idx = np.searchsorted(bounds, starts, "right") - 1
        bigrams = self._pair(word_ids[starts], word_ids[starts + 1])
        is_valid = np.isin(bigrams, self._tokens) & (starts + 1 < bounds[block_idx + 1])
        packed_keys = np.unique(
            block_idx[is_valid] << 32 | np.searchsorted(self._tokens, bigrams[is_valid])
        )
        return to_list_array(
            np.searchsorted(packed_keys >> 32, np.arange(len(bounds))),
            packed_keys.astype(np.int32),
        )

    def scan(self, chunk: pa.RecordBatch) -> list:
        paragraphs = [_BLANK_LINE.split(text) for text in chunk["text"].to_pylist()]
        words = TokenizedTexts.split(
            pa.array([block for doc in paragraphs for block in doc], pa.string()),
            texts.ALPHANUMERIC,
        )
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.codes]
        )
        block_offsets = lengths_to_offsets([len(doc) for doc in paragraphs])
        doc_bounds = words.bounds[block_offsets]
        blocks = to_list_array(
            block_offsets, self._block_tokens(word_ids, words.bounds)
        )
        return [
            chunk["doc_id"],
            np.diff(doc_bounds),
            self._mentions(word_ids, doc_bounds),
            blocks,
        ]


def _rank_tokens_by_frequency(blocks_df: DataFrame, n_tokens: int) -> np.ndarray:
    """Return each template token's rank by ascending frequency. Collects at most ``n_tokens`` counts to the driver."""
    token_counts = (
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(n_tokens, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _containment_join(blocks_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Join blocks to templates sharing at least ``needed`` tokens. ``tokens`` must be sorted ranks on both sides."""
    size = F.size("tokens")
    min_overlap = col("needed")
    prefixes_df = templates_df.select(
        "template",
        "needed",
        explode(F.slice("tokens", 1, size - min_overlap + 1)).alias("token"),
    )
    probes_df = blocks_df.select(
        "row",
        "block",
        size.alias("size"),
        posexplode("tokens").alias("position", "token"),
    )
    prefix_hits_df = probes_df.join(broadcast(prefixes_df), "token").where(
        col("size") >= min_overlap
    )
    # Positional filter: the overlap is at most the prefix hits plus the block's tokens after the last hit.
    max_overlap = count("*") + F.min(col("size") - col("position") - 1)
    candidates_df = prefix_hits_df.groupBy("row", "block", "template").agg(
        (max_overlap >= F.first("needed")).alias("open")
    )
    pairs_df = (
        candidates_df.where("open")
        .join(blocks_df, ["row", "block"])
        .join(broadcast(templates_df.withColumnRenamed("tokens", "wanted")), "template")
    )
    verified_df = pairs_df.withColumn(
        "overlap", F.size(array_intersect("tokens", "wanted"))
    ).where("overlap >= needed")
    return verified_df.select(
        "row",
        "block",
        "label",
        (col("overlap") / F.size("wanted")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``notices``, their sorted ``labels`` and a ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A mention (``word``,
    ``label``) is an exact phrase match of one of ``names``. A notice (``block``, ``label``, ``containment``) is a
    paragraph that contains at least ``threshold`` of a template's tokens. Word and block indices are zero-based. The
    score is the highest containment, ``MENTION_SCORE`` if there are only mentions, and otherwise 0. Texts are read
    once and never shuffled.

    A null or empty text has no words and no matches. Rows are scanned independently, so IDs may be null or duplicated.
    Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    catalogue = _LicenseCatalogue(templates, names)
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    scanned_df = texts.map_chunks(
        texts.select_id_and_text(docs), catalogue.scan, _SCAN_SCHEMA
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id()), "license-tokens"
    )
    blocks_df = scanned_df.select(
        "row", posexplode("blocks").alias("block", "tokens")
    ).where(F.size("tokens") > 0)

    ranks = _rank_tokens_by_frequency(blocks_df, catalogue.n_tokens)
    rank_lookup = from_json(lit(str(ranks.tolist())), "array<int>")
    ranked_blocks_df = blocks_df.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    ranked_templates = pa.table(
        {
            "template": np.arange(len(templates)),
            "label": pa.array([label for label, _ in templates], pa.string()),
            "tokens": pa.array(
                [np.sort(ranks[tokens]) for tokens in catalogue.token_sets],
                pa.list_(pa.int32()),
            ),
            "needed": pa.array(
                [
                    max(1, math.ceil(exact_threshold * len(tokens)))
                    for tokens in catalogue.token_sets
                ],
                pa.int32(),
            ),
        }
    )
    matches_df = _containment_join(
        ranked_blocks_df, docs.sparkSession.createDataFrame(ranked_templates)
    )
    notice = struct("block", "label", "containment")
    notices_df = matches_df.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )

    result_df = scanned_df.join(notices_df, "row", "left").select(
        "doc_id", "n_words", "mentions", "notices"
    )
    result_df = result_df.withColumns(
        {"mentions": sort_array("mentions"), "notices": coalesce("notices", array())}
    )
    labels = sort_array(array_union("mentions.label", "notices.label"))
    fallback_score = when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return result_df.withColumns(
        {
            "labels": labels,
            "score": coalesce(array_max("notices.containment"), fallback_score),
        }
    )
