"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalised text.

An entry is a word, a phrase, or a stem with a trailing ``*``. The weights of a text's matches are summed,
normalised by text length and passed through a logistic function. A small English lexicon is built in; labelled
documents can be used to extend it to any language and fit its weights.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from newsloom.llm.folding import ALTERNATE_SUBSTITUTIONS, TextNormalizer, to_skeleton
from newsloom.llm.texts import select_id_and_text, map_chunks
from newsloom.storage import materialize_with_metrics

# Insults and profanity, grouped by severity.
SEVERE_TERMS = (
    "asshole*",
    "bitch*",
    "fuck*",
    "go die",
    "kill yourself",
    "motherfuck*",
    "piece of shit",
    "scumbag*",
)
INSULTS = (
    "bastard",
    "dumbass",
    "idiot*",
    "imbecile*",
    "loser",
    "losers",
    "moron",
    "morons",
    "scum",
    "shut up",
)
RUDE_TERMS = (
    "clown",
    "disgusting",
    "dumb",
    "hate you",
    "jerk",
    "pathetic",
    "shit",
    "stupid",
    "trash",
    "worthless",
)
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)

REJECT_THRESHOLD = 0.7
# Each hit is scaled by 1 / (1 + n_words / _SMOOTHING_WORDS), which bounds the hit density of very short texts.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(3, 11)
_MIN_EVIDENCE = 10
_MIN_LIFT = 8
_FIT_STEPS = 400
# L1 penalty on deviation from the prior weights. Prevents learning an entry from a single mislabelled document.
_PRIOR_STRENGTH = 0.1


def _default_weights() -> dict[str, float]:
    return (
        dict.fromkeys(SEVERE_TERMS, 8.0)
        | dict.fromkeys(INSULTS, 6.0)
        | dict.fromkeys(RUDE_TERMS, 4.5)
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, exception phrases that suppress hits, and a bias (the log-odds of a text with no hits)."""

    weights: Mapping[str, float] = field(default_factory=_default_weights)
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0


class _LexiconMatcher:
    """Match a lexicon's entries and exceptions with a single automaton. Spaces in patterns mark word boundaries.

    Candidates are matched by skeleton, then verified per character: "1" can match "i" or "l", but "i" never
    matches "l".
    """

    def __init__(self, lexicon: Lexicon):
        self._folder = TextNormalizer()
        self._second_folder = TextNormalizer(ALTERNATE_SUBSTITUTIONS)
        patterns_by_skeleton = defaultdict(dict)
        for entry_id, phrase in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            normalized, n_words = self._folder.fold(phrase)
            if n_words:
                pattern = normalized[:-1] if phrase.endswith("*") else normalized
                patterns_by_skeleton[to_skeleton(pattern)][pattern] = entry_id
        self._automaton = ahocorasick.Automaton()
        for skeleton, patterns in patterns_by_skeleton.items():
            self._automaton.add_word(skeleton, patterns)
        self._automaton.make_automaton()

    def _occurrences(
        self, text: str, normalized: str
    ) -> Iterator[tuple[int | None, range]]:
        """Yield each match's entry index (None for an exception) and its span in ``normalized``.

        The alternate normalisation is computed lazily because few texts need it.
        """
        alternate = None
        for last_index, patterns in self._automaton.iter(to_skeleton(normalized)):
            for pattern, entry_id in patterns.items():
                start, end = last_index + 1 - len(pattern), last_index + 1
                if normalized[start:end] != pattern:
                    alternate = alternate or self._second_folder.fold(text)[0]
                    if any(
                        char not in (normalized[i], alternate[i])
                        for i, char in enumerate(pattern, start)
                    ):
                        continue
                yield entry_id, range(start, end)

    def hits(self, text: str) -> tuple[int, Counter]:
        """Return the word count and the number of hits per entry, excluding hits inside exception phrases."""
        normalized, n_words = self._folder.fold(text)
        matches = (
            list(self._occurrences(text, normalized)) if len(self._automaton) else []
        )
        exempt_offsets = {
            i for entry_id, span in matches if entry_id is None for i in span
        }
        return n_words, Counter(
            entry_id
            for entry_id, span in matches
            if not exempt_offsets.issuperset(span)
        )


def _hit_density(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return counts / (1 + n_words / _SMOOTHING_WORDS)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hits`` per entry and a ``score`` from 0 to 1 for each row, without a shuffle.

    The score depends only on the text. Null or empty text has no hits and gets the minimum score. IDs may be null or
    duplicated. Empty input returns an empty result.
    """
    entries = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_chunk(chunk: pa.RecordBatch) -> list:
        n_words, hits = zip(
            *map(_LexiconMatcher(lexicon).hits, chunk["text"].to_pylist())
        )
        totals = np.array(
            [
                sum(weights[i] * count for i, count in doc_hits.items())
                for doc_hits in hits
            ]
        )
        term_hits = [
            [(entries[i], count) for i, count in doc_hits.items()] for doc_hits in hits
        ]
        return [
            chunk["doc_id"],
            n_words,
            term_hits,
            _logistic(lexicon.bias + _hit_density(totals, np.array(n_words))),
        ]

    return map_chunks(
        select_id_and_text(docs),
        score_chunk,
        "doc_id bigint, n_words bigint, hits map<string, bigint>, score double",
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample up to ``per_class`` labels per class by ID hash and return the distinct ``(text, toxic)`` rows."""
    labels = labels.select(
        col("doc_id").cast("bigint"), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    id_hash = xxhash64("doc_id")
    toxic, clean = (
        labels.where(condition).orderBy(id_hash).limit(per_class)
        for condition in ("toxic", "not toxic")
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(toxic.union(clean)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )


def _count_words(chunk: pa.RecordBatch) -> list:
    """Compute each word's document frequency in the chunk, separately for toxic and clean documents."""
    normalizer = TextNormalizer()
    toxic_counts = Counter()
    clean_counts = Counter()
    for text, is_toxic in zip(chunk["text"].to_pylist(), chunk["toxic"].to_pylist()):
        (toxic_counts if is_toxic else clean_counts).update(
            set(normalizer.fold(text)[0].split())
        )
    words = list(toxic_counts.keys() | clean_counts.keys())
    return [
        words,
        *(
            [counts.get(word, 0) for word in words]
            for counts in (toxic_counts, clean_counts)
        ),
    ]


def _select_candidate_terms(
    examples: DataFrame, toxic_share: float, limit: int
) -> list[str]:
    """Select the words and stems most significantly associated with toxic documents, by log-likelihood ratio."""
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    words = (
        map_chunks(examples, _count_words, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(*sums)
    )
    stems = (
        when(length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    )
    entries = words.select(
        explode(array("word", *stems)).alias("entry"), "toxic", "clean"
    ).dropna()
    toxic = col("toxic")
    clean = col("clean") + 1e-9
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / toxic_share) + clean * log(
        clean / (toxic + clean) / (1 - toxic_share)
    )
    is_candidate = (llr >= _MIN_EVIDENCE) & (
        toxic / toxic_share >= _MIN_LIFT * clean / (1 - toxic_share)
    )
    ranked = (
        entries.groupBy("entry")
        .agg(*sums)
        .where(is_candidate)
        .orderBy(desc(llr), "entry")
    )
    support = {row.entry: row.toxic for row in ranked.take(limit)}
    # Prune stems with the same support as a longer stem or a full word: they can only add false positives.
    redundant = {
        (f"{entry[:n]}*", count)
        for entry, count in support.items()
        for n in _STEM_LENGTHS
        if entry[n:] != "*"
    }
    return [
        entry for entry, count in support.items() if (entry, count) not in redundant
    ]


def _collect_hits(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    def match_chunk(chunk: pa.RecordBatch) -> list:
        n_words, hits = zip(
            *map(_LexiconMatcher(lexicon).hits, chunk["text"].to_pylist())
        )
        return [
            chunk["toxic"],
            n_words,
            [list(counts) for counts in hits],
            [list(counts.values()) for counts in hits],
        ]

    return map_chunks(
        examples,
        match_chunk,
        "toxic boolean, n_words bigint, entries array<int>, counts array<int>",
    ).toArrow()


def _fit_weights(hits: pa.Table, prior: Lexicon) -> np.ndarray:
    """Fit a non-negative logistic regression with projected AdaGrad, regularised towards the ``prior`` weights."""
    row_ids = pc.list_parent_indices(hits["entries"]).to_numpy()
    entry_ids = pc.list_flatten(hits["entries"]).to_numpy()
    density = _hit_density(
        pc.list_flatten(hits["counts"]).to_numpy(), hits["n_words"].to_numpy()[row_ids]
    )
    labels = hits["toxic"].to_numpy()
    prior_weights = np.array(list(prior.weights.values()), float)
    weights = prior_weights.copy()
    squared_grad_sum = np.full(len(prior_weights), 1e-2)
    for _ in range(_FIT_STEPS):
        errors = (
            _logistic(
                prior.bias
                + np.bincount(row_ids, weights[entry_ids] * density, len(labels))
            )
            - labels
        )
        penalty_grad = np.where(
            weights >= prior_weights, _PRIOR_STRENGTH, -_PRIOR_STRENGTH
        )
        gradient = (
            np.bincount(entry_ids, errors[row_ids] * density, len(prior_weights))
            + penalty_grad
        )
        squared_grad_sum += gradient**2
        weights = np.maximum(weights - gradient / np.sqrt(squared_grad_sum), 0)
    return weights


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    per_class: int = 10_000,
    max_entries: int = 2_000,
) -> Lexicon:
    """Extend ``seed`` by up to ``max_entries`` words and stems, and fit all weights to ``labels`` (``doc_id, toxic``).

    Training uses the full text of up to ``per_class`` documents per class, deduplicated. Labels that are null or
    match no document are ignored. If either class has no examples, ``seed`` is returned unchanged.
    """
    metrics = {"n_toxic": count_if("toxic"), "n_clean": count_if(~col("toxic"))}
    examples, counts = materialize_with_metrics(
        _sample_examples(docs, labels, per_class), "toxicity-examples", **metrics
    )
    if not (counts["n_toxic"] and counts["n_clean"]):
        return seed
    candidates = _select_candidate_terms(
        examples,
        counts["n_toxic"] / (counts["n_toxic"] + counts["n_clean"]),
        max_entries,
    )
    prior = replace(seed, weights=dict.fromkeys(candidates, 0.0) | dict(seed.weights))
    weights = _fit_weights(_collect_hits(examples, prior), prior).round(3)
    return replace(
        seed,
        weights={
            entry: weight
            for entry, weight in zip(prior.weights, weights.tolist())
            if weight
        },
    )
