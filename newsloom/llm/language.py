"""Identify languages with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1, and each bit has a logistic classifier on hashed n-grams. A text is
decoded to the codeword with the lowest loss, with each bit weighted by its accuracy on that language
(loss-weighted decoding; Escalera, Pujol and Radeva, TPAMI 2010). The redundancy tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    xxhash64,
)

from newsloom.llm.texts import to_list_array, select_id_and_text, map_chunks
from newsloom.operators.ordering import top_k_per_group
from newsloom.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 4
_EXHAUSTIVE_CODE_LANGUAGES = 6
_EXAMPLES_PER_SHARD = 1_000
_EPOCHS = 4
_LEARNING_RATE = 0.5
_MAX_SNIPPET_LENGTH = 80
_LETTER_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


def build_codebook(n_languages: int) -> np.ndarray:
    """Return one codeword per row: an exhaustive code for few languages, otherwise the best-separated random code."""
    if n_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = [(1, *rest) for rest in product((-1, 1), repeat=n_languages - 1)]
        return np.array(splits[:-1] or splits, float).T
    codes = np.random.RandomState(0).choice(
        (-1.0, 1.0), (20, n_languages, math.ceil(10 * math.log2(n_languages)))
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the text's letters and word breaks as a sparse unit vector.

    The result is ``(indices, values)``, where each value is the square root of a relative frequency.
    """
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTER_BYTE_TABLE), np.uint8
    ).astype(np.uint32)
    ngrams, hashes = letters, []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes.append(
            (ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)).astype(np.uint16)
        )
        ngrams = ngrams[:-1] << 8 | letters[length:]
    sorted_hashes = np.sort(np.concatenate(hashes), kind="stable")
    run_ends = np.append(
        np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1]), len(sorted_hashes) - 1
    )
    return sorted_hashes[run_ends].astype(np.intp), np.sqrt(
        np.diff(run_ends, prepend=-1) / len(sorted_hashes)
    )


def _compute_margins(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    return np.array(
        [
            values @ weights.take(features, axis=0)
            for features, values in map(ngram_features, texts)
        ]
    )


def _train_bit_classifiers(texts: Sequence[str], targets: np.ndarray) -> np.ndarray:
    """Train all bit classifiers at once with AdaGrad, adding random snippets so that short texts are covered too."""
    weights = np.zeros((2**_FEATURE_BITS, targets.shape[1]))
    squared_grad_sum = np.full_like(weights, 1e-3)
    rng = np.random.RandomState(0)
    for row in np.concatenate([rng.permutation(len(texts)) for _ in range(_EPOCHS)]):
        length = rng.randint(_MAX_SNIPPET_LENGTH // 8, _MAX_SNIPPET_LENGTH)
        start = rng.randint(max(len(texts[row]) - length, 1))
        for features, values in map(
            ngram_features, (texts[row], texts[row][start : start + length])
        ):
            error_prob = 0.5 - 0.5 * np.tanh(
                targets[row] * (values @ weights[features]) / 2
            )
            neg_grad = np.outer(values, targets[row] * error_prob)
            squared_grad_sum[features] += neg_grad**2
            weights[features] += (
                _LEARNING_RATE * neg_grad / np.sqrt(squared_grad_sum[features])
            )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codes`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape (features, bits).
    """

    languages: Sequence[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities. The nearest codeword scores highest."""
        pos_weights = self.reliability * (self.codes > 0)
        neg_weights = self.reliability * (self.codes < 0)
        distances = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # The bits are redundant, so scale by log2(n_languages), the information needed to identify one language.
        scores = np.exp(
            math.log2(len(self.codes))
            * (distances.min(axis=1, keepdims=True) - distances)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def _stratified_sample(
    labelled_df: DataFrame, lang_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Downsample each language by hash before ranking, so that only the sampled texts are shuffled."""
    sample_key = pmod(xxhash64("doc_id", "text"), lit(2**40)) / 2**40
    rates = map_from_arrays(
        lit(list(lang_counts)),
        lit([1.2 * per_language / n for n in lang_counts.values()]),
    )
    return top_k_per_group(
        labelled_df.where(sample_key < rates[col("lang")]),
        ["lang"],
        [sample_key],
        per_language,
    )


def _fit_weights(
    sample_df: DataFrame, codewords: dict[str, np.ndarray], n_shards: int
) -> np.ndarray:
    """Train on shards stratified by language and average their weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lang", "ascending"), ("rank", "ascending")])
        targets = np.array([codewords[lang] for lang in shard["lang"].to_pylist()])
        weights = _train_bit_classifiers(shard["text"].to_pylist(), targets).ravel()
        return pa.table(
            {
                "cell": np.flatnonzero(weights),
                "weight": weights[weights != 0] / n_shards,
            }
        )

    sharded_df = sample_df.withColumn("shard", col("rank") % n_shards).repartitionById(
        n_shards, "shard"
    )
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, weight double"
    )
    avg_weights = (
        shard_weights_df.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(
        (2**_FEATURE_BITS, len(next(iter(codewords.values())))), np.float32
    )
    weights.flat[avg_weights["cell"].to_numpy()] = avg_weights["weight"].to_numpy()
    return weights


def _fit_reliability(
    sample_df: DataFrame, codewords: dict[str, np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Return each bit's accuracy on each language, Laplace-smoothed and normalised to sum to 1 per language."""

    def evaluate_bits(chunk: pa.RecordBatch) -> list:
        targets = np.array([codewords[lang] for lang in chunk["lang"].to_pylist()])
        is_correct = _compute_margins(chunk["text"].to_pylist(), weights) * targets > 0
        return [
            chunk["lang"],
            to_list_array(
                np.arange(len(chunk) + 1) * is_correct.shape[1], is_correct.ravel()
            ),
        ]

    bits_df = map_chunks(
        sample_df, evaluate_bits, "lang string, bits array<boolean>"
    ).select("lang", posexplode("bits"))
    accuracy_rows = (
        bits_df.groupBy("lang", "pos")
        .agg((count_if("col") + 1) / (F.count("*") + 2))
        .collect()
    )
    accuracy = np.array([rate for _, _, rate in sorted(accuracy_rows)]).reshape(
        len(codewords), -1
    )
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, per_language: int = 1_000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``per_language`` whole documents per language.

    Rows with a null language or no letters are ignored. If no rows remain, the model classifies every text as
    undetermined. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = select_id_and_text(docs, col("lang").cast("string"))
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} distinct values")
    if not lang_counts:
        return LanguageModel(
            (),
            np.ones((1, 1)),
            np.zeros((2**_FEATURE_BITS, 1), np.float32),
            np.ones((1, 1)),
        )
    codes = build_codebook(len(lang_counts))
    codewords = dict(zip(lang_counts, codes))
    sample_df = materialize(
        _stratified_sample(labelled_df, lang_counts, per_language), "language-sample"
    )
    sample_sizes = [min(count, per_language) for count in lang_counts.values()]
    weights = _fit_weights(
        sample_df,
        codewords,
        min(math.ceil(sum(sample_sizes) / _EXAMPLES_PER_SHARD), max(sample_sizes)),
    )
    return LanguageModel(
        tuple(lang_counts),
        codes,
        weights,
        _fit_reliability(sample_df, codewords, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` for each row, without a shuffle.

    Predictions use only the text. A row is ambiguous if its top two scores differ by less than ``min_score_gap``; ties
    go to the first language in sorted order. A text that is null or has no letters is ``und``, with score 0, and
    ambiguous. IDs may be null or duplicated. Empty input returns an empty result.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist()
        is_classifiable = np.array(
            [any(map(str.isalpha, text)) for text in texts]
        ) & bool(model.languages)
        probs = (
            model.decode(_compute_margins(texts, model.weights))
            * is_classifiable[:, None]
        )
        second_score, top_score = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        predictions = labels[np.where(is_classifiable, probs.argmax(axis=1), -1)]
        return [
            chunk["doc_id"],
            predictions,
            top_score,
            top_score - second_score < min_score_gap,
        ]

    return map_chunks(
        select_id_and_text(docs),
        predict,
        "doc_id bigint, lang_pred string, score double, ambiguous boolean",
    )
