"""Tests for language identification: error-correcting codes, decoding and held-out accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from newsloom.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, with_clashing_columns

SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeiouäé"
]


def generate_language_text(language, n_words, seed):
    syllables = random.Random(language).sample(SYLLABLES, 14)
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_labelled_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on an imbalanced training set of nine languages, one of which has most of the rows."""
    languages = [*[0] * 600, *range(1, 9)] + [*range(1, 9)] * 25
    rows = [
        (n, generate_language_text(language, 30, n), f"l{language}")
        for n, language in enumerate(languages)
    ]
    rows += [
        (None, generate_language_text(0, 9, 0), "l0"),
        rows[0],
        (-1, None, "empty"),
        (-2, "123", "digits"),
        (-3, "text", None),
    ]
    return fit_language_model(create_labelled_df(spark, rows), per_language=40)


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (200, 20)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codes = build_codebook(n_languages)
    distances = (codes[:, None] != codes[None]).sum(axis=2)
    assert distances[np.triu_indices(n_languages, 1)].min() >= distance


def test_decode_corrects_single_bit_errors():
    codes = build_codebook(4)
    decoder = LanguageModel("abcd", codes, None, np.full(codes.shape, 1 / 7))
    for language, codeword in enumerate(codes):
        one_bit_flipped = codeword * (1 - 2 * np.eye(7))
        assert (decoder.decode(3 * one_bit_flipped).argmax(axis=1) == language).all()


def test_decode_downweights_unreliable_bits():
    codes = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[2.0, -3.0]])
    assert (
        LanguageModel("ab", codes, None, np.full((2, 2), 0.5)).decode(margins).argmax()
        == 1
    )
    assert (
        LanguageModel("ab", codes, None, np.array([[0.9, 0.1]] * 2))
        .decode(margins)
        .argmax()
        == 0
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_language_text(n % 9, 12, 5_000 + n).upper()) for n in range(450)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == tuple(f"l{n}" for n in range(9))
    assert (
        np.mean(
            [
                row.lang_pred == f"l{row.doc_id % 9}" and not row.ambiguous
                for row in predictions
            ]
        )
        > 0.98
    )


def test_scores_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    rows = [
        (
            100,
            f"{generate_language_text(1, 2_000, 1)} {generate_language_text(2, 60_000, 2)}",
        )
    ]
    rows += [
        (
            n,
            f"{generate_language_text(1, 10 * n, 3)} {generate_language_text(2, 400 - 10 * n, 4)}",
        )
        for n in range(41)
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }
    unambiguous_results = [
        (predictions[n].lang_pred, predictions[n].ambiguous) for n in (100, 0, 40)
    ]
    assert unambiguous_results == [("l2", False)] * 2 + [("l1", False)]
    assert any(row.ambiguous for row in predictions.values()) and all(
        0 < row.score <= 1 for row in predictions.values()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, " 12 ?! 😀\n")]
    assert_rows(
        identify_languages(documents(spark, rows), model),
        [(doc_id, "und", 0.0, True) for doc_id, _ in rows],
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_handles_empty_or_single_language_training_set(spark):
    docs = documents(spark, [(1, "é")])
    assert_rows(
        identify_languages(docs, fit_language_model(create_labelled_df(spark, []))),
        [(1, "und", 0.0, True)],
    )
    assert_rows(
        identify_languages(
            docs, fit_language_model(create_labelled_df(spark, [(1, "a", "x")]))
        ),
        [(1, "x", 1.0, False)],
    )
