from __future__ import annotations

import random

import numpy as np
import pytest

from kerbside.llm.language_id import (
    choose_mixture,
    identify_languages,
    train_language_model,
)
from kerbside.operators.staging import create_small_dataframe
from tests.llm.corpus import INTERNAL_COLUMN_NAMES, documents

# Three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["schu", "ber", "ung", "ta"],
    "cc": ["é", "oux", "ien", "lo"],
}


def generate_sentence(language: str, num_words: int) -> str:
    rng = random.Random(num_words)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
        )
        + ". "
    )


def train_model(spark, rows):
    return train_language_model(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zzz qqq"), ("aa", None), ("dd", "123 ..."), ("dd", "")]
    return train_model(
        spark,
        [
            *((language, generate_sentence(language, 500)) for language in SYLLABLES),
            *invalid_rows,
        ],
    )


def predict_languages(spark, model, *texts):
    return identify_languages(
        documents(spark, enumerate(texts), "score", *INTERNAL_COLUMN_NAMES), model
    ).collect()


def test_training_ignores_unlabelled_and_non_alphabetic_rows(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_mixture_proportions(spark, model):
    mixed_text = (
        generate_sentence("aa", 60)
        + generate_sentence("bb", 100)
        + generate_sentence("cc", 40)
    )
    mixed_row, foreign_word_row, uppercase_row = predict_languages(
        spark,
        model,
        mixed_text,
        generate_sentence("aa", 99) + "schuberung",
        "SCHUBERUNG!",
    )
    assert mixed_row.lang_shares == pytest.approx(
        {"aa": 0.3, "bb": 0.5, "cc": 0.2}, abs=0.02
    )
    assert (mixed_row.lang_pred, mixed_row.score) == ("bb", mixed_row.lang_shares["bb"])
    assert foreign_word_row.lang_shares == {"aa": 1.0}
    assert (uppercase_row.lang_pred, uppercase_row.score) == ("bb", 1.0)
    assert all(mixed_row[name] == name for name in INTERNAL_COLUMN_NAMES)


def test_long_text_is_scored_without_truncation(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        generate_sentence("aa", 100_000) + generate_sentence("cc", 300_000),
    )
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.75, abs=0.01),
    )


def test_texts_without_letters_or_in_unknown_scripts(spark, model):
    *non_alphabetic_rows, unknown_script_row = predict_languages(
        spark, model, None, "", " 12 … 😀 ", "λόγος και μύθος " * 20
    )
    assert [
        (row.lang_pred, row.score, row.lang_shares) for row in non_alphabetic_rows
    ] == [("und", 0.0, {})] * 3
    assert unknown_script_row.lang_pred in model.languages
    assert (unknown_script_row.score, unknown_script_row.lang_shares) == (
        0.0,
        {"und": 1.0},
    )
    assert predict_languages(spark, model) == []


def test_tie_breaking_and_empty_model(spark):
    (tied_row,) = predict_languages(
        spark, train_model(spark, [("second", "kalo"), ("first", "kalo")]), "kalo"
    )
    assert (tied_row.lang_pred, tied_row.score) == ("first", 1.0)
    assert [
        row.lang_pred
        for row in predict_languages(spark, train_model(spark, []), "kalo", None)
    ] == ["und", "und"]


def test_penalty_controls_whether_second_language_is_selected():
    likelihoods = np.array([[1.0] * 90 + [0.01] * 10, [0.01] * 90 + [1.0] * 10])
    grid = np.linspace(0, 1, 1001)
    best_weight = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).argmax()
    ]
    assert choose_mixture(likelihoods, penalty=1) == pytest.approx(
        [best_weight, 1 - best_weight], abs=0.002
    )
    assert choose_mixture(likelihoods, penalty=10).tolist() == [1, 0]
