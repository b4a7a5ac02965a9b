"""Identify a document's languages and estimate their proportions (based on Lui, Lau and Baldwin, 2014).

Each word is modelled as coming from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates the mixture proportions, and languages are added greedily as long as each improves
the log-likelihood by more than a penalty. A background component with a uniform n-gram distribution accounts for
text that resembles no trained language.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.batches import (
    WorkerLocal,
    compute_arrow_columns,
    lengths_to_offsets,
    iter_text_slices,
)
from kerbside.llm.documents import text_or_empty

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Limits the size of the broadcast model, which takes half a megabyte per language.
_MAX_LANGUAGES = 256
# The probability mass reserved for a language's unseen n-grams.
_SMOOTHING = 0.02
# Caps the evidence, in nats, that a single word of any length can contribute against a language.
_MAX_LOG_ODDS = 12.0
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100

_RESULT_SCHEMA = "lang_pred string, score double, lang_shares map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios for each language and hashed n-gram, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(
    docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled texts, with up to 256 labels.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    labels = sorted(
        lang for (lang,) in labelled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(labels) > _MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {_MAX_LANGUAGES} languages")
    lowercase_table = WorkerLocal(docs.sparkSession, _build_lowercase_table)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), _NUM_BUCKETS + 1), np.int64)
        for batch in iter_text_slices(batches):
            for lang in batch["lang"].unique().to_pylist():
                codes, _ = _encode_letters(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    lowercase_table.get(),
                )
                for ngrams in _hash_ngrams(codes):
                    counts[labels.index(lang)] += np.bincount(
                        ngrams, minlength=_NUM_BUCKETS + 1
                    )
        observed = np.nonzero(counts[:, :_NUM_BUCKETS])
        yield pa.record_batch([*observed, counts[observed]], ["label", "gram", "count"])

    task_counts = labelled.mapInArrow(
        count_ngrams, "label bigint, gram bigint, count bigint"
    )
    label, ngram, count = (
        column.to_numpy()
        for column in task_counts.groupBy("label", "gram").sum("count").toArrow()
    )
    trained_labels, row = np.unique(label, return_inverse=True)
    log_odds = np.full(
        (len(trained_labels), _NUM_BUCKETS + 1), math.log(_SMOOTHING), np.float32
    )
    log_odds[row, ngram] = np.log(
        _SMOOTHING
        + (1 - _SMOOTHING) * _NUM_BUCKETS * count / np.bincount(row, count)[row]
    )
    log_odds[:, _NUM_BUCKETS] = 0
    return LanguageModel(tuple(labels[i] for i in trained_labels), log_odds)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 4.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_shares`` (word share per selected language), ``lang_pred`` (top language) and ``score`` (its share).

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count. Words that
    match no trained language are listed under ``und``; if there are only such words, ``lang_pred`` is the most likely
    trained language and ``score`` is 0. Ties go to the language that sorts first. A text that is null or has no
    letters, or any text if the model is empty, is ``und`` with a score of 0 and no shares. No shuffle is required.
    """
    lowercase_table = WorkerLocal(docs.sparkSession, _build_lowercase_table)
    log_odds = docs.sparkSession.sparkContext.broadcast(model.log_odds)
    labels = (*model.languages, UNDETERMINED)

    def predict_doc(
        likelihoods: np.ndarray,
    ) -> tuple[str, float, list[tuple[str, float]]]:
        if not likelihoods[:-1].size:
            return UNDETERMINED, 0.0, []
        shares = choose_mixture(likelihoods, penalty)
        best = (
            shares[:-1].argmax()
            if shares[:-1].any()
            else np.log(likelihoods[:-1]).sum(axis=1).argmax()
        )
        lang_shares: dict[str, float] = {}
        for i in np.flatnonzero(shares):
            lang_shares[labels[i]] = lang_shares.get(labels[i], 0.0) + shares[i]
        return labels[best], min(shares[best], 1.0), list(lang_shares.items())

    def predict_batch(texts: pa.Array) -> list:
        likelihoods, offsets = _compute_word_likelihoods(
            *_encode_letters(texts, lowercase_table.get()), log_odds.value
        )
        return list(
            zip(
                *(
                    predict_doc(likelihoods[:, start:stop])
                    for start, stop in pairwise(offsets)
                ),
                strict=True,
            )
        )

    return docs.withColumns(
        compute_arrow_columns(
            predict_batch,
            [text_or_empty(text_col)],
            _RESULT_SCHEMA,
            (4 << 20) // len(labels),
        )
    )


def choose_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Select mixture components from their per-word likelihoods and return their proportions, 0 if not selected."""
    min_gain = penalty * math.log1p(likelihoods.shape[1])
    component_log_liks = np.log(likelihoods).sum(axis=1)
    selected = [component_log_liks.argmax()]
    shares = np.ones(1)
    log_lik = component_log_liks.max()
    unrestricted_shares, upper_bound = _fit_mixture_em(likelihoods)
    for candidate in np.argsort(-unrestricted_shares, kind="stable"):
        if candidate not in selected and upper_bound - log_lik > min_gain:
            new_shares, new_log_lik = _fit_mixture_em(
                likelihoods[[*selected, candidate]]
            )
            if new_log_lik - log_lik > min_gain:
                selected = [*selected, candidate]
                shares = new_shares
                log_lik = new_log_lik
    return np.bincount(selected, shares, len(likelihoods))


def _fit_mixture_em(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture proportions by expectation-maximisation and return them with their log-likelihood."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        previous = shares
        shares = (
            shares * (likelihoods @ (1 / (shares @ likelihoods))) / likelihoods.shape[1]
        )
        if (shares - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return shares, np.log(shares @ likelihoods).sum()


def _compute_word_likelihoods(
    codes: np.ndarray, offsets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's likelihood under each language, relative to its maximum, and the per-text word offsets.

    The last row of likelihoods is the uniform background component.
    """
    starts = np.flatnonzero((codes > 0) & (np.roll(codes, 1) == 0))
    log_liks = np.zeros((len(log_odds) + 1, len(starts)))
    ngrams = list(_hash_ngrams(codes))
    for language, odds in enumerate(log_odds if len(starts) else []):
        log_liks[language] = (
            np.add.reduceat(sum(map(odds.take, ngrams)), starts) / _MAX_NGRAM_LENGTH
        )
    log_liks -= log_liks.max(axis=0)
    return np.exp(log_liks.clip(-_MAX_LOG_ODDS), out=log_liks), np.searchsorted(
        starts, offsets
    )


def _encode_letters(
    texts: pa.Array, lowercase_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated lower-case code points, with 0 for non-letters and after each text, and the text offsets."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return lowercase_table.take(code_points), lengths_to_offsets(
        [len(string) + 1 for string in strings]
    )


def _hash_ngrams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of the n-grams ending at each letter or just after a word.

    Other positions get the sentinel ``_NUM_BUCKETS``. An n-gram is truncated at the start of its word.
    """
    follows_letter = np.roll(codes, 1) > 0
    outside_word = (codes == 0) & ~follows_letter
    hashes = np.zeros_like(codes)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes, 1) * follows_letter + codes + np.uint32(length << 21)
        ) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        yield np.where(outside_word, _NUM_BUCKETS, hashes >> 32 - _BUCKET_BITS).astype(
            np.intp
        )


def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lower-case form, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint32,
    )
