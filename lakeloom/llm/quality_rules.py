"""Quality filtering by rule voting, so that a false positive from a single rule does not drop a document."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import map_texts, named, store, with_derived_columns
from lakeloom.llm.label_model import LabelModel, LabelingFunction, fit_label_model
from lakeloom.llm.words import hash_ngrams, hash_words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_PUNCTUATION = string.punctuation.encode()
_NON_LETTERS = _PUNCTUATION + string.digits.encode()
_CAPITALS = string.ascii_uppercase.encode()


class QualitySignals(NamedTuple):
    """Per-text counts. Character classes are ASCII; non-ASCII characters count as lowercase letters."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by 8-grams that occur more than once
    n_lines: int  # non-blank lines
    n_capitals: int
    n_non_letters: int  # digits and punctuation
    n_letterless_words: int
    n_words_without_lower: int  # words without a lowercase letter
    n_echo_words: int  # words identical to the previous word
    n_repeat_pairs: int  # bigrams that duplicate an earlier bigram


# The rules overlap on purpose: the label model learns from their agreement.
QUALITY_RULES = (
    LabelingFunction("few_words", "n_words", None, good=50, bad=MIN_WORDS),
    LabelingFunction("long_words", "word_chars", "n_words", good=7, bad=10),
    LabelingFunction("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    LabelingFunction("non_letters", "n_non_letters", "word_chars", good=0.08, bad=0.25),
    LabelingFunction(
        "letterless_words", "n_letterless_words", "n_words", good=0.05, bad=0.2
    ),
    LabelingFunction(
        "words_without_lower", "n_words_without_lower", "n_words", good=0.1, bad=0.3
    ),
    LabelingFunction("capitals", "n_capitals", "word_chars", good=0.1, bad=0.4),
    LabelingFunction("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.5),
    LabelingFunction(
        "repeated_passages",
        "n_repeat_words",
        "n_words",
        good=0.1,
        bad=MAX_REPEAT_PERCENT / 100,
    ),
    LabelingFunction("repeated_pairs", "n_repeat_pairs", "n_words", good=0.2, bad=0.4),
    LabelingFunction("echoed_words", "n_echo_words", "n_words", good=0.05, bad=0.2),
)


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngrams = hash_ngrams(word_hashes, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngrams, duplicates))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def measure_text(data: bytes) -> QualitySignals:
    """Compute the quality signals of a full UTF-8 text."""

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    def count_words_with_only(characters: bytes) -> int:
        return len(word_hashes) - len(data.translate(None, characters).split())

    word_hashes = hash_words(data.split())
    bigrams = np.sort(hash_ngrams(word_hashes, 2))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return QualitySignals(
        n_words=len(word_hashes),
        word_chars=len(data) - count_chars(_SPACES_AND_CONTINUATION_BYTES),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(word_hashes),
        n_lines=len(lines),
        n_capitals=count_chars(_CAPITALS),
        n_non_letters=count_chars(_NON_LETTERS),
        n_letterless_words=count_words_with_only(_NON_LETTERS),
        n_words_without_lower=count_words_with_only(_NON_LETTERS + _CAPITALS),
        n_echo_words=np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        n_repeat_pairs=np.count_nonzero(bigrams[1:] == bigrams[:-1]),
    )


def text_signals(text: Column) -> Column:
    """Return the :class:`QualitySignals` of a text column as a struct. All fields are 0 for null text."""
    return map_texts(
        text,
        ", ".join(f"{name} long" for name in QualitySignals._fields),
        lambda: measure_text,
    )


def fit_rules(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[LabelingFunction] = QUALITY_RULES,
) -> LabelModel:
    """Eagerly estimate the accuracy of each rule from its votes on all documents."""
    return fit_label_model(docs, text_signals(named(text_col)), rules)


def add_quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a column for each :class:`QualitySignals` field."""
    return with_derived_columns(
        docs,
        text_signals(named(text_col)),
        lambda signals: {name: signals[name] for name in QualitySignals._fields},
    )


def classify_signals(
    signals_df: DataFrame, model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Classify the output of :func:`add_quality_signals` as in :func:`classify_quality`; no text column is required.

    If a model has to be fitted, the input is materialized first so that signals are computed only once per text.
    """
    signals = F.struct(*QualitySignals._fields)
    word_count = F.col("n_words")
    if model is None:
        signals_df = store(signals_df)
        model = fit_label_model(signals_df, signals, QUALITY_RULES)
    quality_columns = {
        "base_failed": (word_count < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count),
        "quality_probability": model.probability(signals),
        "objections": model.objections(signals),
    }
    should_keep = ~F.col("base_failed") & (
        F.col("quality_probability") >= min_probability
    )
    return signals_df.withColumns(quality_columns).withColumn("kept", should_keep)


def classify_quality(
    docs: DataFrame,
    text_col: str = "text",
    model: LabelModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the :class:`QualitySignals` columns, ``base_failed``, ``quality_probability``, ``objections`` and ``kept``.

    ``base_failed`` flags hard failures that votes cannot override: fewer than 20 words, or over 30% of words in
    repeated passages. Any other document is kept if its posterior probability of being good is at least
    ``min_probability``. If ``model`` is omitted, one is first fitted on ``docs``. No text is shuffled.

    Rows are classified independently, so ids may be null or duplicated; every duplicate row counts in the fit. Null
    and empty texts have no words and fail, and empty input gives empty output. Existing columns with the same names
    as the added ones are overwritten.
    """
    return classify_signals(add_quality_signals(docs, text_col), model, min_probability)
