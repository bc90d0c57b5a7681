"""A quality classifier that needs no hand-made labels.

A label model, fitted on all documents, turns the votes of overlapping heuristics into a probability per document.
A logistic regression on hashed features learns from those probabilities. It sees words, not the heuristics' signals,
so it can rank documents on which the heuristics all agree or all abstain.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.frames import map_texts, named, with_derived_columns
from lakeloom.llm.label_model import LabelModel, LabelingFunction
from lakeloom.llm.quality_rules import QUALITY_RULES, fit_rules, text_signals
from lakeloom.llm.words import hash_ngrams, hash_words
from lakeloom.session import create_small_df

MAX_FEATURE_BITS = 22
MAX_TRAINING_ROWS = 1_000_000

_ROWS_PER_LEARNER = 2_000
_STEPS, _RIDGE = 200, 1e-5
# The first features are the constant, the size classes of a text and the classes of distance between repeats.
_CONSTANT = 0
_FIRST_SIZE = 1
_FIRST_GAP = 128
_FIRST_HASHED = 192
# A word's shape has A for capitals, a for other letters and 0 for digits.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 64),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityClassifier:
    """One weight per hashed feature, and the label model that they were learned from."""

    weights: np.ndarray
    label_model: LabelModel


def _bigram_repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """For each pair of neighbouring words, the bit length of the distance back to the same pair; 0 if it is new."""
    pairs = hash_ngrams(hashes, 2)
    order = np.argsort(pairs, kind="stable")
    return np.frexp(np.diff(order) * (np.diff(pairs[order]) == 0))[1]


def extract_hashed_features(
    data: bytes, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and values of a whole text's features.

    Words, word shapes and repeat distances weigh the root of their share of the text, so each kind has about unit
    length whatever the text's size.
    """
    words = hash_words(data.lower().split())
    shapes = ~hash_words(data.translate(_WORD_SHAPE_TABLE, _CONTINUATION_BYTES).split())
    hashed = (
        np.concatenate([words, shapes]) % np.uint64(dimensions - _FIRST_HASHED)
    ).astype(np.int32) + _FIRST_HASHED
    numbers, counts = np.unique(
        np.concatenate([hashed, _bigram_repeat_distances(words) + _FIRST_GAP]),
        return_counts=True,
    )
    whole = np.array(
        [_CONSTANT, _FIRST_SIZE + int(2 * math.log2(1 + len(words)))], np.int32
    )
    return np.concatenate([whole, numbers]), np.concatenate(
        [[1.0, 1.0], np.sqrt(counts / max(1, len(words)))]
    )


def _fit_weights(
    texts: pa.ChunkedArray, labels: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """The features seen and their weights: ridge logistic regression on soft labels, by accelerated descent."""
    numbers, values = zip(
        *(extract_hashed_features(text.as_py(), dimensions) for text in texts)
    )
    lengths = np.array([len(row) for row in numbers])
    starts = np.cumsum(lengths) - lengths
    seen, columns = np.unique(np.concatenate(numbers), return_inverse=True)
    values = np.concatenate(values)
    step = 4 / np.add.reduceat(values**2, starts).mean()
    weights = ahead = np.zeros(len(seen))
    for count in range(_STEPS):
        scores = 1 / (1 + np.exp(-np.add.reduceat(ahead[columns] * values, starts)))
        gradient = (
            np.bincount(columns, np.repeat(scores - labels, lengths) * values)
            / len(labels)
            + _RIDGE * ahead
        )
        previous = weights
        weights = ahead - step * gradient
        ahead = weights + count / (count + 3) * (weights - previous)
    return seen, weights


def _sample_training_texts(texts: DataFrame, count: int) -> DataFrame:
    """The ``count`` distinct texts with the least hashes, each with its ``place`` among them and its ``learner``."""
    drawn = texts.withColumn("draw", F.xxhash64("text"))
    draws = drawn.select("draw").distinct().orderBy("draw").take(count)
    learners = math.ceil(len(draws) / _ROWS_PER_LEARNER)
    places = (
        {"draw": draw, "place": place, "learner": place % learners}
        for place, (draw,) in enumerate(draws)
    )
    chosen = F.broadcast(
        create_small_df(texts.sparkSession, places, "draw long, place int, learner int")
    )
    return (
        drawn.join(chosen, "draw")
        .groupBy("learner", "place")
        .agg(F.min("text").alias("text"))
    )


def train_classifier(
    docs: DataFrame,
    text: str = "text",
    labellers: Sequence[LabelingFunction] = QUALITY_RULES,
    training_rows: int = 16_000,
    feature_bits: int = 18,
) -> QualityClassifier:
    """Fit the label model on all documents, and the scorer on at most ``training_rows`` of them, now.

    The sample is the distinct texts with the least hashes, so reruns agree and copies neither fill nor empty it; null
    and empty texts count as one empty text. Learners of up to 2,000 texts each work side by side, and their weights
    are averaged. Only an empty table gives an empty sample, and then every weight is 0.
    """
    if not (
        1 <= training_rows <= MAX_TRAINING_ROWS
        and 8 <= feature_bits <= MAX_FEATURE_BITS
    ):
        raise ValueError(
            f"Train on 1 to {MAX_TRAINING_ROWS} rows, with 8 to {MAX_FEATURE_BITS} feature bits"
        )
    dimensions = 1 << feature_bits
    model = fit_rules(docs, text, labellers)
    sample = _sample_training_texts(
        docs.select(F.coalesce(named(text), F.lit("")).cast("binary").alias("text")),
        training_rows,
    )
    labelled = with_derived_columns(
        sample,
        text_signals(F.col("text")),
        lambda signals: {"label": model.probability(signals)},
    )

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        features, weights = _fit_weights(
            rows["text"], rows["label"].to_numpy(), dimensions
        )
        return pa.table(
            {
                "feature": features,
                "weight": weights,
                "rows": np.full(len(features), len(rows)),
            }
        )

    learned = labelled.groupBy("learner").applyInArrow(
        learn, "feature int, weight double, rows long"
    )
    totals = learned.groupBy("feature").agg(
        F.sum(F.expr("weight * rows")).alias("weight"), F.sum("rows").alias("rows")
    )
    table = totals.toArrow()
    weights = np.zeros(dimensions, np.float32)
    # Every learner has the constant feature, so the greatest number of rows is that of the whole sample.
    weights[table["feature"].to_numpy()] = table["weight"].to_numpy() / table[
        "rows"
    ].to_numpy().max(initial=1)
    return QualityClassifier(weights, model)


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    text: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, and ``kept``, which says that it reaches ``least_score``.

    Each whole text is scored on its own without a shuffle, so every row is kept and ids may be null or repeat. A
    null text or one without words scores 0. Input columns with the names of the added ones are replaced.
    """
    stored = docs.sparkSession.sparkContext.broadcast(classifier.weights)

    def prepare() -> Callable[[bytes], float]:
        weights = stored.value

        def score(data: bytes) -> float:
            numbers, values = extract_hashed_features(data, len(weights))
            return (
                0.5 + 0.5 * math.tanh(weights[numbers] @ values / 2)
                if data.strip()
                else 0.0
            )

        return score

    scores = map_texts(named(text), "double", prepare)
    return with_derived_columns(
        docs,
        scores,
        lambda score: {"quality_score": score, "kept": score >= least_score},
    )
