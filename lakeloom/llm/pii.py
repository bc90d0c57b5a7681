"""Find personal data without hand-made labels, using only built-in functions on the texts.

Addresses and numbers of a certain form are always reported. Doubtful spans, such as a pair of capitalised words, get
the votes of regex, gazetteer and context labellers. Expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeller is (Dawid and Skene, 1979). The resulting probabilities train a logistic
classifier, which also sees a span's words and neighbours, and which has the last word.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeloom.functions.arrays import bind_value
from lakeloom.functions.text import is_full_match
from lakeloom.llm.frames import named
from lakeloom.llm.pii_rules import (
    DETERMINISTIC_PII_TYPES,
    AMBIGUOUS_PII_TYPES,
    DeterministicPiiType,
    AmbiguousPiiType,
)
from lakeloom.session import materialize

# Bounds the vote patterns that are collected to 3^8 for each kind.
MAX_LABELLERS = 8
CONTEXT_CHARACTERS = 48
NUM_FEATURES = 1 << 15

# Fitting starts from, and is drawn by ten imagined spans towards, this share of personal ones and these rates of
# the votes harmless, none and personal: first on harmless spans, then on personal ones.
_ASSUMED_SHARE, _ASSUMED_SPANS = 0.3, 10
_PRIOR_RATES = np.array([[0.3, 0.67, 0.03], [0.02, 0.48, 0.5]])
# However the votes fall, a labeller is taken to be right more often than wrong, so the two classes cannot swap.
_MIN_RATES = np.array([[0.05, 0.01, 1e-4], [1e-4, 0.01, 0.2]])
_MAX_RATES = np.array([[1, 1, 0.15], [0.04, 1, 1]])
_MOST_STEPS, _CONVERGED = 500, 1e-9

# A span that nobody votes on is only presumed harmless, so it teaches less. A span unlike any seen scores low.
_UNVOTED_WEIGHT, _INTERCEPT = 0.1, -1.0
_TRAINING_STEPS, _RIDGE = 300, 0.1


@dataclass(frozen=True)
class VoteModel:
    """For one kind, the ``share`` of spans that are personal, and the ``rates`` by labeller, true class and vote."""

    share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that the span behind each row of votes is personal; 0 if no labeller says so."""
        harmless, personal = (
            self.rates[np.arange(votes.shape[1]), :, votes + 1].prod(axis=1).T
        )
        personal = personal * self.share * (votes > 0).any(axis=1)
        return personal / (personal + harmless * (1 - self.share))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> VoteModel:
        """Expectation-maximisation on distinct rows of votes and their counts."""
        cast = np.eye(3)[votes + 1]
        model = cls(_ASSUMED_SHARE, np.tile(_PRIOR_RATES, (votes.shape[1], 1, 1)))
        for _ in range(_MOST_STEPS):
            posterior = model.posterior(votes)
            spans = np.column_stack([1 - posterior, posterior]) * counts[:, None]
            tallies = (
                np.einsum("pc,plv->lcv", spans, cast) + _ASSUMED_SPANS * _PRIOR_RATES
            )
            rates = np.clip(
                tallies / tallies.sum(axis=2, keepdims=True), _MIN_RATES, _MAX_RATES
            )
            share = (spans[:, 1].sum() + _ASSUMED_SPANS * _ASSUMED_SHARE) / (
                counts.sum() + _ASSUMED_SPANS
            )
            model = cls(float(share), rates / rates.sum(axis=2, keepdims=True))
            if np.abs(model.posterior(votes) - posterior).max() < _CONVERGED:
                break
        return model


@dataclass(frozen=True)
class SpanClassifier:
    """One weight per hashed feature, and the vote models, by kind, that they were learned from."""

    kinds: tuple[AmbiguousPiiType, ...]
    vote_models: Mapping[str, VoteModel]
    weights: np.ndarray


def _prefix_sums(numbers: Column) -> Column:
    """The sums of a non-empty array's prefixes, by doubling, which copies it log n times instead of n times."""

    def widen(sums: Column, level: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums,
            lambda total, place: total
            + F.coalesce(F.get(sums, place - reach), F.lit(0)),
        )

    return bind_value(
        numbers,
        lambda it: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(it))) - 1), it, widen
        ),
    )


def find_spans(text: Column, pattern: str) -> Column:
    """Each match's ``start`` and ``end`` in code points, its ``value``, and the text ``before`` and ``after`` it.

    The context stops at the neighbouring matches. A null text or one without a match gives null.
    """

    def spans(values: Column, gaps: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            return F.struct(
                (end - F.length(values[place])).alias("start"),
                end.alias("end"),
                values[place].alias("value"),
                F.right(gaps[place], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[place + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        strides = F.transform(
            values, lambda value, place: F.length(gaps[place]) + F.length(value)
        )
        return F.transform(_prefix_sums(strides), span)

    def if_any(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind_value(F.split(text, pattern), lambda gaps: spans(values, gaps)),
        )

    return bind_value(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def _format_findings(
    spans: Column, kind: Callable[[Column], Column], score: Callable[[Column], Column]
) -> Column:
    def report(span: Column) -> Column:
        return F.struct(kind(span), span["start"], span["end"], score(span))

    reports = F.transform(spans, report).cast(
        "array<struct<kind string, start int, end int, score double>>"
    )
    return F.coalesce(reports, F.array())


def _find_deterministic_spans(text: Column, kind: DeterministicPiiType) -> Column:
    found = F.when(text.contains(kind.hint), find_spans(text, kind.pattern))
    passed = F.filter(found, lambda span: kind.check(span["value"]))
    return _format_findings(
        passed, lambda span: F.lit(kind.name), lambda span: F.lit(1.0)
    )


def _hash_span_features(span: Column, kind: Column, votes: Column) -> Column:
    """The numbers of a span's features. Each is a fact about it, hashed together with its kind."""
    value, before, after = (
        F.lower(span[part]) for part in ("value", "before", "after")
    )
    facts = F.array(
        F.lit("any"),
        F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "0"),
        value,
        F.regexp_extract(value, r"\p{L}+|[0-9]{1,3}", 0),
        F.substring_index(value, " ", -1),
        F.regexp_extract(before, r"(\p{L}++)\P{L}*+\z", 1),
        F.regexp_extract(after, r"\p{L}+", 0),
    )
    described = F.concat(facts, votes.cast("array<string>"))
    return F.transform(
        described, lambda fact, place: F.pmod(F.hash(kind, place, fact), NUM_FEATURES)
    )


def _find_candidate_spans(text: Column, kinds: Sequence[AmbiguousPiiType]) -> Column:
    """``start``, ``end``, ``kind``, ``votes`` and ``features`` of the doubtful spans, all found in one search."""

    def ballot(span: Column) -> Column:
        def of_kind(kind: AmbiguousPiiType) -> Column:
            votes = F.array(*(labeller.vote(span) for labeller in kind.labellers))
            return F.struct(F.lit(kind.name).alias("kind"), votes.alias("votes"))

        fitting = (
            F.when(is_full_match(span["value"], kind.pattern), of_kind(kind))
            for kind in kinds[:-1]
        )
        return F.coalesce(*fitting, of_kind(kinds[-1]))

    def candidate(span: Column, cast: Column) -> Column:
        placed = cast.withField("start", span["start"]).withField("end", span["end"])
        return placed.withField(
            "features", _hash_span_features(span, cast["kind"], cast["votes"])
        )

    any_kind = "|".join(kind.pattern for kind in kinds)
    spans = find_spans(
        text, rf"(?<![\p{{L}}\p{{N}}_])(?:{any_kind})(?![\p{{L}}\p{{N}}_@])"
    )
    return F.transform(
        spans, lambda span: bind_value(ballot(span), lambda cast: candidate(span, cast))
    )


def _fit_vote_models(tallies: Sequence[Row]) -> dict[str, VoteModel]:
    models = {}
    for kind, patterns in groupby(sorted(tallies), lambda row: row.kind):
        _, votes, counts = zip(*patterns)
        models[kind] = VoteModel.fit(np.array(votes), np.array(counts))
    return models


def _fit_weights(
    examples: Sequence[Row], vote_models: Mapping[str, VoteModel]
) -> np.ndarray:
    """Ridge logistic regression on the vote models' probabilities, by accelerated descent with a step per feature."""
    weights = ahead = np.zeros(NUM_FEATURES)
    if not examples:
        return weights
    labels = np.concatenate(
        [vote_models[it.kind].posterior(np.array([it.votes])) for it in examples]
    )
    trust = np.array([1.0 if any(it.votes) else _UNVOTED_WEIGHT for it in examples])
    lengths = np.array([len(it.features) for it in examples])
    owners = np.repeat(np.arange(len(examples)), lengths)
    features = np.concatenate([it.features for it in examples])
    curvature = (
        np.bincount(features, (trust * lengths / 4)[owners], NUM_FEATURES) + _RIDGE
    )
    for count in range(_TRAINING_STEPS):
        scores = 0.5 + 0.5 * np.tanh(
            (_INTERCEPT + np.bincount(owners, ahead[features])) / 2
        )
        gradient = (
            np.bincount(features, (trust * (scores - labels))[owners], NUM_FEATURES)
            + _RIDGE * ahead
        )
        previous = weights
        weights = ahead - gradient / curvature
        ahead = weights + count / (count + 3) * (weights - previous)
    return weights


def train_span_classifier(
    docs: DataFrame,
    text: str = "text",
    kinds: Sequence[AmbiguousPiiType] = AMBIGUOUS_PII_TYPES,
    training_spans: int = 50_000,
) -> SpanClassifier:
    """Fit the vote models on all spans of all texts, and the classifier on at most ``training_spans`` of them, now.

    Every pattern of votes has an equal number of places in the sample, and its spans compete for them by hash. So rare
    patterns are in it, copies count once and reruns agree. Without any span the classifier accepts none.
    """
    if (
        training_spans < 1
        or not kinds
        or not all(0 < len(kind.labellers) <= MAX_LABELLERS for kind in kinds)
    ):
        raise ValueError(
            f"Train on at least one span and one kind, with 1 to {MAX_LABELLERS} labellers each"
        )
    found = docs.select(F.inline(_find_candidate_spans(named(text), kinds)))
    candidates = materialize(found.select("kind", "votes", "features"))
    tallies = candidates.groupBy("kind", "votes").count().collect()
    place = F.pmod(
        F.xxhash64("features"), max(1, training_spans // max(1, len(tallies)))
    ).alias("place")
    winner = F.min_by("features", F.xxhash64("features")).alias("features")
    examples = (
        candidates.groupBy(place, "kind", "votes")
        .agg(winner)
        .orderBy("place", "kind", "votes")
    )
    vote_models = _fit_vote_models(tallies)
    return SpanClassifier(
        tuple(kinds),
        vote_models,
        _fit_weights(examples.take(training_spans), vote_models),
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    text: str = "text",
    least_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, exclusive ``end`` (in code points) and ``score`` of each finding.

    Emails, IP addresses, cards and phone numbers come first, in that order and each by start. They score 1, and those
    of different kinds may overlap. The doubtful spans that reach ``least_score`` follow by start. Without a
    ``classifier`` one is first trained on ``docs``. Whole texts are searched, and none is shuffled.

    Each row is judged on its own, so ids may be null or repeat; repeated rows each count in the vote models. Null and
    empty texts have no spans, and an empty table stays empty. An input column named ``spans`` is replaced.
    """
    classifier = classifier or train_span_classifier(docs, text)
    weights = F.from_json(
        F.lit(json.dumps(classifier.weights.round(4).tolist())), "array<double>"
    )

    def score(span: Column) -> Column:
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    span["features"],
                    F.lit(_INTERCEPT),
                    lambda total, at: total + weights[at],
                )
            )
        )

    scored = _format_findings(
        _find_candidate_spans(named(text), classifier.kinds),
        lambda span: span["kind"],
        score,
    )
    certain = (
        _find_deterministic_spans(named(text), kind) for kind in DETERMINISTIC_PII_TYPES
    )
    return docs.withColumn(
        "spans",
        F.concat(*certain, F.filter(scored, lambda span: span["score"] >= least_score)),
    )
