"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from lakeloom.llm.jobs import document_personal_data
from lakeloom.llm.pii import VoteModel, detect_pii, train_span_classifier
from lakeloom.llm.pii_rules import GIVEN_NAMES, SURNAMES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, final_plan, table_rows


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text):
    patterns = REFERENCE_PATTERNS.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, classifier=None):
    rows = (
        detect_pii(documents(spark, texts), classifier)
        .select("doc_id", "spans")
        .collect()
    )
    return [[tuple(span[:3]) for span in spans] for _, spans in sorted(rows)]


def generate_labeled_sentence(rng):
    """Return a random sentence and its labeled PII spans, if any."""

    def random_number(template):
        return re.sub("#", lambda _: rng.choice("2345"), template)

    def random_name():
        return generate_prose(rng.random(), 1).title()

    known_name = f"{rng.choice(GIVEN_NAMES.split())} {rng.choice(SURNAMES.split())}"
    key = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=31))
    card = next(
        filter(
            passes_luhn,
            (
                random_number("37############") + rng.choice(string.digits)
                for _ in range(999)
            ),
        )
    )
    template, kind, value = rng.choice(
        [
            ("we thank {} for this", "person", known_name),
            ("as Dr. {} said", "person", f"{random_name()} {random_name()}"),
            ("Dear {}, welcome", "person", known_name),
            ("please call {} today", "local_phone", random_number("(###) 555-01##")),
            ("my phone is {}.", "local_phone", random_number("###-555-01##")),
            ("with ssn {} on file", "national_id", random_number("###-##-####")),
            ("was born on {} there", "birth_date", random_number("19##-0#-1#")),
            (
                "lives at {}, 99999",
                "street_address",
                f"{random_number('##')} {random_name()} Street",
            ),
            ("paid by card {} then", "short_card", card),
            ('api_key = "{}"', "secret", key),
            (
                "write to {} soon",
                "spelled_email",
                f"{random_name().lower()} [at] example [dot] org",
            ),
            ("visit {} in spring", None, f"{random_name()} {random_name()}"),
            ("at the {} nearby", None, f"{rng.choice(SURNAMES.split())} Institute"),
            ("your order {} has left", None, random_number("##########")),
            ("as part {} shows", None, random_number("9##-##-####")),
            ("published {} here", None, random_number("202#-0#-1#")),
            ("see commit {} too", None, hashlib.sha1(key.encode()).hexdigest()),
        ]
    )
    text = f"{generate_prose(rng.random(), 6)} {template.format(value)} {generate_prose(rng.random(), 6)}"
    return text, (
        [(kind, text.index(value), text.index(value) + len(value))] if kind else []
    )


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(0)
    return [generate_labeled_sentence(rng) for _ in range(3000)]


@pytest.fixture(scope="module")
def classifier(spark, sentences):
    return train_span_classifier(
        documents(spark, [text for text, _ in sentences[:2000]])
    )


def test_rule_based_spans_match_reference_patterns(spark, classifier):
    rng = random.Random(1)
    parts = [
        *"a@.+- _(0😀é\n",
        "1.",
        "255.",
        "256",
        "007",
        "x@y.z",
        "4111 1111 ",
        "11111111",
        "+1 555",
        "0100",
        "-0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        f"{'0' * 30}1.2.3.4 {'9' * 30}.1.1.1",
        "😀 4111-1111-1111-1111 .",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert [
        [span for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in collect_spans(spark, texts, classifier)
    ] == expected


def test_vote_model_recovers_parameters_without_labels():
    rng = np.random.default_rng(0)
    non_pii_rates = [
        [0.5, 0.4, 0.1],
        [0.1, 0.88, 0.02],
        [0.3, 0.65, 0.05],
        [0.8, 0.19, 0.01],
    ]
    pii_rates = [
        [0.01, 0.09, 0.9],
        [0.03, 0.57, 0.4],
        [0.02, 0.28, 0.7],
        [0.01, 0.69, 0.3],
    ]
    rates = np.stack([non_pii_rates, pii_rates], axis=1)
    is_pii = (rng.random(200_000) < 0.2).astype(int)
    votes = (
        rng.random((4, 200_000, 1)) > rates[:, is_pii].cumsum(axis=2)[..., :2]
    ).sum(axis=2).T - 1
    model = VoteModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.share == pytest.approx(0.2, abs=0.02) and np.allclose(
        model.rates, rates, atol=0.03
    )


def test_classifier_has_high_precision_and_recall_on_held_out_sentences(
    spark, sentences, classifier
):
    texts, expected = zip(*sentences[2000:])
    predicted = collect_spans(spark, list(texts), classifier)
    true_positives = sum(
        len(set(spans) & set(labels)) for spans, labels in zip(predicted, expected)
    )
    assert true_positives >= 0.97 * sum(
        map(len, expected)
    ) and true_positives >= 0.97 * sum(map(len, predicted))


def test_classifier_detects_name_when_all_labeling_functions_abstain(spark):
    texts = [
        f"{title} Zorba Quillfeather {verb}"
        for title in ("Dr.", "Mr", "Dear")
        for verb in ("said", "wrote")
    ]
    model = train_span_classifier(
        documents(
            spark, [*texts, "near Vexley Moorgate today", "by Ombra Tillwick now"]
        )
    )
    unlabeled_texts = [
        "we met Zorba Quillfeather there",
        "we met Vexley Moorgate there",
        "we met Unseen Wording there",
    ]
    assert collect_spans(spark, unlabeled_texts, model) == [[("person", 7, 25)], [], []]


def test_iban_requires_valid_checksum(spark):
    texts = ["to DE89 3704 0044 0532 0130 00 now", "to DE88 3704 0044 0532 0130 00 now"]
    assert collect_spans(spark, texts) == [[("iban", 3, 30)], []]


def test_small_training_sample_is_partition_independent_and_nonempty_with_duplicates(
    spark, sentences
):
    docs = documents(spark, [text for text, _ in sentences[:60]] * 50)
    first, second = (
        train_span_classifier(docs.repartition(num_partitions), training_spans=30)
        for num_partitions in (1, 5)
    )
    assert (
        np.array_equal(first.weights, second.weights)
        and 0 < np.count_nonzero(first.weights) <= 30 * 12
    )


def test_sample_report_matches_reference_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    def reference_report(row):
        spans = plain_spans(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token\W+"([0-9a-f]{40})"', row["text"])
        ]
        rule_spans, all_spans = (
            ",".join("%s:%d:%d" % span for span in group)
            for group in (spans, spans + secret_spans)
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            all_spans,
        )

    report = document_personal_data(spark, sample_dir)
    assert row_multiset(report) == row_multiset(
        map(reference_report, table_rows(sample_dir, "documents"))
    )
    assert not re.search("Exchange|Python|Arrow", final_plan(report))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "😀 a@example.org"]),
        "spans",
        "kind",
        "votes",
    )
    result = detect_pii(docs.union(docs))
    assert result.columns == docs.columns
    assert row_multiset(
        result.selectExpr("size(spans)", "get(spans, 0).start")
    ) == row_multiset([(0, None)] * 12 + [(1, 2)] * 2)
    assert detect_pii(docs.limit(0)).isEmpty()


def test_very_long_texts_avoid_stack_overflow_and_quadratic_time(spark, classifier):
    texts = [fragment * 300_000 for fragment in ("a", "7", "7 ", "a.", "+1", "a-")]
    texts = [f"{text} @ ." for text in texts] + [
        "x@y" + ".z" * 300_000,
        "é 10.0.0.1," * 50_000,
    ]
    *non_pii_results, email_spans, ip_spans = collect_spans(spark, texts, classifier)
    assert not any(non_pii_results) and email_spans == [("email", 0, 600_003)]
    assert ip_spans == [
        ("ip", offset + 2, offset + 10) for offset in range(0, 550_000, 11)
    ]
