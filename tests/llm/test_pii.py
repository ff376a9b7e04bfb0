"""Tests for PII detection: the CRF against brute force, patterns against reference regexes, and held-out accuracy.

All PII and credentials in this file are synthetic.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.pii import fit_pii
from stepwell.llm.pii_examples import generate_synthetic_examples
from stepwell.llm.pii_patterns import KINDS, find_pattern_spans
from stepwell.llm.semi_markov import (
    SemiMarkovCRF,
    TrainingBatch,
    CandidateSegments,
    compute_gradient,
)
from stepwell.llm.sources import read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+-( )\né😀",
    "a@b.c",
    "1",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(char) for char in matched_text if char.isdigit()]
        luhn = sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def enumerate_labellings(
    starts: np.ndarray, ends: np.ndarray, num_kinds: int, min_start: int = 0
) -> Iterator[list[tuple[int, int]]]:
    """Yield every list of (candidate index, kind) pairs whose segments do not overlap."""
    yield []
    for idx in np.flatnonzero(starts >= min_start):
        for rest in enumerate_labellings(starts, ends, num_kinds, ends[idx]):
            yield from ([(idx, kind), *rest] for kind in range(num_kinds))


@pytest.fixture(scope="module")
def model():
    return fit_pii(make_corpus((seed, generate_text(seed, 200)) for seed in range(20)))


def detect_pii(model, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in model.spans_of(pa.array([text]))[0]
    ]


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 5, 6, 10])
    candidates = [
        (a, b)
        for first, stop in pairwise(bounds)
        for a in range(first, stop)
        for b in range(a + 1, stop)
    ]
    starts, ends = rng.permutation(candidates)[:11].T
    scores = rng.normal(-0.5, 1.5, (11, 2))
    transitions = rng.normal(0, 1.5, (2, 2))

    def count_features(labelling: list) -> np.ndarray:
        segment_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(transitions)
        for labelled_segment in labelling:
            segment_counts[labelled_segment] += 1
        for (idx, kind), (next_idx, next_kind) in pairwise(labelling):
            transition_counts[kind, next_kind] += ends[idx] == starts[next_idx]
        return np.append(segment_counts, transition_counts)

    labellings = list(enumerate_labellings(starts, ends, 2))
    feature_matrix = np.array(list(map(count_features, labellings)))
    potentials = np.exp(feature_matrix @ np.append(scores, transitions))
    segments = CandidateSegments(starts, ends, np.arange(11)[:, None])
    crf = SemiMarkovCRF(np.arange(11), np.vstack([scores, [0, 0]]), transitions)
    assert crf.decode([segments]) == [
        (starts[idx], ends[idx], kind) for idx, kind in labellings[potentials.argmax()]
    ]

    gold_labelling = labellings[rng.integers(len(labellings))]
    kinds = np.array([dict(gold_labelling).get(idx, -1) for idx in range(11)])
    gradient = np.append(
        *compute_gradient(TrainingBatch(bounds, segments, kinds), scores, transitions)
    )
    assert gradient == pytest.approx(
        count_features(gold_labelling) - potentials @ feature_matrix / potentials.sum(),
        abs=1e-9,
    )


def test_decoding_breaks_ties_by_earlier_longer_span_and_first_kind():
    crf = SemiMarkovCRF(
        np.array([0]), np.array([[1.0, 1.0], [0.0, 0.0]]), np.zeros((2, 2))
    )
    assert crf.decode(
        [
            CandidateSegments(
                np.array([1, 1, 0]), np.array([3, 2, 2]), np.zeros((3, 1), int)
            )
        ]
    ) == [(0, 2, 0)]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_linear_time_patterns_match_reference_regexes(text):
    assert [
        (KINDS[kind], start, end) for start, kind, end in find_pattern_spans(text)
    ] == reference_spans(text)


def test_patterns_avoid_catastrophic_backtracking_on_long_runs():
    assert (
        find_pattern_spans(
            " ".join(
                [
                    "a" * 10**6,
                    "@",
                    "7" * 10**6,
                    "0" * 9000 + ".1.1.300",
                    "+1" + " " * 10**6,
                ]
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Reach me: kim at mailbox dot org, thanks",
            [("email", "kim at mailbox dot org")],
        ),
        (
            "he paid with 4111 1111 1111 1112 yesterday",
            [("card", "4111 1111 1111 1112")],
        ),
        ("just ring (212) 555-0142 after six", [("phone", "(212) 555-0142")]),
        (
            "now +1 (212) 555-0142 190.137.20.41 down",
            [("phone", "+1 (212) 555-0142"), ("ip", "190.137.20.41")],
        ),
        (f'set token = "{"0a1b" * 10}" first', [("secret", "0a1b" * 10)]),
        (
            "pay to DE00 1234 5678 9012 3456 78 today",
            [("bank_account", "DE00 1234 5678 9012 3456 78")],
        ),
        (
            "we met Dr. Okafor and Sarah Lindqvist there",
            [("name", "Okafor"), ("name", "Sarah Lindqvist")],
        ),
        ("moved to 42 Juniper Street last year", [("address", "42 Juniper Street")]),
        (
            "born on 4 May 1980, SSN 000-12-3456",
            [("birth_date", "4 May 1980"), ("national_id", "000-12-3456")],
        ),
        ("Released on 4 May 1980 as version 2.10.1 for $19.99", []),
        (f"The General Public License came in commit {'0a1b' * 10} at 12:30:05", []),
    ],
)
def test_crf_detects_pii_missed_by_patterns_and_ignores_hard_negatives(
    model, text, expected
):
    assert detect_pii(model, text) == expected


def test_precision_and_recall_on_held_out_lines_in_unseen_language(model):
    examples = generate_synthetic_examples(
        [generate_text(1, 3000, "ul gre zo ix bam we")], 1500, seed=99
    )
    predictions = model.spans_of(pa.array([line for line, _ in examples]))
    predicted_spans = {
        (idx, *span[:3]) for idx, spans in enumerate(predictions) for span in spans
    }
    gold_spans = {
        (idx, KINDS[kind], a, b)
        for idx, (_, spans) in enumerate(examples)
        for a, kind, b in spans
    }
    assert len(predicted_spans & gold_spans) > 0.95 * max(
        len(predicted_spans), len(gold_spans)
    )


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(model):
    long_line = " ".join(f"{number} of" for number in range(20_000))
    texts = [
        f"😀é\n\n{generate_text(1, 300_000)}\ncall (212) 555-0142",
        f"{long_line} a@b.org",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = make_corpus(rows).withColumns(
        dict.fromkeys(["SPANS", "kind"], F.lit("mine"))
    )
    actual = model.find(docs_df).collect()
    spans = sorted(
        (span.kind, row.text[span.start : span.end])
        for row in actual
        for span in row.spans
    )
    assert len(actual) == len(rows) and {row.kind for row in actual} == {"mine"}
    assert spans == [("email", "a@b.org"), *[("phone", "(212) 555-0142")] * 2]
    assert (
        model.find(docs_df.limit(0)).isEmpty()
        and model.redact(docs_df.limit(0)).isEmpty()
    )


def test_predictions_are_independent_of_batching(model):
    texts = [
        line for line, _ in generate_synthetic_examples([], 200, seed=3)
    ] + EDGE_CASE_TEXTS[1:]
    assert model.spans_of(pa.array(["cut off", *texts])[1:]) == [
        model.spans_of(pa.array([text]))[0] for text in texts
    ]


def test_redaction_merges_overlaps_and_keeps_null_texts(model):
    texts = ["é a@b.org,\nor 10.0.0.1@c.org and (212) 555-0142.", "plain", "", None]
    redacted = model.redact(make_corpus(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == [
        "é <EMAIL>,\nor <EMAIL> and <PHONE>.",
        *texts[1:],
    ]


def test_learns_custom_format_from_labelled_spans(spark):
    def make_labelled_row(seed: int) -> tuple:
        prefix = f"{generate_text(seed, 3)}\n{generate_text(-seed, 2)} "
        return f"{prefix}Q/{1000 + 7 * seed}/Z {generate_text(seed, 2)} {seed}", [
            ("national_id", len(prefix), len(prefix) + 8)
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    labelled_df = spark.createDataFrame(
        [*map(make_labelled_row, range(200)), (None, None), ("", [])], schema
    )
    assert detect_pii(
        fit_pii(make_corpus([]), labelled_df, invented=0), "is Q/9931/Z or 17"
    ) == [("national_id", "Q/9931/Z")]
    with pytest.raises(ValueError, match="Unknown kinds"):
        fit_pii(
            make_corpus([]),
            spark.createDataFrame([("7", [("shoe_size", 0, 1)])], schema),
            invented=0,
        )


def test_personal_data_plan_matches_reference_on_full_corpus(spark, medium_dir):
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    actual = plans.personal_data(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text, pattern_spans = texts[row.doc_id], reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            pattern_spans or re.search(r'(?i)token = "|\d{16}|555-', text)
        )
