"""Tests for span accuracy metrics against a brute-force pairwise comparison. All PII is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from stepwell.llm.pii import fit_examples
from stepwell.llm.pii_accuracy import evaluate_spans
from stepwell.llm.pii_examples import generate_synthetic_examples
from stepwell.llm.pii_patterns import KINDS
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text

LABELLED_SCHEMA = (
    "body string, spans array<struct<kind string, start int, end int>>, truth string"
)
EXAMPLES = generate_synthetic_examples([generate_text(1, 500)], 400)
EMAIL_TEXT = "write to ann@example.org today"
EDGE_CASE_ROWS = [
    (None, [("name", 0, 3)]),
    ("", []),
    (EMAIL_TEXT, None),
    (EMAIL_TEXT, [None, ("email", None, 4)]),
    (EMAIL_TEXT, [("name", 9, 12), ("address", 9, 30)]),
    *[(EMAIL_TEXT, [("email", 9, 24)] * 2)] * 3,
    (f"{EMAIL_TEXT}\n{generate_text(2, 100_000)}", [("email", 9, 24)]),
]


@pytest.fixture(scope="module")
def model():
    """Return a model deliberately undertrained so that it makes errors."""
    return fit_examples(EXAMPLES[:150])


def test_span_metrics_match_reference(spark, model):
    rows = [
        (line, [(KINDS[span.kind], span.start, span.end) for span in spans])
        for line, spans in EXAMPLES[150:]
    ]
    rows += EDGE_CASE_ROWS
    gold = Counter()
    predicted = Counter()
    exact = Counter()
    covered = Counter()
    for (_, gold_spans), predicted_spans in zip(
        rows, model.spans_of(pa.array([text or "" for text, _ in rows]))
    ):
        predicted.update(span[0] for span in predicted_spans)
        for kind, start, end in {
            span for span in gold_spans or [] if span and None not in span
        }:
            gold[kind] += 1
            exact[kind] += any(
                span[:3] == (kind, start, end) for span in predicted_spans
            )
            covered[kind] += any(
                span[1] <= start and end <= span[2] for span in predicted_spans
            )
    expected = [
        (kind, *(counts[kind] for counts in (gold, predicted, exact, covered)))
        + tuple(
            exact[kind] / counts[kind] if counts[kind] else None
            for counts in (predicted, gold)
        )
        for kind in gold | predicted
    ]
    assert exact.total() < covered.total() < gold.total()
    labelled_df = spark.createDataFrame(
        [(*row, "clashing") for row in rows], LABELLED_SCHEMA
    )
    assert_same_rows(
        evaluate_spans(model, labelled_df, text_col="body").collect(), expected
    )


def test_empty_input_produces_no_rows(spark, model):
    assert evaluate_spans(
        model, spark.createDataFrame([], LABELLED_SCHEMA), text_col="body"
    ).isEmpty()
