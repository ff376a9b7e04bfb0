"""Detect and redact personally identifiable information (PII) with a semi-Markov conditional random field (CRF).

Validated regexes detect well-formed email addresses, IP addresses, card numbers and international phone numbers. The
CRF runs on the same lines, jointly predicts entity boundaries and kinds, and adds what the regexes miss: mistyped card
numbers, local phone numbers, obfuscated emails, credentials, bank accounts, names, street addresses and dates of birth.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.llm.arrays import bounds_of, batched_text_udf
from stepwell.llm.frames import (
    sample_per_label,
    text_of,
    with_struct_fields,
    with_sampling_columns,
)
from stepwell.llm.pii_examples import Example, generate_synthetic_examples
from stepwell.llm.pii_patterns import KINDS, Span
from stepwell.llm.semi_markov import (
    SemiMarkovCRF,
    TrainingBatch,
    CandidateSegments,
    train,
)
from stepwell.llm.span_features import ANCHOR, TokenizedLines, label_candidates

SPANS = "spans array<struct<kind string, start bigint, end bigint, proven boolean>>"

_TEXT_BYTES_PER_BATCH = 2**21
_EXAMPLES_PER_BATCH = 64


@dataclass(frozen=True, eq=False)
class PiiModel:
    """A trained CRF and its maximum entity length in tokens."""

    field: SemiMarkovCRF
    max_tokens: int

    def find(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a `spans` column with each entity's `kind`, `start` and `end` (in code points), and `proven` flag.

        Spans are sorted by start, then in `KINDS` order. Validated regex matches are marked `proven` and always kept,
        even if two kinds overlap. A CRF span is added unless a regex match contains it. Ties between labellings are
        broken in favour of earlier and longer spans. Spans never cross a newline.

        Texts are never truncated, and null or empty texts have no spans. Each row is processed independently, including
        duplicates and rows with nulls in other columns. Empty input produces empty output. An existing `spans` column
        is overwritten.
        """
        find_udf = batched_text_udf(
            SPANS, lambda: lambda texts: [[self.spans_of(texts)]], _TEXT_BYTES_PER_BATCH
        )
        return with_struct_fields(docs, find_udf(text_of(text_col)))

    def redact(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Run `find` and replace each entity with a placeholder such as <EMAIL>. `spans` refer to the original text.

        Overlapping spans are merged into one placeholder with the kind of the first. Null texts remain null.
        """
        redact_udf = batched_text_udf(
            f"text string, {SPANS}", lambda: self._redact, _TEXT_BYTES_PER_BATCH
        )
        result = redact_udf(text_of(text_col))
        text = F.when(F.isnotnull(text_col), result["text"]).alias(text_col)
        return with_struct_fields(docs, F.struct(text, result["spans"].alias("spans")))

    def spans_of(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's spans. Only lines matching `ANCHOR` can have spans, so the rest are skipped in Arrow."""
        split_texts = pc.split_pattern(texts, "\n")
        all_lines = split_texts.flatten()
        first_lines = split_texts.offsets.to_numpy()
        anchor_indices = np.flatnonzero(
            pc.match_substring_regex(all_lines, ANCHOR).to_numpy(zero_copy_only=False)
        )
        lines = TokenizedLines(all_lines.take(anchor_indices).to_pylist())
        spans = sorted(
            [(*span, True) for span in lines.proven]
            + [(*span, False) for span in self._added(lines)]
        )

        line_starts = bounds_of(pc.utf8_length(all_lines).to_numpy() + 1)
        rows = np.searchsorted(first_lines, anchor_indices, "right") - 1
        shifts = (
            line_starts[anchor_indices]
            - line_starts[first_lines[rows]]
            - lines.offsets[:-1]
        )
        span_lines = (
            np.searchsorted(lines.offsets, [span[0] for span in spans], "right") - 1
        )
        spans_by_row = [[] for _ in range(len(texts))]
        for (start, kind, end, proven), row, shift in zip(
            spans, rows[span_lines].tolist(), shifts[span_lines].tolist()
        ):
            spans_by_row[row].append((KINDS[kind], start + shift, end + shift, proven))
        return spans_by_row

    def _added(self, lines: TokenizedLines) -> Iterator[Span]:
        pattern_starts = np.array([span.start for span in lines.proven], np.int64)
        running_max_end = np.maximum.accumulate(
            [0, *(span.end for span in lines.proven)]
        )
        for start_token, end_token, kind in self.field.decode(
            lines.candidates(self.max_tokens)
        ):
            span = Span(
                int(lines.starts[start_token]), kind, int(lines.ends[end_token - 1])
            )
            if (
                span.end
                > running_max_end[np.searchsorted(pattern_starts, span.start, "right")]
            ):
                yield span

    def _redact(self, texts: pa.Array) -> Iterator[list]:
        spans_by_row = self.spans_of(texts)
        redacted_texts = []
        for text, spans in zip(texts.to_pylist(), spans_by_row):
            parts, cursor = [], 0
            for kind, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            redacted_texts.append("".join([*parts, text[cursor:]]))
        yield [redacted_texts, spans_by_row]


def fit_pii(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    *,
    invented: int = 4000,
    sample_bytes: int = 300_000,
    max_tokens: int = 10,
    text_col: str = "text",
) -> PiiModel:
    """Train a PII model on synthetic examples and, optionally, on `labelled` texts.

    `invented` is the number of synthetic lines, generated by inserting fake entities into text from `docs`. If the
    corpus is empty, a built-in fallback text is used instead.

    `labelled` has a text column and `spans`, each with a `kind` from `KINDS`, a `start` and an `end`. Text outside the
    spans is treated as non-PII. Labelled spans that are not candidates (longer than `max_tokens` or without an anchor)
    are ignored. Up to `sample_bytes` of whole texts are sampled from each DataFrame and collected to the driver. Null
    and empty texts are ignored, and duplicates count once.
    """
    examples = generate_synthetic_examples(
        _sample_texts(docs, text_of(text_col), sample_bytes), invented
    )
    if labelled is not None:
        rows = _sample_texts(
            labelled,
            F.to_json(F.struct(text_of(text_col).alias("text"), "spans")),
            sample_bytes,
        )
        examples += (
            line for row in rows for line in _split_labelled_lines(**json.loads(row))
        )
    return fit_examples(examples, max_tokens)


def fit_examples(examples: Sequence[Example], max_tokens: int = 10) -> PiiModel:
    """Train a PII model on single-line examples. Entity spans must not overlap."""
    shuffled = [
        examples[idx] for idx in np.random.default_rng(0).permutation(len(examples))
    ] or [("", [])]
    training_batches = [
        _build_training_batch(batch, max_tokens)
        for batch in batched(shuffled, _EXAMPLES_PER_BATCH)
    ]
    return PiiModel(train(training_batches, len(KINDS)), max_tokens)


def _sample_texts(df: DataFrame, text: Column, max_bytes: int) -> list[str]:
    texts_df = with_sampling_columns(
        df.select(F.lit(True).alias("label"), text.alias("text"))
    )
    return sorted(
        row.text
        for row in sample_per_label(texts_df, max_bytes, max_labels=1).collect()
    )


def _split_labelled_lines(text: str, spans: Sequence[dict] = ()) -> Iterator[Example]:
    if unknown_kinds := {span["kind"] for span in spans} - set(KINDS):
        raise ValueError(
            f"Unknown kinds {sorted(unknown_kinds)}; choose from {', '.join(KINDS)}"
        )
    offset = 0
    for line in text.split("\n"):
        shifted = (
            Span(
                span["start"] - offset, KINDS.index(span["kind"]), span["end"] - offset
            )
            for span in spans
        )
        yield line, [
            span for span in shifted if span.start >= 0 and span.end <= len(line)
        ]
        offset += len(line) + 1


def _build_training_batch(
    examples: Sequence[Example], max_tokens: int
) -> TrainingBatch:
    lines = TokenizedLines([line for line, _ in examples])
    parts = [
        (part.starts, part.ends, part.features) for part in lines.candidates(max_tokens)
    ]
    segments = CandidateSegments(*map(np.concatenate, zip(*parts)))
    gold_spans = [
        Span(span.start + offset, span.kind, span.end + offset)
        for (_, spans), offset in zip(examples, lines.offsets.tolist())
        for span in spans
    ]
    return TrainingBatch(
        lines.bounds,
        segments,
        label_candidates(segments.starts, segments.ends, lines.token_spans(gold_spans)),
    )
