"""Quality rules that scan each text once and record failures in a bitmask for later filtering.

`evaluate_quality_rules` computes metrics for each text and sets one bit per failed rule. Persist its output. A
`QualityPolicy` selects the bits that reject a document, so new policies and ablations never need to rescan the texts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import literal_struct_array
from stepwell.llm.arrays import ASCII_WHITESPACE, scalar_text_udf
from stepwell.llm.frames import to_bytes, with_struct_fields

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_cut_off_lines",
    "n_capitals",
    "n_digits_and_marks",
)

# Failure condition for each rule. A rule's position is its bit in persisted results, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_digits_and_marks > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "bullet_list": "n_lines >= 3 AND 100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_lines >= 3 AND 100 * n_cut_off_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•"))
_ELLIPSES = (b"...", "…".encode())


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that reject a document. Published versions must not change, so results stay reproducible."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def rejects(self) -> Column:
        return F.col("failed_rules").bitwiseAND(self.mask) != 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        *("symbols", "short_words", "long_words", "shouting", "few_letters"),
        *("repeated_lines", "bullet_list", "teasers"),
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "some_repeated_lines", "too_long")
)


def evaluate_quality_rules(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the `MEASUREMENTS` columns and `failed_rules`, a bitmask of the `RULE_BITS` of the rules each text fails.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_repeat_words` counts the words covered
    by any trigram that occurs more than once. For null or empty text, all metrics are zero and only `too_short`
    fails. A metric exactly at its threshold passes.

    Texts are never truncated. Every input row produces one output row, including duplicates and rows with nulls in
    other columns, so empty input gives empty output. Existing columns with the output names are overwritten.
    """
    metrics_udf = scalar_text_udf(
        ", ".join(f"{name} bigint" for name in MEASUREMENTS), _measure
    )
    bit_exprs = (
        f"if({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    return with_struct_fields(docs, metrics_udf(to_bytes(text_col))).withColumn(
        "failed_rules", F.expr(" | ".join(bit_exprs))
    )


def apply_policy(
    rule_results_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a `kept` flag for documents that pass the policy, and a `policy` column with its version.

    All rows are preserved, including duplicates, and empty input gives empty output. Existing columns with these
    names are overwritten.
    """
    return rule_results_df.withColumns(
        {"kept": ~policy.rejects(), "policy": F.lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute ablation statistics for each rule of each policy. Empty input gives empty output.

    `n_kept` counts documents that pass the policy, and `n_failed` those that fail the rule. `n_regained` and
    `words_regained` count the additional documents and words that would pass without the rule. `implied_rules` is a
    bitmask of the other rules that fail whenever this one does.
    """
    mask_counts_df = rule_results_df.groupBy("failed_rules").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = literal_struct_array(
        (
            dict(
                policy=policy.version, mask=policy.mask, rule=rule, bit=RULE_BITS[rule]
            )
            for policy in policies
            for rule in policy.rules
        ),
        "policy string, mask bigint, rule string, bit bigint",
    )
    agg_exprs = (
        "sum(if((failed_rules & mask) = 0, n_docs, 0)) AS n_kept",
        "sum(if((failed_rules & bit) != 0, n_docs, 0)) AS n_failed",
        "sum(if((failed_rules & mask) = bit, n_docs, 0)) AS n_regained",
        "sum(if((failed_rules & mask) = bit, n_words, 0)) AS words_regained",
        "coalesce(bit_and(failed_rules & ~bit) FILTER (WHERE (failed_rules & bit) != 0), 0) AS implied_rules",
    )
    return (
        mask_counts_df.select("*", F.inline(policy_rules))
        .groupBy("policy", "rule")
        .agg(*map(F.expr, agg_exprs))
    )


def _measure(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_bytes(ASCII_WHITESPACE + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
        len(lines),
        sum(line.lstrip().startswith(_BULLETS) for line in lines),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes((string.digits + string.punctuation).encode()),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    first_seen: dict[tuple, int] = {}
    trigrams = zip(words, words[1:], words[2:])
    first_positions = np.fromiter(
        map(first_seen.setdefault, trigrams, range(len(words))), np.int64
    )
    repeat_positions = np.flatnonzero(
        first_positions != np.arange(len(first_positions))
    )
    is_covered = np.zeros(len(words), bool)
    is_covered[
        np.concatenate([repeat_positions, first_positions[repeat_positions]])[:, None]
        + np.arange(3)
    ] = True
    return int(np.count_nonzero(is_covered))
