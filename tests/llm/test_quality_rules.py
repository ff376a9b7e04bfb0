"""Tests for quality rule measurements, filtering policies and rule ablations."""

import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    evaluate_quality_rules,
)
from stepwell.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_edge_case_rows,
)

WORDS = [
    f"{generate_text(seed, 1)}{chr(ord('a') + seed % 26)}ra" for seed in range(100)
]
VALID_TEXT = " ".join(WORDS)
LINES = [" ".join(WORDS[i : i + 10]) for i in range(0, 100, 10)]

# Synthetic texts, each paired with the rules it is expected to fail.
CASES = [
    (VALID_TEXT, []),
    (" ".join(WORDS[:50]), []),
    (" ".join(WORDS[:49]), ["too_short"]),
    (None, ["too_short"]),
    (" ".join(WORDS[:75] + WORDS[:25]), []),
    (" ".join(WORDS[:74] + WORDS[:26]), ["repeated_phrases"]),
    (VALID_TEXT + "#" * 10, []),
    (VALID_TEXT + "#" * 11, ["symbols"]),
    (" ".join(map(chr, range(0x4E00, 0x4E64))), ["short_words"]),
    (" ".join(word * 4 for word in WORDS), ["long_words"]),
    (VALID_TEXT.upper(), ["shouting"]),
    (VALID_TEXT.upper() + "#" * 11, ["shouting", "symbols"]),
    (" ".join(map(str, range(1000, 1100))), ["few_letters"]),
    (VALID_TEXT + "\nmore" * 2 + "\nyes" * 2, ["some_repeated_lines"]),
    (VALID_TEXT + "\nmore" * 9, ["some_repeated_lines", "repeated_lines"]),
    ("\n".join(f" • {line}" for line in LINES), ["bullet_list"]),
    ("\n".join(f"{line}…" for line in LINES), ["teasers"]),
    (
        generate_text(1, 150_000, "ta ri mo ne ku sa lo vi de pa chu bre glo fin"),
        ["too_long"],
    ),
]


@pytest.fixture(scope="module")
def ledger():
    return (
        evaluate_quality_rules(make_corpus(enumerate(text for text, _ in CASES)))
        .drop("text")
        .cache()
    )


def reference_measurements(text: str) -> dict[str, int]:
    whitespace = " \t\n\v\f\r"
    words = re.findall(f"[^{whitespace}]+", text)
    lines = [line for line in text.split("\n") if line.strip(whitespace)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return dict(
        n_words=len(words),
        word_chars=len("".join(words)),
        n_symbols=sum(char in "#*$%&|<>" for char in text),
        n_dup_lines=sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words=len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        n_lines=len(lines),
        n_bullet_lines=sum(
            line.lstrip(whitespace).startswith(("- ", "* ", "•")) for line in lines
        ),
        n_cut_off_lines=sum(
            line.rstrip(whitespace).endswith(("...", "…")) for line in lines
        ),
        n_capitals=sum("A" <= char <= "Z" for char in text),
        n_digits_and_marks=sum(
            char in string.digits or char in string.punctuation for char in text
        ),
    )


def test_measurements_match_reference():
    rows = with_edge_case_rows(text for text, _ in CASES)
    actual = evaluate_quality_rules(make_corpus(rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert reference_measurements(row.text or "").items() <= row.asDict().items()


def test_each_rule_fails_only_beyond_its_threshold(ledger):
    actual = [row.failed_rules for row in ledger.orderBy("doc_id").collect()]
    assert actual == [
        sum(RULE_BITS[rule] for rule in failed_rules) for _, failed_rules in CASES
    ]


@pytest.mark.parametrize("policy", [BASE_POLICY, STANDARD_POLICY, STRICT_POLICY])
def test_apply_policy_requires_only_failed_rules_bitmask(ledger, policy):
    actual = (
        apply_policy(ledger.select("doc_id", "failed_rules"), policy)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [
        not set(failed_rules) & set(policy.rules) for _, failed_rules in CASES
    ]
    assert {row.policy for row in actual} == {policy.version}


def test_ablation_matches_applying_policy_without_rule(ledger):
    rows = ledger.collect()

    def get_passing_word_counts(policy: QualityPolicy) -> list[int]:
        return [row.n_words for row in rows if not row.failed_rules & policy.mask]

    ablations = {
        row.rule: row
        for row in compute_rule_ablations(ledger, [STRICT_POLICY]).collect()
    }
    for rule in STRICT_POLICY.rules:
        ablated = get_passing_word_counts(
            QualityPolicy("trial", tuple(set(STRICT_POLICY.rules) - {rule}))
        )
        baseline = get_passing_word_counts(STRICT_POLICY)
        num_failed = sum(rule in failed_rules for _, failed_rules in CASES)
        assert ablations[rule][2:6] == (
            len(baseline),
            num_failed,
            len(ablated) - len(baseline),
            sum(ablated) - sum(baseline),
        )
    assert (
        ablations["repeated_lines"].implied_rules == RULE_BITS["some_repeated_lines"]
        and not ablations["symbols"].implied_rules
    )
    assert compute_rule_ablations(ledger.limit(0)).isEmpty()


def test_base_measurements_match_reference_sql(spark, medium_dir, tmp_path):
    make_corpus(
        enumerate([*EDGE_CASE_TEXTS, "a b c a b c d", "x x x x", "x x x"])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (medium_dir, str(tmp_path)):
        verdicts_df = plans.quality_verdicts(spark, data_dir)
        assert_matches_sql(
            verdicts_df.drop("kept", "failed_rules", "policy"),
            plans.BASE_QUALITY_SQL,
            data_dir,
        )
        assert verdicts_df.filter("base_failed AND kept").isEmpty()


def test_standard_policy_agrees_with_quality_labels(spark, large_dir):
    labelled_df = plans.quality_verdicts(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02
