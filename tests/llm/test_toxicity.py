"""Tests for the subsequence kernel against its definition, and the classifier on obfuscated and held-out text."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.sources import read_documents, read_labels
from stepwell.llm.string_kernel import (
    DECAY,
    SPELLING_DECAY,
    LandmarkKernel,
    ObfuscationMatcher,
)
from stepwell.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    normalize_words,
)
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

# The insults and their surrounding sentences are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderhead", "halfwit", "buffoon"]
OBFUSCATIONS = {
    "two letters in a row": lambda word: f"{word[:2]}xq{word[2:]}",
    "three letters": lambda word: f"{word[0]}k{word[1]}z{word[2:-1]}j{word[-1]}",
    "a stretched vowel": lambda word: re.sub("[aeiou]", r"\g<0>" * 5, word, count=1),
    "an inner space": lambda word: f"{word[:2]} {word[2:]}",
    "a letter between all letters": "x".join,
    "commas for spaces": "you,{},there".format,
}


def reference_kernel(word_a: str, word_b: str, max_skipped: int | None) -> float:
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            skipped = third - first - 2
            if max_skipped is None or skipped <= max_skipped:
                weights[padded[first] + padded[second] + padded[third]] += (
                    DECAY**skipped
                )
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * subsequence_weights(right)[key]
            for key, weight in subsequence_weights(left).items()
        )

    return dot_product(word_a, word_b) ** 2 / (
        dot_product(word_a, word_a) * dot_product(word_b, word_b)
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_text(seed, 12), 0) for seed in range(300)]
    toxic = [
        (f"{generate_text(seed, 5)} {INSULTS[seed % 5]} {generate_text(-seed, 5)}.", 1)
        for seed in range(300, 400)
    ]
    invalid = [(None, 1), ("", 0), ("blockhead", None)]
    return fit_toxicity(
        spark.createDataFrame(clean + toxic + invalid, "text string, toxic int")
    )


@pytest.mark.parametrize("max_skipped", [None, 2])
def test_kernel_and_nystrom_features_match_reference(max_skipped):
    landmarks = LandmarkKernel(
        ["banana", "bandana", "a", "größe", "\U00020000b"], max_skipped
    )
    words = [
        "banana",
        "bxanana",
        "nab",
        "aaaaaaaa",
        "grösse",
        "z",
        "a\U00020000b",
        "bxxxxxxxxxxan",
    ]
    expected = np.array(
        [
            [
                reference_kernel(word, landmark, max_skipped)
                for landmark in landmarks.words
            ]
            for word in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected)
    assert landmarks.features(words) @ landmarks.features(
        landmarks.words
    ).T == pytest.approx(expected, abs=1e-9)


def test_obfuscation_matcher_only_matches_rare_words():
    matcher = ObfuscationMatcher(
        ["fool", "oaf"], ["football", "loaf", "foolery"], np.array([2, 9, 1])
    )
    actual = matcher.features(
        ["fxoxoxl", "football", "foolery", "fool", "loof", "a", "foolaf"]
    )
    skipped = [
        [3, np.inf],
        [np.inf] * 2,
        [3, np.inf],
        [np.inf] * 2,
        [np.inf] * 2,
        [np.inf] * 2,
        [2, 3],
    ]
    assert actual == pytest.approx(SPELLING_DECAY ** np.array(skipped))


def test_scores_match_per_word_reference(model):
    texts = [
        f"{generate_text(seed, 5 * seed)} {word}"
        for seed, word in enumerate(["halfwit", "ta", "bufxfoon halfwit"], 1)
    ]
    for row in model.score(make_corpus(enumerate(texts))).collect():
        margins = {word: model.machine.margins([word])[0] for word in row.text.split()}
        insult_count = sum(
            min(1, max(0, 0.5 + 1.5 * (margin - model.midpoint)))
            for margin in margins.values()
        )
        log_odds = model.coefficients @ [
            1,
            np.log(1 + insult_count),
            np.log(1 + len(margins)),
        ]
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))
        assert row.worst_word == max(margins, key=margins.get)


def test_worst_word_ties_break_alphabetically():
    assert (
        ToxicityModel(np.zeros(3))
        .score(make_corpus([(1, "pear apple quince")]))
        .first()
        .worst_word
        == "apple"
    )


def test_fit_with_unbounded_training_config(spark):
    rows = [
        (f"{generate_text(seed, 6)} {'halfwit' * (seed % 4 == 0)}", int(seed % 4 == 0))
        for seed in range(120)
    ]
    exact_model = fit_toxicity(
        spark.createDataFrame(rows, ["text", "toxic"]),
        training=TrainingConfig(64, None, None),
    )
    scores = dict(
        exact_model.score(make_corpus([(1, "ta haxxlfwit ri"), (2, "ta mone ri")]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > 0.5 > scores[2]


def test_recall_is_at_least_90_percent_for_each_obfuscation(spark, large_dir):
    docs = read_documents(spark, large_dir)
    labels = read_labels(spark, large_dir)
    fitted_model = fit_toxicity(docs, labels)
    insults = fitted_model.machine.spellings.insults[:10]
    rows = [
        (name, f"this is the {obfuscate(word)} that was on it")
        for name, obfuscate in OBFUSCATIONS.items()
        for word in insults
    ]
    scored_df = fitted_model.score(
        spark.createDataFrame(
            [*rows, ("none", "this is the one that was on it")], ["name", "text"]
        )
    )
    detections = Counter(row.name for row in scored_df.collect() if row.score >= 0.3)
    assert set(detections) == set(OBFUSCATIONS) and min(detections.values()) >= 9


def test_normalize_words_cleans_joins_and_windows_tokens():
    long_word = "abcdefghijklmnopqrstuvwxyz" * 2
    words = normalize_words(
        pa.array(["So, a B-I-G 1 f o o l!", "o", "", f"{long_word} end", "?"])
    )
    tokens = words.distinct.take(words.numbers).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [
        ["so", "a", "big", "fool"],
        ["o"],
        [],
        [long_word[:32], long_word[16:48], long_word[32:], "end"],
        [],
    ]


def test_obfuscated_insults_score_high_and_clean_text_scores_low(model):
    obfuscated = ["BLOCKHEAD!", "b.l.o.c.k.h.e.a.d", "h a l f w i t", "buff0on"]
    obfuscated += ["nincomxpoop", "dunderrheead", "halfqwit"]
    texts = [
        f"{generate_text(7, 6)} {word} {generate_text(8, 4)}" for word in obfuscated
    ]
    texts += [generate_text(seed, 11) for seed in range(900, 950)]
    scores = [
        row.score
        for row in model.score(make_corpus(enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert min(scores[: len(obfuscated)]) > 0.5 and max(scores[len(obfuscated) :]) < 0.1


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(model):
    rows = with_edge_case_rows([f"{generate_text(1, 300_000)} halfwit buffoon"])
    scored_rows = model.score(make_corpus(rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.worst_word in INSULTS for row in scored_rows if row.score > 0.5] == [
        True,
        True,
    ]
    assert {
        (row.score, row.worst_word)
        for row in scored_rows
        if not (row.text or "").strip()
    } == {(0, None)}


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0), ([("ta ri", 0)], 0), ([("ta ri", 1)], 1), ([("ta", 0), ("?", 1)], 0.5)],
)
def test_score_falls_back_to_base_rate_without_words_from_both_classes(
    spark, rows, score
):
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(make_corpus([(1, "mo ne")])).first().score == pytest.approx(
        score, abs=1e-6
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scored_df = (
        plans.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_labels(spark, large_dir), "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in scored_df.collect())
    assert confusion[1, 1] > 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    scores_df = plans.toxicity_scores(spark, small_dir).cache()
    labels_df = read_labels(spark, small_dir).join(
        scores_df.select("doc_id", "held_out"), "doc_id"
    )
    labels_df.withColumn(
        "toxic", F.expr("if(held_out, 1 - toxic, toxic)")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = read_documents(spark, small_dir).withColumns(
        dict.fromkeys(["lang", "source"], F.lit("x"))
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        plans.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect())
    )
