"""Test language identification on synthetic languages and held-out documents."""

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.language_id import (
    FEATURE_BITS,
    UNDETERMINED,
    fit_languages,
    gram_counts,
)
from stepwell.llm.sources import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows

# Synthetic languages. "bb" is written in two scripts.
SYLLABLES = [
    ("aa", "ta ri mo ne ku"),
    ("bb", "sch ung ber eit zw"),
    ("bb", "ша ун бер ит зв"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 10 + seed, syllables))
        for lang, syllables in SYLLABLES
        for seed in range(40)
    ]
    invalid_rows = [(None, "ta ri"), ("cc", None), ("cc", "123 ?")]
    return fit_languages(
        spark.createDataFrame(rows + invalid_rows, "lang string, text string")
    )


def reference_features(text: str) -> Counter:
    def hash_ngram(ngram: str) -> int:
        state = 0
        for char in ngram:
            state = (
                ((state ^ state >> 15) + (1 if char == " " else ord(char) + 1))
                * 0x9E3779B1
                % 2**32
            )
        return state >> (32 - FEATURE_BITS)

    words = [
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]
    padded = f" {' '.join(words)} " if words else ""
    return Counter(
        hash_ngram(padded[pos : pos + size])
        for size in (1, 2, 3)
        for pos in range(len(padded) - size + 1)
    )


def test_predictions_match_reference_cosine_similarity_to_language_centroids(spark):
    training_rows = [
        (lang, generate_text(seed, 12, syllables))
        for lang, syllables in SYLLABLES
        for seed in range(8)
    ]
    doc_freq = Counter(
        feature for _, text in training_rows for feature in reference_features(text)
    )

    def l2_normalize(weights: dict) -> Counter:
        norm = math.hypot(*weights.values())
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    def compute_tfidf(text: str) -> Counter:
        idf = {
            feature: 1 + math.log((1 + len(training_rows)) / (1 + doc_freq[feature]))
            for feature in reference_features(text)
        }
        return l2_normalize(
            {
                feature: (1 + math.log(count)) * idf[feature]
                for feature, count in reference_features(text).items()
            }
        )

    vectors_by_lang = {
        name: [compute_tfidf(text) for lang, text in training_rows if lang == name]
        for name in ("aa", "bb")
    }
    centroids = {
        name: l2_normalize(sum(vectors, Counter()))
        for name, vectors in vectors_by_lang.items()
    }
    fitted_model = fit_languages(
        spark.createDataFrame(training_rows, "lang string, text string"),
        centroids_per_language=1,
    )
    for row in fitted_model.predict(
        make_corpus(
            with_edge_case_rows(
                generate_text(50, 9, syllables) for _, syllables in SYLLABLES
            )
        )
    ).collect():
        weights = compute_tfidf(row.text or "")
        similarities = {
            lang: sum(centroid[feature] * weights[feature] for feature in weights)
            for lang, centroid in centroids.items()
        }
        assert row.score == pytest.approx(max(similarities.values()), abs=1e-5)
        assert row.lang_pred == (
            max(similarities, key=similarities.get) if weights else UNDETERMINED
        )


def test_breaks_ties_alphabetically_by_language(spark):
    training_df = spark.createDataFrame(
        [(lang, "ta ri mo") for lang in ("zz", "aa", "mm")], "lang string, text string"
    )
    assert (
        fit_languages(training_df)
        .predict(make_corpus([(1, "mo ta")]))
        .first()
        .lang_pred
        == "aa"
    )


def test_held_out_labels_and_source_column_do_not_affect_predictions(
    spark, small_dir, tmp_path
):
    lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)")
    relabeled_df = read_documents(spark, small_dir).withColumns(
        {"lang": lang, "source": F.lit("elsewhere")}
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            plans.predicted_languages(spark, data_dir).collect()
            for data_dir in (small_dir, str(tmp_path))
        )
    )


def test_counts_ngrams_over_lowercased_letters():
    normalized = " ab ab é "
    ngrams = Counter(
        normalized[pos : pos + size]
        for size in (1, 2, 3)
        for pos in range(len(normalized) - size + 1)
    )
    assert sorted(gram_counts("Ab,  1 aB\nÉ!")[1]) == sorted(ngrams.values())


def test_detects_each_script_and_rejects_unknown_language(model):
    texts = [generate_text(99, 30, syllables) for _, syllables in SYLLABLES] + [
        generate_text(1, 30, "λο γο ς με τα")
    ]
    predictions = (
        model.predict(make_corpus(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[:3]] == [
        (lang, False) for lang, _ in SYLLABLES
    ]
    assert (
        min(row.score for row in predictions[:3]) > 0.85
        and predictions[3].rejected
        and predictions[3].lang_pred in ("aa", "bb")
    )


def test_only_texts_without_letters_are_undetermined(model):
    rows = with_edge_case_rows([generate_text(1, 300_000), "12 + ½ = ٣ 😀 ́"])
    predictions = model.predict(make_corpus(rows)).collect()
    assert len(predictions) == len(rows) and set(model.languages) == {"aa", "bb"}
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred != UNDETERMINED
        ) == has_letter and 0 <= row.score <= has_letter


def test_model_fit_on_empty_input_predicts_undetermined():
    docs = make_corpus([(1, "ta ri")])
    assert fit_languages(docs.limit(0)).predict(docs).first()[-3:] == (
        UNDETERMINED,
        0,
        True,
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = plans.predicted_languages(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    metrics_df = predictions_df.filter("held_out").selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))", "count(*)"
    )
    accuracy, rejection_rate, count = metrics_df.first()
    assert accuracy > 0.98 and rejection_rate < 0.05 and 200 < count < 300
