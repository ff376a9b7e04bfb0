"""Tests for model save/load round trips. All vectors and PII are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from stepwell.llm import model_store
from stepwell.llm.model_store import (
    load_pii_model,
    load_whitener,
    save_pii_model,
    save_whitener,
)
from stepwell.llm.pii import fit_examples
from stepwell.llm.pii_examples import generate_synthetic_examples
from stepwell.llm.whitening import FixedPointQuantizer, WhiteningModel, fit_whitening
from tests.llm.corpora import generate_text


@pytest.mark.parametrize(
    "count, grid",
    [(40, None), (40, FixedPointQuantizer(1024, 100_000)), (0, FixedPointQuantizer(8))],
)
def test_loaded_whitener_matches_fitted_model_on_unseen_vectors(
    spark, out, count, grid
):
    vectors = np.random.default_rng(0).normal(size=(60, 5)).tolist() + [None, []]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )
    fitted = fit_whitening(df.filter(f"vec_id < {count}"), components=3, grid=grid)
    save_whitener(spark, fitted, out)
    loaded = load_whitener(spark, out)
    assert (loaded.count, loaded.grid, loaded.explained) == (
        count,
        grid,
        fitted.explained,
    )
    assert loaded.transform(df).collect() == fitted.transform(df).collect()


def test_store_preserves_sums_over_64_bits_and_rejects_overwrite_and_wrong_model_type(
    spark, out
):
    model = WhiteningModel(
        2**40, np.array([2**70 + 1, -3], object), np.eye(2), np.ones(2), 2.0
    )
    save_whitener(spark, model, out)
    with pytest.raises(AnalysisException, match="already exists"):
        save_whitener(spark, model, out)
    with pytest.raises(ValueError, match="holds no personal-data model"):
        load_pii_model(spark, out)
    assert load_whitener(spark, out).sums.tolist() == [2**70 + 1, -3]


def test_pii_model_round_trips_and_rejects_changed_kinds(spark, out, monkeypatch):
    examples = generate_synthetic_examples([generate_text(1, 500)], 600)
    fitted = fit_examples(examples[:500])
    held_out_texts = pa.array([line for line, _ in examples[500:]])
    save_pii_model(spark, fitted, out)
    predictions = load_pii_model(spark, out).spans_of(held_out_texts)
    assert predictions == fitted.spans_of(held_out_texts)
    assert any(
        not is_pattern_match for spans in predictions for *_, is_pattern_match in spans
    )
    monkeypatch.setattr(model_store, "KINDS", model_store.KINDS[::-1])
    with pytest.raises(ValueError, match="other kinds"):
        load_pii_model(spark, out)
