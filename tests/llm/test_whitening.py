"""Tests for contour integration against a full eigendecomposition, and whitening against NumPy, on synthetic data."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.llm import plans
from stepwell.llm.feast import TridiagonalEigensolver, compute_top_eigenpairs
from stepwell.llm.whitening import FixedPointQuantizer, fit_whitening

SPECTRA = {
    "spread": np.arange(40, 0, -1.0),
    "steep": 0.2 ** np.arange(30),
    "nearly equal": 1 + 1e-13 * np.arange(30, 0, -1),
    "close": 1 + 1e-7 * np.arange(50, 0, -1),
    "tied across the cut": np.repeat([9.0, 4.0, 1.0], [5, 12, 20]),
    "low rank": np.array([3e20, 2e20, 1e20, *[0] * 30]),
    "one dimension": np.array([7e-30]),
    "wide": np.linspace(2, 1, 300),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, None, 3.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e300, 0.0, 0.0],
]


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = (eigenvectors * eigenvalues) @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def embeddings(vectors: list, element_type: str = "double") -> DataFrame:
    rows = [(index or None, vector) for index, vector in enumerate(vectors)]
    return SparkSession.active().createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("per_interval", [1, 8])
def test_finds_all_top_eigenpairs(name, per_interval):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors = compute_top_eigenpairs(matrix, 8, per_interval)
    expected = SPECTRA[name][SPECTRA[name] > 0][:8]
    assert values == pytest.approx(expected, rel=0, abs=1e-13 * expected[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert (vectors.max(axis=0) == np.abs(vectors).max(axis=0)).all()


def test_eigenpairs_of_diagonal_and_zero_matrices():
    values, vectors = compute_top_eigenpairs(np.diag([1.0, 4.0, 0.0, 2.0]), 8)
    assert values == pytest.approx([4, 2, 1]) and vectors == pytest.approx(
        np.eye(4)[:, [1, 3, 0]]
    )
    assert compute_top_eigenpairs(np.zeros((3, 3)), 8)[1].shape == (3, 0)


def test_inertia_counts_and_contour_projection():
    matrix, vectors = make_matrix_with_spectrum(
        np.array([50.0, 21.0, 20.0, 3.0, 2.0, 1.0])
    )
    solver = TridiagonalEigensolver(matrix)
    assert solver.count_above([0, 2.5, 20.5, 49, 51]).tolist() == [6, 4, 2, 1, 0]
    assert solver.project(np.eye(6), 18, 23) == pytest.approx(
        vectors[:, 1:3] @ vectors[:, 1:3].T, abs=1e-6
    )


def test_raises_when_contour_projection_misses_an_eigenvalue(monkeypatch):
    matrix, vectors = make_matrix_with_spectrum(np.arange(20, 0, -1.0))
    monkeypatch.setattr(
        TridiagonalEigensolver,
        "project",
        lambda _, basis, *bounds: vectors[:, 1 : basis.shape[1] + 1],
    )
    with pytest.raises(ArithmeticError, match="Only 1 of the 2 eigenvalues"):
        TridiagonalEigensolver(matrix).eigenvectors_between(18.5, 20.5)


def test_whitening_matches_numpy_with_large_offset_and_invalid_rows():
    valid = np.random.default_rng(2).normal(size=(60, 3)) * [1, 5, 0.2] + 1e9
    valid = np.vstack([valid, *[valid[:1]] * 30])
    df = embeddings([*valid.tolist(), *INVALID_VECTORS]).withColumns(
        dict.fromkeys(["Whitened", "vector"], F.lit("mine"))
    )
    model = fit_whitening(df)
    actual = model.transform(df).orderBy("vec_id").collect()
    variances, components = np.linalg.eigh(np.cov(valid.T, bias=True))
    expected = ((valid - valid.mean(axis=0)) @ components / np.sqrt(variances))[:, ::-1]
    assert np.abs([row.whitened for row in actual[:90]]) == pytest.approx(
        np.abs(expected), abs=1e-4
    )
    assert [(row.whitened, row.vector) for row in actual[90:]] == [
        (None, "mine")
    ] * len(INVALID_VECTORS)
    assert model.count == 90 and model.identity_error(df) < 1e-9 < model.identity_error(
        df.filter("vec_id < 60")
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = embeddings(vectors)
    model = fit_whitening(df)
    assert [row.whitened for row in model.transform(df).collect()] == [
        vector and [] for vector in vectors
    ]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        model.identity_error(df) == 0
        and plans.whitened_embeddings(spark, str(tmp_path)).isEmpty()
    )


def test_identical_vectors_have_zero_variance_despite_rounded_mean():
    assert fit_whitening(embeddings([[0.1, 0.7, 1 / 3]] * 49)).explained == []


def test_fit_picks_larger_dimension_on_frequency_tie():
    assert (
        len(fit_whitening(embeddings([[1.0], [2.0], [1.0, 2.0], [3.0, 1.0]])).sums) == 2
    )


def test_deviations_are_exact_beyond_64_bits():
    vectors = [[2**51, -3], [-(2**51) + 1, 8], [5, 5]]
    df = embeddings(vectors, "bigint")
    actual = (
        df.orderBy("vec_id").select(fit_whitening(df).deviation("embedding")).collect()
    )
    sums = list(map(sum, zip(*vectors)))
    assert [row[0] for row in actual] == [
        sum((3 * x - total) ** 2 for x, total in zip(row, sums)) for row in vectors
    ]


def test_fixed_point_rounds_down_and_rejects_non_finite_values():
    df = embeddings(
        [[0.26, value] for value in (-0.26, math.nan, math.inf, None, -1e30)], "float"
    )
    model = fit_whitening(df, grid=FixedPointQuantizer(4, 10))
    assert (model.count, model.sums.tolist()) == (1, [11, 8])
    assert [row[0] for row in df.select(model.deviation("embedding")).collect()] == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_sums_are_exact_beyond_64_bits(spark):
    df = spark.range(5000, numPartitions=2).selectExpr(
        f"array({2**52} + id, -{2**52} - id % 7) AS embedding"
    )
    model = fit_whitening(df)
    offset_sums = [sum(range(5000)), -sum(i % 7 for i in range(5000))]
    assert model.sums.tolist() == [
        5000 * 2**52 + offset_sums[0],
        -5000 * 2**52 + offset_sums[1],
    ]
    assert (
        df.select(model.deviation("embedding")).first()[0]
        == offset_sums[0] ** 2 + offset_sums[1] ** 2
    )


def test_whitened_embeddings_plan_matches_numpy(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    variances, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(quantized.T, bias=True))
    )
    expected = (
        (quantized - quantized.mean(axis=0))
        @ components[:, :8]
        / np.sqrt(variances[:8])
    )

    result = (
        plans.whitened_embeddings(spark, medium_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 8)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:8] / variances.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12
