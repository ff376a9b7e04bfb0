"""PCA whitening of embeddings: project onto the top principal components and scale each to unit variance.

Spark aggregates the vector sums, then the outer products of the centered vectors. Only these aggregates are collected,
so the driver holds one d x d matrix for vectors of dimension d, regardless of the row count. The eigenvectors are
computed by the `feast` module.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import IntegralType

from stepwell.functions.columns import ColumnOrName
from stepwell.llm.arrays import bounds_of
from stepwell.llm.feast import compute_top_eigenpairs

# Larger entries are treated as infinite, because their sum of squares could overflow a double.
MAX_ABS_ENTRY = 1e140

_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class FixedPointQuantizer:
    """Quantizes each entry c to the integer floor(scale * c) + zero_point, so that vector sums are exact."""

    scale: int
    zero_point: int = 0

    def quantize(self, values: np.ndarray) -> np.ndarray:
        """Quantize `values`, returning NaN for any that are non-finite or too large to store exactly in a double."""
        representable = np.where(np.abs(values) < 2.0**52 / self.scale, values, np.nan)
        return np.floor(representable * self.scale) + self.zero_point


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Whitening model fitted on `count` vectors: their `sums`, `components` (one per column) and `variances`.

    If `grid` is set, these statistics describe the quantized vectors, and every method quantizes its input.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    grid: FixedPointQuantizer | None = None

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, df: DataFrame, *, vector_col: str = "embedding") -> DataFrame:
        """Add `whitened`, the centered vector projected onto each component and scaled to unit variance.

        The result is null for invalid vectors (see `fit_whitening`). No shuffle is needed, and all rows are preserved
        in order, including duplicates and rows with nulls in other columns. Empty input produces empty output. An
        existing `whitened` column is overwritten.
        """
        return df.withColumn(
            "whitened", F.arrow_udf(self._whiten, "array<double>")(vector_col)
        )

    def identity_error(self, df: DataFrame, *, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance of `df` and the identity matrix.

        On the training data this is only rounding error; on new data it measures drift. It is 0 if the model has no
        components.
        """
        num_components = len(self.variances)
        covariance = _compute_covariance(
            df.select(vector_col),
            lambda batch: self._project(batch)[1],
            np.zeros(num_components),
        )
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))

    def deviation(self, vector: ColumnOrName) -> Column:
        """Return the exact squared distance of an integer vector from the mean, scaled by `count` squared.

        Exact arithmetic keeps outlier rankings reproducible across machines. The result is null if the vector is
        invalid or the value exceeds 38 digits.
        """
        return F.arrow_udf(self._deviations, f"decimal({_DECIMAL_PRECISION},0)")(vector)

    def _project(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_valid, matrix = _extract_valid_vectors(vectors, len(self.sums), self.grid)
        return is_valid, (matrix - _mean(self.sums, self.count)) @ (
            self.components / np.sqrt(self.variances)
        )

    def _whiten(self, vectors: pa.Array) -> pa.Array:
        is_valid, whitened = self._project(vectors)
        offsets = pa.array(bounds_of(is_valid * len(self.variances)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(whitened.ravel()), mask=pa.array(~is_valid)
        )

    def _deviations(self, vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _extract_valid_vectors(vectors, len(self.sums), self.grid)
        count = max(self.count, 1)
        floor_mean = (self.sums // count).astype(np.int64)
        remainders = (self.sums % count).astype(np.int64)
        diffs = matrix.astype(np.int64) - floor_mean
        if (
            max(int(np.abs(diffs).max(initial=0)), self.count) ** 2 * len(floor_mean)
            >= 2**63
        ):
            diffs = diffs.astype(object)
            remainders = remainders.astype(object)
        squared_norms = (diffs * diffs).sum(axis=1).astype(object)
        cross_terms = (diffs @ remainders).astype(object)
        distances = (
            self.count**2 * squared_norms
            - 2 * self.count * cross_terms
            + int(remainders @ remainders)
        )
        deviations = np.full(len(vectors), None)
        deviations[is_valid] = [
            Decimal(value) if value < 10**_DECIMAL_PRECISION else None
            for value in distances
        ]
        return pa.array(deviations, pa.decimal128(_DECIMAL_PRECISION))


def fit_whitening(
    df: DataFrame,
    *,
    components: int = 8,
    grid: FixedPointQuantizer | None = None,
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Fit the mean and top `components` of all valid vectors in two passes, using the population covariance.

    A vector is valid if all its entries are finite and it has the most common length among such vectors, with ties
    going to the greater length. Null and empty vectors are invalid. Duplicate rows are each counted, and other columns
    are ignored. Zero-variance directions are dropped, so the model has no components if the input is empty or has
    fewer than two distinct vectors. Components with equal variance are in an arbitrary but deterministic order.
    """
    vectors_df = df.select(F.col(vector_col).alias("vector"))
    count, sums = _sums(vectors_df, grid)
    mean = _mean(sums, count)
    covariance = _compute_covariance(
        vectors_df,
        lambda batch: _extract_valid_vectors(batch, len(mean), grid)[1],
        mean,
    )
    has_variance = np.trace(covariance) > np.finfo(float).eps ** 2 * (mean @ mean)
    variances, eigenvectors = compute_top_eigenpairs(
        covariance, components if has_variance else 0
    )
    return WhiteningModel(
        count, sums, eigenvectors, variances, float(np.trace(covariance)), grid
    )


def _sums(
    vectors_df: DataFrame, grid: FixedPointQuantizer | None
) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum of the valid vectors. Integer sums are exact, even beyond 64 bits."""
    is_integral = grid is not None or isinstance(
        vectors_df.schema[0].dataType.elementType, IntegralType
    )
    total_type = pa.decimal128(_DECIMAL_PRECISION) if is_integral else pa.float64()

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in (
                pc.list_value_length(batch[0]).drop_null().unique().to_pylist()
            ):
                if len(matrix := _extract_valid_vectors(batch[0], length, grid)[1]):
                    totals = pa.array(
                        (
                            _exact_column_sums(matrix)
                            if is_integral
                            else matrix.sum(axis=0)
                        ),
                        total_type,
                    )
                    shape_columns = {
                        "length": [length] * length,
                        "n": [len(matrix)] * length,
                    }
                    yield pa.record_batch(
                        shape_columns | {"place": np.arange(length), "total": totals}
                    )

    schema = f"length bigint, n bigint, place bigint, total {from_arrow_type(total_type).simpleString()}"
    totals = vectors_df.mapInArrow(sum_batches, schema).groupBy("length", "place")
    totals = totals.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    per_length_df = totals.groupBy("n", "length").agg(
        F.expr("sort_array(collect_list(struct(place, total))).total")
    )
    count, _, sums = per_length_df.orderBy(F.desc("n"), F.desc("length")).first() or (
        0,
        0,
        [],
    )
    return count, (
        np.array([int(total) for total in sums], object)
        if is_integral
        else np.array(sums, float)
    )


def _exact_column_sums(matrix: np.ndarray) -> list[int]:
    """Sum integer columns exactly, accumulating the high and low 32 bits separately to avoid overflow."""
    high, low = (
        half.sum(axis=0).astype(object)
        for half in np.divmod(matrix.astype(np.int64), 2**32)
    )
    return (high * 2**32 + low).tolist()


def _mean(sums: np.ndarray, count: int) -> np.ndarray:
    return (sums / max(count, 1)).astype(float)


def _compute_covariance(
    vectors_df: DataFrame,
    to_matrix: Callable[[pa.Array], np.ndarray],
    center: np.ndarray,
) -> np.ndarray:
    """Compute the covariance of the rows that `to_matrix` extracts from a single-column DataFrame.

    `center` should be at or near the mean. Each row is augmented with a constant 1, so the Gram matrix also holds the
    count and the sums, which correct for any remaining offset from the mean.
    """
    dim = len(center)
    if not dim:
        return np.zeros((0, 0))

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            centered = np.pad(
                to_matrix(batch[0]) - center, [(0, 0), (0, 1)], constant_values=1
            )
            gram += centered.T @ centered
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    totals = (
        vectors_df.mapInArrow(compute_partition_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((dim + 1, dim + 1))
    upper.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    moments = (upper + np.triu(upper, 1).T) / max(upper[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _extract_valid_vectors(
    vectors: pa.Array, dim: int, grid: FixedPointQuantizer | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    values = (
        vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False).astype(float)
    )
    matrix = (grid.quantize(values) if grid else values).reshape(
        np.count_nonzero(is_valid), dim
    )
    is_finite = (np.abs(matrix) < MAX_ABS_ENTRY).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
