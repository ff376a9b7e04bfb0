"""Keeping a fitted whitener or personal-data model, so that every later batch is treated like the first.

A model is a few named arrays, whose size does not depend on the corpus. They are stored as a Parquet table, on any
file system that Spark can reach, and in NumPy's plain format: loading a model runs no code from it.
"""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from stepwell.llm.pii import PiiModel
from stepwell.llm.pii_patterns import KINDS
from stepwell.llm.semi_markov import SemiMarkovCRF
from stepwell.llm.whitening import FixedPointQuantizer, WhiteningModel


def save_whitener(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model, failing if `path` exists. Integer sums are stored as strings because they can exceed 64 bits."""
    arrays = {
        "count": model.count,
        "sums": model.sums.astype(str) if model.sums.dtype == object else model.sums,
        "components": model.components,
        "variances": model.variances,
        "total_variance": model.total_variance,
        "grid": [model.grid.scale, model.grid.zero_point] if model.grid else [],
    }
    _save_arrays(spark, "whitener", arrays, path)


def load_whitener(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a whitening model exactly as saved. Raises ValueError if `path` contains a different model type."""
    arrays = _load(spark, "whitener", path)
    sums = arrays["sums"]
    quantizer_params = arrays["grid"].tolist()
    return WhiteningModel(
        count=int(arrays["count"]),
        sums=(
            np.array([int(total) for total in sums], object)
            if sums.dtype.kind == "U"
            else sums
        ),
        components=arrays["components"],
        variances=arrays["variances"],
        total_variance=float(arrays["total_variance"]),
        grid=FixedPointQuantizer(*quantizer_params) if quantizer_params else None,
    )


def save_pii_model(spark: SparkSession, model: PiiModel, path: str) -> None:
    """Save the model, failing if `path` exists."""
    crf_arrays = {
        "keys": model.field.keys,
        "weights": model.field.weights,
        "transitions": model.field.transitions,
    }
    _save_arrays(
        spark,
        "personal-data model",
        crf_arrays | {"max_tokens": model.max_tokens, "kinds": KINDS},
        path,
    )


def load_pii_model(spark: SparkSession, path: str) -> PiiModel:
    """Load a PII model exactly as saved. Raises ValueError if the model type or its `KINDS` do not match."""
    arrays = _load(spark, "personal-data model", path)
    if tuple(arrays["kinds"]) != KINDS:
        raise ValueError(
            f"The model at {path} was trained for other kinds: {', '.join(arrays['kinds'])}"
        )
    return PiiModel(
        SemiMarkovCRF(arrays["keys"], arrays["weights"], arrays["transitions"]),
        int(arrays["max_tokens"]),
    )


def _save_arrays(
    spark: SparkSession, kind: str, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    rows = [
        {"kind": kind, "name": name, "content": _serialize_array(values)}
        for name, values in arrays.items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1).write.parquet(path)


def _load(spark: SparkSession, kind: str, path: str) -> dict[str, np.ndarray]:
    arrays_df = spark.read.schema("kind string, name string, content binary").parquet(
        path
    )
    rows = arrays_df.filter(arrays_df["kind"] == kind).collect()
    if not rows:
        raise ValueError(f"{path} holds no {kind}")
    return {row.name: np.load(BytesIO(row.content), allow_pickle=False) for row in rows}


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
