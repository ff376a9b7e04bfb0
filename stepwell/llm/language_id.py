"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams. Spherical k-means fits
several centroids per language, since texts can vary in script, genre or length. Each centroid also has a radius,
beyond which a text is rejected as an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.llm.arrays import bounds_of, to_code_points, scalar_text_udf
from stepwell.llm.frames import (
    sample_per_label,
    stored,
    text_of,
    with_struct_fields,
    with_sampling_columns,
)

UNDETERMINED = "und"

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted classifier. Column k of `centroids` represents `languages[k]`, with maximum cosine distance `radii[k]`."""

    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray
    idf: np.ndarray

    def predict(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, the language of each text's nearest centroid, and `score`, their cosine similarity.

        `rejected` is true if the text is outside that centroid's radius, in which case the prediction is only a best
        guess. Ties go to the language that sorts first. A text that is null or has no letters is `UNDETERMINED`,
        scores 0 and is rejected. The same applies to every text if the model has no languages.

        Texts are never truncated. Every row gets a prediction, including duplicates and rows with nulls in other
        columns, and empty input gives empty output. Existing columns with the same name as an output are overwritten.
        """
        classify_udf = scalar_text_udf(
            "lang_pred string, score double, rejected boolean", self._classify
        )
        return with_struct_fields(docs, classify_udf(text_of(text_col)))

    def _classify(self, text: str) -> tuple[str, float, bool]:
        features, counts = gram_counts(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        similarities = (
            weights @ self.centroids.take(features, axis=0) / np.sqrt(weights @ weights)
        )
        nearest = similarities.argmax()
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, bool(1 - score > self.radii[nearest])


def fit_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_bytes: int = 2_000_000,
    max_languages: int = 256,
    tolerance: float = 0.5,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a `LanguageModel` on a sample of untruncated texts, limited to `sample_bytes` per language.

    Rows with no language or no letters are ignored, and duplicates count once. A centroid accepts texts whose cosine
    similarity is at least `tolerance` times the 5th percentile of its members' similarities. Model size grows with the
    number of languages; more than `max_languages` raises a `ValueError`.
    """
    examples = with_sampling_columns(
        docs.select(F.col(lang_col).alias("label"), text_of(text_col).alias("text"))
    )
    count_ngrams_udf = scalar_text_udf(
        "features array<int>, counts array<int>", gram_counts
    )
    vectors = with_struct_fields(
        sample_per_label(examples, sample_bytes, max_languages),
        count_ngrams_udf("text"),
    )
    vectors = stored(
        vectors.filter("size(features) > 0").withColumn("text", F.xxhash64("text"))
    )

    feature_counts = (
        vectors.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        feature_counts["feature"].to_numpy(),
        feature_counts["count"].to_numpy(),
        2**FEATURE_BITS,
    )
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_freqs))).astype(np.float32)

    def fit_centroids(samples: pa.Table) -> pa.Table:
        clusters = list(
            _fit_spherical_kmeans(
                samples.sort_by("text"), idf, centroids_per_language, tolerance
            )
        )
        centroids = pa.array([centroid.tobytes() for centroid, _ in clusters])
        radii = [radius for _, radius in clusters]
        return pa.table(
            {
                "label": samples["label"].take([0] * len(clusters)),
                "centroid": centroids,
                "radius": radii,
            }
        )

    centroids_df = vectors.groupBy("label").applyInArrow(
        fit_centroids, "label string, centroid binary, radius double"
    )
    rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, 2**FEATURE_BITS)
    return LanguageModel(
        [row.label for row in rows],
        centroids.T.copy(),
        np.array([row.radius for row in rows]),
        idf,
    )


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of the lowercased text and their counts. Non-letters only separate words."""
    code_points = to_code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    code_points = (code_points * is_letter)[
        is_letter | np.append(is_letter[1:], True)
    ] + 1
    mix_hash = partial(np.multiply, np.uint32(0x9E3779B1))
    ngram_hashes = [mix_hash(code_points)]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            mix_hash(
                (ngram_hashes[-1][:-1] ^ ngram_hashes[-1][:-1] >> 15)
                + code_points[length:]
            )
        )
    features, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts.astype(np.int32)


def _fit_spherical_kmeans(
    samples: pa.Table, idf: np.ndarray, k: int, tolerance: float
) -> Iterator[tuple[np.ndarray, float]]:
    """Run spherical k-means on one language's samples and yield the centroid and radius of each non-empty cluster."""
    feature_lists = samples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    sizes = feature_lists.value_lengths().to_numpy()
    starts = bounds_of(sizes)[:-1]
    weights = (
        1 + np.log(samples["counts"].combine_chunks().flatten().to_numpy())
    ) * idf[features]
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, starts)), sizes)

    assignments = np.arange(len(sizes)) % k
    for _ in range(20):
        sums = np.bincount(
            np.repeat(assignments, sizes) << FEATURE_BITS | features,
            weights,
            k << FEATURE_BITS,
        )
        sums = sums.reshape(k, -1)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        similarities = np.array(
            [
                np.add.reduceat(centroid[features] * weights, starts)
                for centroid in centroids
            ]
        )
        assignments, previous_assignments = similarities.argmax(axis=0), assignments
        if (assignments == previous_assignments).all():
            break
    for cluster_id in np.unique(assignments):
        p5_similarity = np.quantile(
            similarities[cluster_id, assignments == cluster_id], 0.05
        )
        yield centroids[cluster_id].astype(np.float32), float(
            1 - tolerance * p5_similarity
        )
