"""Stratified sampling of dropped merchants for exit surveys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.funnel import Funnel

SAMPLES_PER_STRATUM = 20


def sample_dropped_merchants(
    export: DataFrame,
    funnel: Funnel,
    sample_size: int = SAMPLES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `sample_size` merchants per channel and drop-off step, each with its sampling weight.

    Merchants are ranked by a hash of their ID, so the sample is uniform and deterministic across reruns and task
    retries. Spark keeps only the top `sample_size` rows per task before the shuffle, so no stratum is fully sorted.
    """
    stratum_keys = ["channel", "steps_completed"]
    candidates = (
        export.filter("channel IS NOT NULL")
        .groupBy("channel", "user_id")
        .agg(F.max("steps_completed").alias("steps_completed"))
        .filter(f"steps_completed BETWEEN 1 AND {funnel.last - 1}")
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "channel", "user_id"), "user_id"
    )
    sampled = candidates.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(F.col("sample_no") <= sample_size)
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        F.count("*").alias("population")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        "channel",
        funnel.key_after("steps_completed").alias("dropped_at_step"),
        "sample_no",
        "user_id",
        "population",
        F.expr(f"population / least(population, {sample_size}) AS sample_weight"),
    )
