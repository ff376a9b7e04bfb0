"""Bootstrap confidence estimates for each channel's worst funnel step."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.funnels import with_drops
from stepwell.operators.population import repartition_by_channel
from stepwell.settings import MIN_SAMPLE_SIZE

# Keeps the standard error of each estimated probability at or below 0.012.
NUM_RESAMPLES = 2000


def bootstrap_worst_step_probabilities(
    channels_df: DataFrame,
    funnel: Funnel,
    num_resamples: int = NUM_RESAMPLES,
    min_rows: int = MIN_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Estimate the probability that each step is the worst by resampling a channel's merchants with replacement.

    `channels_df` holds per-channel counts, including `reached`. Each resample is a single multinomial draw over the
    merchants' last steps, so the cost is independent of channel size. Each channel gets its own random seed.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_udf(
        sizes: pd.Series, reached: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_channel(*channel, num_resamples)
                for channel in zip(sizes, reached, seeds)
            ]
        )

    channel_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "channel"), 1)
    eligible_df = repartition_by_channel(channels_df.where(F.col("n") >= min_rows))
    resampled_df = eligible_df.withColumn(
        "chances", bootstrap_udf("n", "reached", channel_seed)
    )
    steps_df = with_drops(resampled_df).select(
        "*", F.posexplode("chances").alias("index", "worst_chance")
    )
    step_order = F.col("index") + 2
    return steps_df.select(
        "channel",
        funnel.key_at(step_order).alias("step_key"),
        "n",
        (step_order == F.col("worst.step_order")).alias("is_worst"),
        "worst_chance",
    )


def _bootstrap_channel(
    size: int, reached: np.ndarray, seed: int, num_resamples: int
) -> np.ndarray:
    last_step_counts = -np.diff([size, *reached[1:], 0])
    draws = np.random.default_rng(seed).multinomial(
        size, last_step_counts / size, num_resamples
    )
    at_risk = draws[:, ::-1].cumsum(axis=1)[:, ::-1]
    drop_rates = (draws / np.maximum(at_risk, 1))[:, 1:-1]
    return (
        np.bincount(drop_rates.argmax(axis=1), minlength=drop_rates.shape[1])
        / num_resamples
    )
