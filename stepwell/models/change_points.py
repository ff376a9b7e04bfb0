"""Change point detection on each channel's weekly activation rate, using binary segmentation."""

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.rates import percent
from stepwell.settings import MIN_SAMPLE_SIZE

# Squared z threshold: the rates on either side of a split must differ by more than three standard errors.
MIN_SPLIT_SCORE = 9


def detect_change_points(
    weekly_df: DataFrame,
    min_rows: int = MIN_SAMPLE_SIZE,
    min_score: float = MIN_SPLIT_SCORE,
) -> DataFrame:
    """Recursively split each channel's weeks into periods with different activation rates.

    A split needs at least `min_rows` on each side and a score above `min_score`, where the score is the squared
    two-proportion z statistic. The search uses only the total and activated counts for each week.
    """

    @F.pandas_udf("array<int>")
    def period_starts_udf(sizes: pd.Series, activated: pd.Series) -> pd.Series:
        channel_counts = zip(sizes, activated)
        return pd.Series(
            [
                _find_period_starts(n.tolist(), k.tolist(), min_rows, min_score)
                for n, k in channel_counts
            ]
        )

    sorted_weeks = F.expr(
        "sort_array(collect_list(struct(week, n, n_activated))) AS weeks"
    )
    return (
        weekly_df.where("week IS NOT NULL")
        .groupBy("channel")
        .agg(sorted_weeks)
        .withColumn("period", period_starts_udf("weeks.n", "weeks.n_activated"))
        .select("channel", F.inline(F.arrays_zip("weeks", "period")))
        .groupBy("channel", "period")
        .agg(
            F.min("weeks.week").alias("first_week"),
            F.max("weeks.week").alias("last_week"),
            F.sum("weeks.n").alias("n"),
            percent(F.sum("weeks.n_activated"), F.sum("weeks.n")).alias(
                "activation_rate"
            ),
        )
        .drop("period")
    )


def _find_period_starts(
    sizes: list[int], activated: list[int], min_rows: int, min_score: float
) -> list[int]:
    """Return the start index of each week's period. Scores are exact fractions, so rounding cannot affect ties."""
    cum_sizes = list(accumulate(sizes, initial=0))
    cum_activated = list(accumulate(activated, initial=0))

    def score_split(start: int, split: int, end: int) -> Fraction:
        n = cum_sizes[end] - cum_sizes[start]
        k = cum_activated[end] - cum_activated[start]
        n_left = cum_sizes[split] - cum_sizes[start]
        k_left = cum_activated[split] - cum_activated[start]
        if min(n_left, n - n_left) < min_rows or k in (0, n):
            return Fraction(0)
        return Fraction(
            n * (k * n_left - k_left * n) ** 2, n_left * (n - n_left) * k * (n - k)
        )

    period_starts = [0] * len(sizes)
    pending_segments = [(0, len(sizes))]
    while pending_segments:
        start, end = pending_segments.pop()
        scores = [score_split(start, split, end) for split in range(start + 1, end)]
        if scores and max(scores) > min_score:
            split = start + 1 + scores.index(max(scores))
            period_starts[split:end] = [split] * (end - split)
            pending_segments += [(start, split), (split, end)]
    return period_starts
