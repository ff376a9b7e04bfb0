"""Plans for statistical estimation, sampling and prediction."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stepwell.models import (
    bootstrap,
    change_points,
    clusters,
    forecast,
    markov,
    predictors,
    raking,
    shrinkage,
)
from stepwell.operators.journeys import COMPLETION_WINDOW
from stepwell.operators.population import counts
from stepwell.operators.sampling import SAMPLES_PER_STRATUM, sample_dropped_merchants
from stepwell.operators.trends import compute_weekly_counts
from stepwell.plans.inputs import (
    RUN_DATE,
    read_events_and_funnel,
    read_export_population,
)
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.tables import read_table

# Training cutoff: models train on the weeks before this Monday and score the weeks from it onward.
SCORE_FROM = RUN_DATE - dt.timedelta(weeks=4)


def exit_survey_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLES_PER_STRATUM,
    seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of dropped merchants for an exit survey, stratified by channel and step."""
    return sample_dropped_merchants(
        read_table(spark, data_dir, "merchant_export"),
        read_funnel(spark, data_dir),
        size,
        seed,
    )


def worst_step_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the confidence in each channel's worst step by bootstrap resampling of its merchants."""
    funnel = read_funnel(spark, data_dir)
    return bootstrap.bootstrap_worst_step_probabilities(
        counts(read_export_population(spark, data_dir), ["channel"], funnel), funnel
    )


def launch_chance_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventually launching from each event type, per channel, using a Markov chain."""
    return markov.compute_launch_probabilities(*read_events_and_funnel(spark, data_dir))


def shrunken_activation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink activation rates toward a prior fitted across all channels, so that small channels are comparable."""
    return shrinkage.with_shrunken_rates(
        counts(read_export_population(spark, data_dir), ["channel"])
    )


def activation_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each channel's weekly activation rate to identify sustained shifts."""
    return change_points.detect_change_points(
        compute_weekly_counts(read_export_population(spark, data_dir))
    )


def mix_adjusted_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make channels comparable by reweighting each to the company-wide mix of device, business type and seller type."""
    return raking.compute_mix_adjusted_rates(read_export_population(spark, data_dir))


def activation_propensity(
    spark: SparkSession, data_dir: str, *, score_from: dt.date = SCORE_FROM
) -> DataFrame:
    """Predict each recent merchant's activation probability from features available at signup."""
    return predictors.predict_activation_propensity(
        read_table(spark, data_dir, "merchant_export"), score_from
    )


def time_to_launch_model(
    spark: SparkSession, data_dir: str, *, score_from: dt.date = SCORE_FROM
) -> DataFrame:
    """Predict days to launch for recent merchants that launch, to set expectations per segment."""
    return predictors.days_to_launch(
        read_table(spark, data_dir, "merchant_export"), score_from
    )


def early_launch_score(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: dt.date = SCORE_FROM,
    weeks: int = 2
) -> DataFrame:
    """Predict launch within two weeks from first-day activity, so that support can target at-risk merchants."""
    scoring_period = score_from, score_from + dt.timedelta(weeks=weeks)
    return predictors.predict_early_launch(
        *read_events_and_funnel(spark, data_dir),
        score_from - COMPLETION_WINDOW,
        *scoring_period
    )


def channel_funnel_clusters(
    spark: SparkSession, data_dir: str, *, groups: int = clusters.NUM_CLUSTERS
) -> DataFrame:
    """Cluster channels by funnel shape to find those that could benefit from the same fix."""
    funnel = read_funnel(spark, data_dir)
    return clusters.cluster_channel_funnels(
        counts(read_export_population(spark, data_dir), ["channel"], funnel),
        funnel,
        groups,
    )


def weekly_activation_forecast(
    spark: SparkSession, data_dir: str, *, score_from: dt.date = SCORE_FROM
) -> DataFrame:
    """Forecast each channel's activation rate one week ahead, as a baseline for evaluating that week."""
    weekly_counts = compute_weekly_counts(read_export_population(spark, data_dir))
    return forecast.forecast_weekly_rates(weekly_counts, score_from).withColumnRenamed(
        "week", "week_start"
    )
