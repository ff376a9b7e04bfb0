"""Weekly activation trends and spike detection over the merchant export."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stepwell.operators import spikes
from stepwell.operators.changes import measure_change_impact, get_change_weeks
from stepwell.operators.trends import (
    compute_weekly_counts,
    fill_missing_weeks,
    pivot_weekly_rates,
)
from stepwell.plans.inputs import read_export_population
from stepwell.settings import SEGMENT_DIMENSIONS, Profile
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.tables import read_table
from stepwell.workspace import materialize

CHARTED_CHANNELS = ("Search Ads", "Direct Visit", "Short Video", "Podcast Spot")


def weekly_activation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activation rate for every channel and week in the data, adding rows for missing combinations."""
    return fill_missing_weeks(_load_weekly_counts(spark, data_dir)).withColumnRenamed(
        "week", "week_start"
    )


def weekly_activation_matrix(
    spark: SparkSession, data_dir: str, *, channels: Sequence[str] = CHARTED_CHANNELS
) -> DataFrame:
    """Pivot weekly activation rates for charting, with one column per selected channel."""
    column_by_channel = {
        channel: re.sub(r"\W+", "_", channel.lower()) for channel in channels
    }
    return pivot_weekly_rates(
        _load_weekly_counts(spark, data_dir), column_by_channel
    ).withColumnRenamed("week", "week_start")


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week spikes in each channel's activation rate, using the batch profile."""
    return spikes.detect_batch_spikes(
        read_export_population(spark, data_dir, profile=Profile.BATCH)
    )


def annotated_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using the dashboard profile, and join analyst notes from the same week as possible causes."""
    detected_spikes = spikes.detect_spikes(_load_weekly_counts(spark, data_dir))
    return spikes.format_spikes(
        spikes.with_notes(
            detected_spikes, read_table(spark, data_dir, "week_annotations")
        ),
        "week_start",
    )


def annotated_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drop-off rates per channel and step in the six weeks before and after each annotated product change."""
    funnel = read_funnel(spark, data_dir)
    change_weeks = get_change_weeks(read_table(spark, data_dir, "week_annotations"))
    return measure_change_impact(
        compute_weekly_counts(read_export_population(spark, data_dir), funnel),
        change_weeks,
        funnel,
    )


def spike_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each spike for statistical significance to distinguish real changes from small-sample noise."""
    return spikes.compute_spike_significance(
        spikes.detect_spikes(_load_weekly_counts(spark, data_dir))
    ).withColumnRenamed("week", "week_start")


def spike_step_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onboarding step whose change in drop-off rate best explains each spike."""
    funnel = read_funnel(spark, data_dir)
    weekly_counts = materialize(
        compute_weekly_counts(read_export_population(spark, data_dir), funnel)
    )
    return spikes.find_spike_driver_steps(
        spikes.detect_spikes(weekly_counts), funnel
    ).withColumnRenamed("week", "week_start")


def spike_segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each spike into mix and rate effects by device and business type."""
    merchants = materialize(
        read_export_population(
            spark, data_dir, "week", *SEGMENT_DIMENSIONS, "activated"
        )
    )
    effects = spikes.decompose_mix_and_rate_effects(
        spikes.detect_spikes(compute_weekly_counts(merchants)), merchants
    )
    return effects.withColumnRenamed("week", "week_start")


def _load_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_weekly_counts(read_export_population(spark, data_dir))
