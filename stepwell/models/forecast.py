"""Weekly activation rate forecasts for each channel."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.rates import percent
from stepwell.operators.ordering import with_running_totals
from stepwell.operators.population import rollup_count_columns

# Weight of the company-wide prior in each channel's forecast, as a pseudo-count of merchants.
PRIOR_MERCHANTS = 20


def forecast_weekly_rates(
    weekly_df: DataFrame, first_week: dt.date, prior_merchants: int = PRIOR_MERCHANTS
) -> DataFrame:
    """Return the actual, previous and forecast activation rates per channel and week, starting at `first_week`.

    A single week is dominated by sampling noise, and spikes tend to revert. The forecast therefore pools all of a
    channel's earlier weeks, shrinking toward the company-wide historical rate when data is sparse. Each week is
    excluded from its own forecast to avoid leakage.
    """
    dated_df = weekly_df.filter("week IS NOT NULL")
    company_df = dated_df.groupBy("week").agg(*rollup_count_columns())
    cumulative_df = with_running_totals(
        company_df, "week", {"merchants": "n", "launches": "n_activated"}
    )
    priors_df = cumulative_df.selectExpr(
        "week", "try_divide(launches - n_activated, merchants - n) AS prior"
    )
    channel_window = Window.partitionBy("channel").orderBy("week")
    history_window = channel_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_activations = (
        F.sum("n_activated").over(history_window) + F.col("prior") * prior_merchants
    )
    rate = percent("n_activated", "n")
    forecasts_df = dated_df.join(priors_df, "week").select(
        "channel",
        "week",
        "n",
        rate.alias("actual_rate"),
        F.lag(rate).over(channel_window).alias("previous_rate"),
        percent(
            smoothed_activations, F.sum("n").over(history_window) + prior_merchants
        ).alias("forecast_rate"),
    )
    return forecasts_df.filter(
        (F.col("week") >= first_week) & F.isnotnull("previous_rate")
    )
