"""Measure the impact of product changes annotated by analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.dates import ISO_DATE, week_start_date
from stepwell.functions.rates import percent, product
from stepwell.funnel import Funnel
from stepwell.workspace import materialize

PERIOD_WEEKS = 6

# A change meets its target if it reduces a step's drop-off rate by at least this relative percentage.
TARGET_REDUCTION_PCT = 15

_COUNT_COLUMNS = ("at_risk_before", "dropped_before", "at_risk_after", "dropped_after")


def get_change_weeks(annotations: DataFrame) -> DataFrame:
    """Return the distinct Mondays that have a non-empty annotation, as `week_start`."""
    valid_annotations = annotations.filter(
        (F.col("label_text") != "") & F.col("week_key").rlike(ISO_DATE)
    )
    dates = valid_annotations.select(
        F.col("week_key").try_cast("date").alias("week_start")
    )
    return dates.filter(F.col("week_start") == week_start_date("week_start")).distinct()


def measure_change_impact(
    weekly: DataFrame,
    changes: DataFrame,
    funnel: Funnel,
    period_weeks: int = PERIOD_WEEKS,
    target_reduction_pct: int = TARGET_REDUCTION_PCT,
) -> DataFrame:
    """Compare drop-off rates per channel and step between the weeks before a change and the weeks from it onward.

    `weekly` holds counts with a `reached` column. Only rows with at-risk merchants in both periods are returned. The
    pooled drop-off rate of all other channels is included as a control, since seasonality affects every channel.
    """
    offsets = F.explode(F.sequence(F.lit(-period_weeks), F.lit(period_weeks - 1)))
    periods = changes.withColumn("offset", offsets).withColumn(
        "week", F.expr("date_add(week_start, 7 * offset)")
    )
    steps = (
        weekly.join(periods, "week")
        .withColumn("step", F.explode(F.lit(list(funnel.orders))))
        .filter("step > 1")
    )
    metrics = {
        "at_risk": "reached[step - 1]",
        "dropped": "reached[step - 1] - reached[step]",
    }
    aggregations = [
        F.expr(f"sum(if({condition}, {metric}, 0)) AS {name}_{period}")
        for period, condition in (("before", "offset < 0"), ("after", "offset >= 0"))
        for name, metric in metrics.items()
    ]
    channel_counts = materialize(
        steps.groupBy("week_start", "step", "channel").agg(*aggregations)
    )
    total_counts = channel_counts.groupBy("week_start", "step").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    )
    control = {name: F.col(f"all_{name}") - F.col(name) for name in _COUNT_COLUMNS}
    before = product("dropped_before", "at_risk_after")
    after = product("dropped_after", "at_risk_before")
    joined = channel_counts.filter("at_risk_before > 0 AND at_risk_after > 0").join(
        total_counts, ["week_start", "step"]
    )
    return joined.select(
        "week_start",
        "channel",
        funnel.key_at("step").alias("step_key"),
        "at_risk_before",
        "at_risk_after",
        percent("dropped_before", "at_risk_before").alias("drop_before"),
        percent("dropped_after", "at_risk_after").alias("drop_after"),
        percent(control["dropped_before"], control["at_risk_before"]).alias(
            "others_before"
        ),
        percent(control["dropped_after"], control["at_risk_after"]).alias(
            "others_after"
        ),
        ((before > 0) & (after * 100 <= before * (100 - target_reduction_pct))).alias(
            "target_met"
        ),
    )
