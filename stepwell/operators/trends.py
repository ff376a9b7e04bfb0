"""Weekly activation trends. `weekly` DataFrames hold `population.counts` per channel and week, including null weeks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stepwell.functions.rates import percent, rounded_percent, to_tenths
from stepwell.funnel import Funnel
from stepwell.operators.ordering import with_global_row_number
from stepwell.operators.population import Scope, counts, with_totals


def compute_weekly_counts(
    population: DataFrame, funnel: Funnel | None = None, scope: Scope = ()
) -> DataFrame:
    return counts(population, [*scope, "channel", "week"], funnel)


def compute_weekly_rates(weekly: DataFrame, scope: Scope = ()) -> DataFrame:
    """Compute the rounded activation rate per channel and week. The rate is null when there are no merchants."""
    rate = rounded_percent("n_activated", "n").alias("activation_rate")
    return weekly.filter("week IS NOT NULL").select(
        *scope, "week", "channel", "n", "n_activated", rate
    )


def _collect_weeks(weekly: DataFrame, scope: Scope) -> DataFrame:
    """Collect each dataset's weeks that have a rate into a sorted array. Use only for dates (bounded cardinality)."""
    week_with_rate = F.when(F.isnotnull(percent("n_activated", "n")), F.col("week"))
    return weekly.groupBy(*scope).agg(
        F.sort_array(F.collect_set(week_with_rate)).alias("calendar")
    )


def fill_missing_weeks(weekly: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return `compute_weekly_rates` with a zero-count row for each of the dataset's weeks that a channel is missing."""
    channel_weeks = F.expr("collect_list(struct(week, n, n_activated)) AS cells")
    channels = with_totals(
        weekly.groupBy(*scope, "channel").agg(channel_weeks),
        _collect_weeks(weekly, scope),
        scope,
    )
    gaps_sql = "transform(array_except(calendar, cells.week), gap -> struct(gap AS week, 0L AS n, 0L AS n_activated))"
    return compute_weekly_rates(
        channels.selectExpr(*scope, "channel", f"inline(concat(cells, {gaps_sql}))"),
        scope,
    )


def pivot_weekly_rates(
    weekly: DataFrame, channel_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per week and one rate column per channel. `channel_columns` maps channels to column names."""
    rates = compute_weekly_rates(
        weekly.filter(F.col("channel").isin(list(channel_columns)))
    )
    rate_columns = [
        F.max(F.when(F.col("channel") == channel, F.col("activation_rate"))).alias(name)
        for channel, name in channel_columns.items()
    ]
    return rates.groupBy("week").agg(*rate_columns)


def join_previous_week(weekly: DataFrame, scope: Scope = ()) -> DataFrame:
    """Join each channel's weekly counts (`after`) to its counts for the dataset's previous week (`before`).

    The previous week is the latest earlier week present for *any* channel. If a channel is missing that week,
    the row is dropped, whereas a plain lag would compare across the gap.
    """
    keys = [*scope, "channel"]
    counts_struct = F.struct(*(name for name in weekly.columns if name not in keys))
    current = weekly.select(*keys, "week", counts_struct.alias("after"))
    if isinstance(weekly.schema["week"].dataType, DateType):
        lagged = current.withColumn(
            "before", F.lag("after").over(Window.partitionBy(*keys).orderBy("week"))
        )
        week_pairs_sql = "inline(transform(calendar, (week, at) -> struct(week, get(calendar, at - 1) AS preceding)))"
        weeks = _collect_weeks(weekly, scope).selectExpr(*scope, week_pairs_sql)
        pairs = lagged.withColumn("preceding", F.col("before.week")).join(
            weeks, weeks.columns, "left_semi"
        )
    else:
        # Free-text labels have unbounded cardinality, so avoid collecting or sorting them in a single task.
        weeks = [*scope, "week"]
        week_numbers = with_global_row_number(
            weekly.filter("week IS NOT NULL").select(*weeks).distinct(),
            weeks,
            "week_no",
        )
        numbered = current.join(week_numbers, weeks)
        previous = numbered.selectExpr(
            *keys, "week_no + 1 AS week_no", "after AS before"
        )
        pairs = numbered.join(previous, [*keys, "week_no"])
    return pairs.select(*keys, "week", "before", "after")


def compute_last_week_change(weekly: DataFrame, scope: Scope = ()) -> DataFrame:
    """Compute `move_tenths`: the sum of channel rates in each dataset's latest week minus the previous week's sum.

    A channel missing from a week contributes nothing to that week. The result is null with fewer than two weeks.
    """
    rate_tenths = F.when(
        F.isnotnull("week"), to_tenths(rounded_percent("n_activated", "n"))
    )
    weekly_totals = (
        weekly.groupBy(*scope, "week")
        .agg(F.sum(rate_tenths).alias("total"))
        .filter("total IS NOT NULL")
    )
    if scope:
        recency_rank = F.row_number().over(
            Window.partitionBy(*scope).orderBy(F.desc("week"))
        )
        last_two_weeks = weekly_totals.withColumn("age", recency_rank).filter(
            "age <= 2"
        )
    else:
        last_two_weeks = weekly_totals.orderBy(F.desc("week")).limit(2)
    change_sql = "CASE WHEN count(*) = 2 THEN max_by(total, week) - min_by(total, week) END AS move_tenths"
    return last_two_weeks.groupBy(*scope).agg(F.expr(change_sql))


def compute_restatements(population: DataFrame) -> DataFrame:
    """Compute the change in each cohort week's counts since the run one week earlier. Requires a `run_date` column."""
    run_window = Window.partitionBy("cohort_week").orderBy("run_date")
    is_consecutive_run = F.datediff("run_date", F.lag("run_date").over(run_window)) == 7
    changes = {
        change_column: F.when(
            is_consecutive_run,
            F.col(count_column) - F.lag(count_column).over(run_window),
        )
        for change_column, count_column in (
            ("n_change", "n"),
            ("activated_change", "n_activated"),
        )
    }
    return counts(population, ["run_date", "cohort_week"]).withColumns(changes)
