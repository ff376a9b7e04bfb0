"""Operators that process each merchant's events in time order.

The log is heavily skewed (one account can hold a third of it), so a merchant's events are never sorted or collected
all at once. They are split into consecutive *slices*, each slice is summarized, and only the summaries are combined.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwell.functions.dates import time_bucket
from stepwell.funnel import Funnel
from stepwell.operators.ordering import with_global_row_number
from stepwell.operators.progress import step_events
from stepwell.operators.quality import first_deliveries

SLICE_KEY = ("user_id", "stretch", "part")

# Skew is detected on a sample, sized so that a time bucket at the row limit contributes about this many events.
SAMPLE_ROWS_AT_LIMIT = 25

# Only the largest time buckets are split further. Any other holds under 1/5000 of the events and is sorted unsplit.
MAX_SKEWED_SLICES = 5000

# Beyond this many parts, the part size grows instead, so that one merchant's summaries still fit in a task.
MAX_PARTS = 20_000


@dataclass(frozen=True)
class SliceConfig:
    """Slices a merchant's events into time buckets of length `width`, splitting those with over `max_rows` events."""

    width: dt.timedelta = dt.timedelta(hours=1)
    max_rows: int = 20_000

    def crowded(self, events: DataFrame) -> list[int]:
        """Return the hashes of skewed time buckets, such as those caused by a stuck clock or a burst of duplicates.

        This estimate only affects how the work is partitioned. Results are exact regardless.
        """
        fraction = min(SAMPLE_ROWS_AT_LIMIT / self.max_rows, 1.0)
        bucket_counts = (
            events.select(self._stretch().alias("stretch"))
            .sample(fraction, seed=0)
            .groupBy("stretch")
            .count()
        )
        skewed_buckets = bucket_counts.filter(
            F.col("count") > fraction * self.max_rows
        ).orderBy(F.desc("count"))
        return [row.stretch for row in skewed_buckets.take(MAX_SKEWED_SLICES)]

    def cut(
        self, events: DataFrame, order_cols: Sequence[str], skewed_buckets: list[int]
    ) -> DataFrame:
        """Add `stretch` (time bucket) and `part` to number slices by `order_cols`. Exact duplicates may be dropped."""
        sliced = events.withColumn("part", F.expr("0L"))
        if skewed_buckets:
            is_skewed = self._stretch().isin(skewed_buckets)
            numbered = with_global_row_number(
                events.filter(is_skewed).distinct(), ["user_id", *order_cols], "part"
            )
            rows_per_part = max(self.max_rows, numbered.count() // MAX_PARTS)
            split_events = numbered.withColumn(
                "part", F.expr(f"part div {rows_per_part}")
            )
            sliced = sliced.filter(~is_skewed).unionByName(split_events)
        return sliced.withColumn("stretch", time_bucket("event_ts", self.width))

    def _stretch(self) -> Column:
        return F.xxhash64("user_id", time_bucket("event_ts", self.width))


def ordered_passes(
    events: DataFrame, funnel: Funnel, slicing: SliceConfig = SliceConfig()
) -> DataFrame:
    """Return each merchant's `channel`, furthest step (`steps_completed`) and in-order step times (`passed_at`).

    A step is passed at its earliest event at or after the time the previous step was passed.

    Within a slice, each event gets a `run`: its own timestamp followed by the run of the next step's nearest
    event. A merchant whose next required step occurs in the slice continues with the run of that step's first
    event, so each slice only needs to emit one run per step.
    """
    funnel_events = step_events(events, funnel).select(
        "user_id", "channel", "event_ts", "step_order"
    )
    sliced = slicing.cut(
        funnel_events,
        ["event_ts", "step_order", "channel"],
        slicing.crowded(funnel_events),
    )
    descending_window = Window.partitionBy(*SLICE_KEY).orderBy(
        F.desc("event_ts"), F.desc("step_order")
    )
    later_events_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = sliced.withColumn("run", F.array("event_ts"))
    for step in reversed(funnel.orders[:-1]):
        next_step_run = F.last(
            F.expr(f"CASE WHEN step_order = {step + 1} THEN run END"), ignorenulls=True
        )
        extended_run_sql = (
            f"if(step_order = {step} AND onward IS NOT NULL, concat(run, onward), run)"
        )
        runs = runs.withColumn(
            "onward", next_step_run.over(later_events_window)
        ).withColumn("run", F.expr(extended_run_sql))
    candidate_runs = runs.groupBy(*SLICE_KEY, "step_order").agg(
        _max_channel(), F.min_by("run", "event_ts").alias("run")
    )
    # Sort higher steps first within a slice so that at most one run per slice is appended.
    merchants = candidate_runs.groupBy("user_id").agg(
        _max_channel(),
        F.max("step_order").alias("steps_completed"),
        F.expr(
            "sort_array(collect_list(struct(stretch, part, -step_order AS rank, run))) AS offers"
        ),
    )
    append_if_next_sql = "(passed, offer) -> if(-offer.rank = size(passed) + 1, concat(passed, offer.run), passed)"
    passed_at_sql = f"aggregate(offers, CAST(array() AS array<timestamp_ntz>), {append_if_next_sql})"
    return merchants.selectExpr(
        "user_id", "channel", "steps_completed", f"{passed_at_sql} AS passed_at"
    )


def transitions(
    deliveries: DataFrame, goal: str, slicing: SliceConfig = SliceConfig()
) -> DataFrame:
    """Count transitions from `event_name` to `next_name` per channel. A null `next_name` means the merchant left.

    Events are deduplicated first. A journey ends at its first `goal` event, which has no outgoing transition.
    """
    projected = deliveries.select(
        "event_id", "received_ts", "user_id", "event_name", "event_ts", "channel"
    )
    order_cols = ["event_ts", "event_id"]
    slice_window = Window.partitionBy(*SLICE_KEY).orderBy(*order_cols)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events_with_next = slicing.cut(
        first_deliveries(projected), order_cols, slicing.crowded(deliveries)
    ).withColumns(
        {
            "next_name": F.lead("event_name").over(slice_window),
            "opens_slice": F.row_number().over(slice_window) == 1,
            "at_goal": F.max(F.col("event_name") == goal).over(cumulative_window),
        }
    )
    transition_counts = events_with_next.groupBy(
        *SLICE_KEY, "event_name", "next_name", "opens_slice", "at_goal"
    ).agg(F.count("*").alias("n"), _max_channel())
    slice_summaries = transition_counts.groupBy(*SLICE_KEY).agg(
        _max_channel(),
        F.max("at_goal").alias("at_goal"),
        F.expr("max(CASE WHEN opens_slice THEN event_name END) AS opening"),
        F.expr(
            "collect_list(CASE WHEN NOT at_goal THEN struct(event_name, next_name, n) END) AS moves"
        ),
    )
    merchant_window = Window.partitionBy("user_id").orderBy("stretch", "part")
    all_slices_window = merchant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    linked_slices = slice_summaries.select(
        F.max("channel").over(all_slices_window).alias("channel"),
        F.max("at_goal")
        .over(merchant_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("ended"),
        F.lead("opening").over(merchant_window).alias("next_opening"),
        "moves",
    )
    journey_transitions = linked_slices.filter(
        "channel IS NOT NULL AND ended IS NOT TRUE"
    ).select("*", F.inline("moves"))
    next_name = F.coalesce("next_name", "next_opening").alias("next_name")
    return journey_transitions.groupBy("channel", "event_name", next_name).agg(
        F.sum("n").alias("n")
    )


def _max_channel() -> Column:
    return F.max("channel").alias("channel")
