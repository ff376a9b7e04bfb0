"""Plans that run a streaming job over a data directory and return its final result.

Files may be added to the input tables. Calls with the same `out` process new files incrementally, as `waves`
micro-batches in arrival order. The result matches a fresh run over all files; a job that cannot ensure this raises.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stepwell.plans.inputs import (
    FIRST_RUN_DATE,
    RUN_DATE,
    resolve_output_dir,
    read_upload_rules,
)
from stepwell.settings import ATTRIBUTES, LOOKBACK_WEEKS
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.tables import read_table
from stepwell.streaming.activity import WeeklyDeliveryVolume, WeeklyActivity
from stepwell.streaming.distinct_weeks import WeeklyDistinctEvents
from stepwell.streaming.feeds import Feed, run_feeds
from stepwell.streaming.intake import UploadIntake
from stepwell.streaming.lookback import LookbackProgress
from stepwell.streaming.outcomes import ExplanationOutcomes
from stepwell.streaming.progress import LiveFunnel, ProgressStream, SpikeAlerts
from stepwell.streaming.replay import DEFAULT_WAVES
from stepwell.streaming.stalls import StallAlerts

EVENTS_FEED = Feed("onboarding_events", clock="received_ts")
UPLOADS_FEED = Feed("uploads", clock="uploaded_ts")
REQUESTS_FEED = Feed("explain_requests", clock="requested_ts")
REPLIES_FEED = Feed("model_replies", clock="replied_ts")

JOURNEY_COLUMNS = ("user_id", "event_name", "event_ts", "channel")


def stream_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Incrementally update the per-merchant progress table from the event stream."""
    job = ProgressStream(
        spark,
        resolve_output_dir(spark, out, "progress-stream"),
        read_funnel(spark, data_dir),
    )
    run_feeds(job, data_dir, [EVENTS_FEED.only(*JOURNEY_COLUMNS, *ATTRIBUTES)], waves)
    return job.current()


def stream_lookback_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = RUN_DATE,
    weeks: int = LOOKBACK_WEEKS,
    delay_minutes: int = 0,
    live: bool = False,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Maintain merchant progress over a lookback window of the event stream, and publish a full snapshot every Monday.

    `location` is the source directory for event files and defaults to the event log in `data_dir`. Run dates that the
    stream has not reached are published from the current state when the input ends, unless `live` is set.
    """
    output_dir = resolve_output_dir(spark, out, "lookback-progress")
    funnel = read_funnel(spark, data_dir)
    job = LookbackProgress(
        spark,
        output_dir,
        funnel,
        first,
        last,
        weeks,
        dt.timedelta(minutes=delay_minutes),
    )
    run_feeds(
        job,
        data_dir,
        [replace(EVENTS_FEED, location=location).only(*JOURNEY_COLUMNS, *ATTRIBUTES)],
        waves,
    )
    if not live:
        job.finish()
    return job.runs()


def stream_live_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Incrementally update each channel's funnel as events change a merchant's step or channel."""
    job = LiveFunnel(
        spark,
        resolve_output_dir(spark, out, "live-funnel"),
        read_funnel(spark, data_dir),
    )
    run_feeds(job, data_dir, [EVENTS_FEED.only(*JOURNEY_COLUMNS)], waves)
    return job.current()


def stream_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Emit spike alerts as events arrive, and retract alerts that later events invalidate."""
    job = SpikeAlerts(
        spark,
        resolve_output_dir(spark, out, "spike-alerts"),
        read_funnel(spark, data_dir),
    )
    run_feeds(job, data_dir, [EVENTS_FEED.only(*JOURNEY_COLUMNS)], waves)
    return job.standing()


def stream_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_minutes: int = 0,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Flag a merchant as dropped after seven days without funnel progress.

    Files may arrive up to `delay_minutes` out of order. Alerts are delayed by the same amount.
    """
    output_dir = resolve_output_dir(spark, out, "stall-alerts")
    funnel = read_funnel(spark, data_dir)
    job = StallAlerts(
        spark, output_dir, funnel, delay=dt.timedelta(minutes=delay_minutes)
    )
    run_feeds(job, data_dir, [EVENTS_FEED.only("user_id", "event_name")], waves)
    return job.alerts()


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Count deduplicated events by week, event name and channel, with late events counted separately."""
    job = WeeklyActivity(spark, resolve_output_dir(spark, out, "weekly-activity"))
    run_feeds(
        job,
        data_dir,
        [EVENTS_FEED.only("event_id", "event_name", "event_ts", "channel")],
        waves,
    )
    return job.current()


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Publish the tracker's delivery volume once per arrival week, one day after the week ends.

    Late deliveries for an already published week are stored separately and included in the returned counts.
    """
    job = WeeklyDeliveryVolume(spark, resolve_output_dir(spark, out, "closed-weeks"))
    run_feeds(
        job, data_dir, [EVENTS_FEED.only("event_name", "event_ts", "channel")], waves
    )
    return job.corrected()


def stream_distinct_weeks(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_minutes: int = 0,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Publish distinct event counts when each weekly window closes, keeping only one day of IDs in deduplication state."""
    job = WeeklyDistinctEvents(
        spark,
        resolve_output_dir(spark, out, "distinct-weeks"),
        delay=dt.timedelta(minutes=delay_minutes),
    )
    run_feeds(
        job,
        data_dir,
        [EVENTS_FEED.only("event_id", "event_name", "event_ts", "channel")],
        waves,
    )
    return job.reconciled()


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Ingest each upload exactly once as it arrives, and return ingestion totals per workspace."""
    output_dir = resolve_output_dir(spark, out, "intake")
    rules = read_upload_rules(spark, data_dir)
    job = UploadIntake(
        spark, output_dir, rules, lambda: read_table(spark, data_dir, "upload_lines")
    )
    run_feeds(job, data_dir, [UPLOADS_FEED], waves)
    return job.totals()


def stream_explanation_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_minutes: int = 0,
    live: bool = False,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Join explanation requests to model replies, and report successes, failures and timeouts.

    Pending requests are resolved from the current state. A `live` run omits them, as their replies may still arrive.
    Files may arrive up to `delay_minutes` out of order. Outcomes are delayed by the same amount.
    """
    job = ExplanationOutcomes(
        spark,
        resolve_output_dir(spark, out, "outcomes"),
        delay=dt.timedelta(minutes=delay_minutes),
    )
    run_feeds(job, data_dir, [REQUESTS_FEED.only("request_id"), REPLIES_FEED], waves)
    if not live:
        job.close()
    return job.outcomes()
