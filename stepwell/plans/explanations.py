"""Plans for LLM prompt generation, reply parsing and explanation service requests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.jobs.explanations import ExplanationStore, serve_requests
from stepwell.jobs.weekly_explanations import PromptCache, WeeklyExplanations
from stepwell.models.generators import (
    ChatModel,
    make_replay_generator,
    make_concurrent_generator,
)
from stepwell.operators.generation import BatchGenerator
from stepwell.operators.insights import (
    CARD_COLUMNS,
    analyze_cohorts,
    build_insight_cards,
)
from stepwell.operators.population import OUTCOME_COLUMNS
from stepwell.operators.progress import mondays_between
from stepwell.operators.prompts import TextGenerator, build_cohort_prompts, explain
from stepwell.operators.replies import validate_requests, with_reply_sections
from stepwell.plans.inputs import (
    FIRST_RUN_DATE,
    RUN_DATE,
    read_events_and_funnel,
    read_export_population,
    resolve_output_dir,
)
from stepwell.settings import Profile
from stepwell.sources.batches import publish
from stepwell.sources.catalogs import read_funnel
from stepwell.sources.tables import read_table
from stepwell.streaming.replay import DEFAULT_WAVES, ReplayHistory


def explanation_prompts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write one LLM prompt per cohort, using only aggregates so that no merchant-level data leaves the warehouse."""
    funnel = read_funnel(spark, data_dir)
    merchants = read_export_population(
        spark, data_dir, "week", *OUTCOME_COLUMNS, profile=Profile.BATCH
    ).filter("channel != ''")
    prompts = build_cohort_prompts(analyze_cohorts(merchants, funnel), funnel)
    return publish(prompts, resolve_output_dir(spark, out, "prompts"), "prompts")


def explanation_generation(
    spark: SparkSession,
    data_dir: str,
    *,
    calls_per_task: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Generate each cohort's cause, fix and success metric with the configured LLM.

    Raises an error if no model is configured (see `models.generators`). Truncated replies are marked as `failed`.
    """
    model = ChatModel.from_environment()
    out = resolve_output_dir(spark, out, "generated")
    prompts = explanation_prompts(spark, data_dir, out=out)
    explanations = explain(prompts, model, calls_per_task).withColumn(
        "author", F.lit(model.name)
    )
    return prompts.select("channel", "evidence_tier").join(
        publish(explanations, out, "explanations", "json"), "channel"
    )


def explain_with_scorer(
    spark: SparkSession,
    data_dir: str,
    *,
    generator: TextGenerator,
    calls_per_task: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Call a custom text generator on each channel's insight card, and write the parsed replies as JSON."""
    cards = build_insight_cards(
        read_export_population(spark, data_dir, "week", *OUTCOME_COLUMNS),
        read_funnel(spark, data_dir),
    )
    explanations = explain(cards.select(*CARD_COLUMNS), generator, calls_per_task)
    return publish(
        explanations,
        resolve_output_dir(spark, out, "explained"),
        "explanations",
        "json",
    )


def weekly_explanations_cached(
    spark: SparkSession,
    data_dir: str,
    *,
    first: dt.date = FIRST_RUN_DATE,
    last: dt.date = RUN_DATE,
    generator: BatchGenerator | None = None,
    generate: bool = False,
    cache: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Generate explanations per cohort and Monday run with a batch generator, caching replies to avoid repeat calls.

    Replies are cached in the `cache` directory (default `<out>/prompt_cache`); use a separate cache per generator.
    Without a generator, recorded model replies are replayed, unless `generate` is set to call the configured model.
    """
    if generate and not generator:
        generator = make_concurrent_generator(ChatModel.from_environment())
    (events, funnel), out = read_events_and_funnel(spark, data_dir), resolve_output_dir(
        spark, out, "weekly-explanations"
    )
    job = WeeklyExplanations(
        spark,
        f"{out}/explanations",
        funnel,
        PromptCache(spark, cache or f"{out}/prompt_cache"),
    )
    run_dates = mondays_between(first, last)
    job.run(
        events,
        run_dates,
        generator
        or make_replay_generator(read_table(spark, data_dir, "model_replies")),
    )
    return job.read(run_dates).drop("error_text")


def reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the WHY, FIX and METRIC lines of each recorded reply, and flag complete replies."""
    replies = read_table(spark, data_dir, "model_replies").select(
        "reply_id", "reply_text"
    )
    return with_reply_sections(replies.distinct()).drop("reply_text")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each explanation request's JSON body has the required fields and a known tier."""
    return validate_requests(read_table(spark, data_dir, "explain_requests"))


def explanation_service_batch(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Serve all explanation requests from the recorded replies, with the status that the service would return."""
    requests, replies = (
        read_table(spark, data_dir, name)
        for name in ("explain_requests", "model_replies")
    )
    return serve_requests(requests, replies, resolve_output_dir(spark, out, "service"))


def explanation_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = DEFAULT_WAVES,
    out: str | None = None,
) -> DataFrame:
    """Upsert the recorded replies in chronological batches, keeping the latest explanation per channel."""
    store = ExplanationStore(
        spark, f"{resolve_output_dir(spark, out, 'store')}/explanation_store"
    )
    replies = ReplayHistory(
        read_table(spark, data_dir, "model_replies"), "replied_ts", waves
    ).in_waves()
    for batch_index in range(waves):
        store.merge(replies.filter(F.col("wave") == batch_index))
    return store.read()
