"""Generate cohort explanations with a text generator. Prompts contain only aggregates, never merchant records."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import map_lookup
from stepwell.functions.text import format_one_decimal, sentence
from stepwell.funnel import Funnel
from stepwell.operators.population import repartition_by_channel
from stepwell.operators.replies import with_reply_sections
from stepwell.settings import HYPOTHESIS, NEEDS_VALIDATION, OBSERVED

TextGenerator = Callable[[Mapping[str, Any]], str]

TONE_BY_TIER = {
    OBSERVED: "The cohort is large and steady from week to week, so give a confident explanation.",
    HYPOTHESIS: "The cohort is large but swings from week to week, so word your answer as a hypothesis to test.",
    NEEDS_VALIDATION: (
        "The cohort is very small, so offer only a low-confidence guess, and say that it needs qualitative "
        "validation, such as talking to merchants who left, before anyone acts on it."
    ),
}

PROMPT_TEMPLATE = """Below are onboarding figures for the merchants that one acquisition channel brought to a shop platform.

channel: {channel}
merchants: {n}
launched: {activation}%
percent reaching each step: {funnel_json}
largest fall: {drop} points, at {biggest_drop_step}
evidence: {evidence_tier}

{tone}

Reply in exactly three lines that start with these markers:
WHY: the likely cause of the fall at that step, in two sentences at most
FIX: one concrete change to the product
METRIC: the number that will show whether the change worked"""

# After a failed call, a card shows the error with this prefix in `why`, and a dash in the other two sections.
FAILURE_PREFIX = "⚠ "
FAILURE_PLACEHOLDER = "—"


def build_cohort_prompts(analysis: DataFrame, funnel: Funnel) -> DataFrame:
    """Add a `prompt` to each row of `insights.analyze_cohorts`, with the tone set by its evidence tier."""
    funnel_json = F.to_json(
        F.map_from_arrays(
            F.lit(funnel.keys), F.col("reach").cast("array<decimal(4,1)>")
        )
    )
    prompt = sentence(
        PROMPT_TEMPLATE,
        activation=format_one_decimal("activation_rate"),
        drop=format_one_decimal("drop_percentage"),
        tone=map_lookup(TONE_BY_TIER, "evidence_tier"),
    )
    cohort_metrics = analysis.withColumn("funnel_json", funnel_json).drop(
        "reach", "median_days_to_activate"
    )
    return cohort_metrics.withColumn("prompt", prompt)


def explain(
    cohorts: DataFrame, generator: TextGenerator, calls_per_task: int = 1
) -> DataFrame:
    """Call `generator` on the executors with each cohort row as a mapping, and parse the returned text.

    An exception marks only that row as `failed`. Calls are slow regardless of row size, so cohorts are
    repartitioned across all cores and each task makes up to `calls_per_task` concurrent calls. Every action on
    the result calls the generator again, so write it once and read it back.
    """
    reply_schema = pa.schema(
        [(name, pa.string()) for name in ("channel", "reply_text", "error_text")]
    )

    def generate_reply(cohort: Mapping[str, Any]) -> dict[str, str]:
        try:
            text = generator(cohort)
            if not isinstance(text, str):
                raise TypeError(
                    f"the generator returned {type(text).__name__} instead of text"
                )
            return {"channel": cohort["channel"], "reply_text": sanitize_unicode(text)}
        except Exception as error:
            return {
                "channel": cohort["channel"],
                "error_text": sanitize_unicode(str(error) or type(error).__name__),
            }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(generate_reply, batch.to_pylist())), reply_schema
                )

    replies = repartition_by_channel(cohorts).mapInArrow(
        process_batches, "channel string, reply_text string, error_text string"
    )
    failed = F.isnotnull("error_text")
    return with_reply_sections(replies).select(
        "channel",
        F.coalesce(F.concat(F.lit(FAILURE_PREFIX), "error_text"), "why").alias("why"),
        F.when(failed, FAILURE_PLACEHOLDER).otherwise(F.col("fix")).alias("fix"),
        F.when(failed, FAILURE_PLACEHOLDER).otherwise(F.col("metric")).alias("metric"),
        failed.alias("failed"),
    )


def sanitize_unicode(text: str) -> str:
    """Replace unpaired surrogates, such as a truncated emoji, which would fail the whole Arrow batch."""
    return text.encode("utf-8", "replace").decode("utf-8")
