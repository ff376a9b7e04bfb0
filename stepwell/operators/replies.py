"""Validate requests to the explanation service and parse the text model's raw replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwell.functions.columns import prevent_inlining
from stepwell.functions.records import json_members
from stepwell.functions.text import NOT_AVAILABLE, strip
from stepwell.settings import TIERS

# The three sections of an explanation, mapped to the line prefix that marks each one in a reply.
SECTION_MARKERS = {"why": "WHY:", "fix": "FIX:", "metric": "METRIC:"}
REPLY_SECTIONS = tuple(SECTION_MARKERS)

# Required keys in a request body.
REQUIRED_FIELDS = [
    "channel",
    "n",
    "activationRate",
    "dropStep",
    "dropPct",
    "tier",
    "evidenceBullets",
]


def with_reply_sections(replies: DataFrame, text_col: str = "reply_text") -> DataFrame:
    """Parse each reply into `why`, `fix` and `metric` columns, and add a `complete` flag.

    Each section is the last line that starts with its exact marker, with the marker removed. Lines split on LF only.
    """

    def extract_section(marker: Column) -> Column:
        matching_lines = F.filter("lines", lambda line: F.startswith(line, marker))
        return F.replace(F.try_element_at(matching_lines, F.lit(-1)), marker)

    return (
        replies.withColumn("lines", prevent_inlining(F.split(strip(text_col), "\n")))
        .withColumn(
            "parts",
            prevent_inlining(
                F.transform(
                    F.transform(F.lit(list(SECTION_MARKERS.values())), extract_section),
                    strip,
                )
            ),
        )
        .withColumns(
            {name: F.get("parts", index) for index, name in enumerate(REPLY_SECTIONS)}
        )
        .withColumn("complete", F.forall("parts", F.isnotnull))
        .drop("lines", "parts")
    )


def get_latest_replies(replies: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each non-null `key`, by `replied_ts` with `reply_id` as the tiebreaker."""
    value_struct = F.struct(*(name for name in replies.columns if name != key))
    latest_reply = F.max_by(value_struct, F.struct("replied_ts", "reply_id")).alias(
        "newest"
    )
    return (
        replies.dropna(subset=[key])
        .groupBy(key)
        .agg(latest_reply)
        .select(key, "newest.*")
    )


def get_channel_explanations(replies: DataFrame) -> DataFrame:
    """Parse the latest successful reply for each channel. A failed call never replaces a successful one."""
    successful_replies = replies.filter("reply_text IS NOT NULL").select(
        "channel", "reply_id", "replied_ts", "reply_text"
    )
    return with_reply_sections(
        get_latest_replies(successful_replies, "channel")
    ).select("channel", "reply_id", "replied_ts", *REPLY_SECTIONS)


def attach_explanations(cohorts: DataFrame, explanations: DataFrame) -> DataFrame:
    """Left join explanations to cohorts, filling missing sections with N/A and flagging matches as `explained`."""
    flagged_explanations = explanations.select(
        "channel", *REPLY_SECTIONS, F.lit(True).alias("explained")
    )
    return cohorts.join(flagged_explanations, "channel", "left").fillna(
        {**dict.fromkeys(REPLY_SECTIONS, NOT_AVAILABLE), "explained": False}
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each request body for missing required keys and a known tier.

    Parsing a body costs far more than shuffling it, so requests are deduplicated first.
    """
    tier = F.expr(
        "try_element_at(filter(members, member -> member.key = 'tier'), -1).value"
    )
    return (
        requests.select("request_id", "body_text")
        .distinct()
        .withColumn(
            "members",
            prevent_inlining(F.coalesce(json_members("body_text"), F.array())),
        )
        .select(
            "request_id",
            F.array_except(F.lit(REQUIRED_FIELDS), "members.key").alias(
                "missing_fields"
            ),
            F.coalesce(tier.isin(*TIERS), F.lit(False)).alias("tier_known"),
        )
        .selectExpr(
            "request_id",
            "missing_fields",
            "size(missing_fields) = 0 AS is_valid",
            "tier_known",
        )
    )


def build_responses(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Build the service response for each request from its latest recorded reply.

    The status is 400 for a malformed request, 500 for a call that failed or could not be made, and 502 for an
    incomplete reply, whose `raw_text` is kept for debugging.
    """
    latest_replies = get_latest_replies(replies.drop("channel"), "request_id")
    joined = validate_requests(requests).join(
        with_reply_sections(latest_replies), "request_id", "left"
    )
    outcome_sql = """CAST(CASE
        WHEN NOT is_valid THEN (400, 'Missing fields: ' || array_join(missing_fields, ', '))
        WHEN NOT tier_known THEN (500, 'Unknown evidence tier')
        WHEN reply_id IS NULL THEN (500, 'The model never replied')
        WHEN reply_text IS NULL THEN (500, concat_ws(': ', 'The model call failed', error_text))
        WHEN NOT complete THEN (502, 'The reply lacks a WHY, FIX or METRIC line')
        ELSE (200, NULL)
    END AS struct<status_code int, error_message string>)"""
    return joined.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        "request_id",
        "outcome.status_code",
        *(
            f"CASE WHEN outcome.status_code = 200 THEN {name} END AS {name}"
            for name in REPLY_SECTIONS
        ),
        "outcome.error_message",
        "reply_id",
        "CASE WHEN outcome.status_code = 502 THEN reply_text END AS raw_text",
    )
