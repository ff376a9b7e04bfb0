"""Weekly extract for an event log that is not partitioned by date."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal
from stepwell.funnel import Funnel
from stepwell.operators.progress import (
    MEASURE_AGGREGATES,
    extract_event_measures,
    merge_measures,
    progress_columns,
)
from stepwell.sources.batches import publish_all
from stepwell.sources.file_index import EventFileIndex
from stepwell.workspace import spill


def extract_by_index(
    index: EventFileIndex, funnel: Funnel, since: dt.date, output_dir: str
) -> DataFrame:
    """Publish `progress` since a date using one scan of the relevant files, and publish and return `file_report`.

    The report groups files by the `received_date` of their earliest event. Each row has the files' index statistics,
    whether any of them was `needed`, and the number of step events and merchants that the scan retained from them.
    """
    file_key = F.xxhash64("path").alias("file_key")
    measures = extract_event_measures(
        index.step_events(since).select("*", file_key), funnel, ("user_id", "file_key")
    )
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in MEASURE_AGGREGATES.items()
    )
    user_file_measures = spill(
        measures.groupBy("user_id", "file_key").agg(
            *agg_exprs, F.count("*").alias("n_kept")
        )
    )

    entries = index.entries()
    grouped_by_date = user_file_measures.join(
        entries.select(file_key, "received_date"), "file_key"
    ).groupBy("received_date")
    scan_counts = grouped_by_date.agg(
        F.expr("sum(n_kept) AS n_kept"), F.expr("count(DISTINCT user_id) AS users")
    )
    report = (
        entries.unionByName(scan_counts, allowMissingColumns=True)
        .groupBy("received_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_step_ts").alias("first_step_ts"),
            F.max("last_step_ts").alias("last_step_ts"),
            F.coalesce(
                F.max("last_step_ts") >= timestamp_ntz_literal(since), F.lit(False)
            ).alias("needed"),
            F.expr("coalesce(sum(n_kept), 0) AS n_kept"),
            F.expr("coalesce(sum(users), 0) AS n_merchants"),
        )
    )
    progress = merge_measures(user_file_measures).select(
        "user_id", *progress_columns(funnel)
    )
    return publish_all({"progress": progress, "file_report": report}, output_dir)[
        "file_report"
    ]
