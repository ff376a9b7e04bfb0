"""Store explanations and answer explanation service requests in batch."""

from pyspark.sql import DataFrame, SparkSession

from stepwell.operators.replies import (
    build_responses,
    get_channel_explanations,
    get_latest_replies,
)
from stepwell.sources.batches import BatchTable, publish_all
from stepwell.workspace import materialize

STORE_SCHEMA = "channel string, reply_id bigint, replied_ts timestamp_ntz, why string, fix string, metric string"


class ExplanationStore:
    """Stores the latest explanation for each channel as one JSON object. Every merge writes a new snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._editions = BatchTable(spark, path, STORE_SCHEMA, "json")

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if nothing has been stored."""
        return self._editions.latest()

    def merge(self, replies: DataFrame) -> None:
        """Upsert explanations from raw model replies. Ordering, batching and duplicates do not affect the result."""
        candidates = self.read().unionByName(get_channel_explanations(replies))
        self._editions.replace(get_latest_replies(candidates, "channel"))


def serve_requests(
    requests: DataFrame, replies: DataFrame, output_dir: str
) -> DataFrame:
    """Publish and return `responses`, and quarantine `incomplete_replies` with their raw text."""
    responses = materialize(build_responses(requests, replies))
    tables = {
        "responses": responses.drop("reply_id", "raw_text"),
        "incomplete_replies": responses.filter("raw_text IS NOT NULL").select(
            "request_id", "reply_id", "raw_text"
        ),
    }
    return publish_all(tables, output_dir)["responses"]
