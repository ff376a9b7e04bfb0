"""The event archive: deduplicated events, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.lookups import candidates, split_by_bloom_filter
from stepwell.operators.quality import compute_daily_quality_metrics, first_deliveries
from stepwell.sources.batches import BatchTable, commit_in_parallel
from stepwell.sources.files import Folder, empty_dataframe, read_files
from stepwell.sources.tables import EVENTS_SCHEMA
from stepwell.streaming.base import StreamJob, read_file_stream
from stepwell.workspace import materialize

ARCHIVE_SCHEMA = f"{EVENTS_SCHEMA}, event_date date"
REQUIRED_COLUMNS = ("event_id", "user_id", "event_name", "event_ts", "received_ts")


class EventArchive(StreamJob):
    """Maintain the Parquet table `<path>/events`, partitioned by `event_date`, and a log of discarded duplicates.

    Loads are append-only, so a late event is added without rewriting its partition. If an out-of-order load contains
    an *earlier* delivery of a stored event, the stored row is marked as superseded and `read` filters it out.
    Malformed or incomplete records go to `quarantine` instead of failing the job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = Folder(spark, f"{path}/events")
        self._discards = BatchTable(
            spark, f"{path}/discards", "event_id bigint, n_discarded bigint"
        )
        self._superseded = BatchTable(
            spark, f"{path}/superseded", "event_id bigint, received_ts timestamp_ntz"
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", "unreadable string, n_deliveries bigint"
        )

    def load(self, input_dir: str) -> None:
        """Load the JSON Lines files under `input_dir` that have not been loaded yet."""
        permissive_options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "unreadable",
        }
        self.drain(
            read_file_stream(
                self.spark,
                input_dir,
                f"{EVENTS_SCHEMA}, unreadable string",
                "json",
                **permissive_options,
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Set `unreadable` to the text of any record that is corrupt or is missing a required field."""
        is_incomplete = F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
        )
        incomplete_json = F.when(is_incomplete, F.to_json(F.struct(*stream.columns)))
        corrupt_record = (
            F.col("unreadable") if "unreadable" in stream.columns else F.lit(None)
        )
        return stream.withColumn(
            "unreadable", F.coalesce(corrupt_record, incomplete_json)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = materialize(batch)
        valid = deliveries.filter("unreadable IS NULL")
        invalid = deliveries.filter("unreadable IS NOT NULL")

        # Use the IDs alone to find the rows that need deduplication. The rest are shuffled only once, by date.
        duplicate_ids = materialize(
            valid.groupBy("event_id").count().filter("count > 1")
        )
        possible_duplicates, unique_events = split_by_bloom_filter(
            valid, duplicate_ids, "event_id"
        )
        deduplicated = materialize(
            first_deliveries(
                possible_duplicates.unionByName(invalid), ["event_id", "unreadable"]
            )
        )
        deduplicated_valid = deduplicated.filter("unreadable IS NULL")
        batch_events = unique_events.unionByName(
            deduplicated_valid.drop("n_deliveries")
        )

        stored = candidates(self.read(), valid, "event_id").selectExpr(
            "event_id", "received_ts AS stored_ts"
        )
        matched = materialize(
            stored.join(batch_events.select("event_id", "received_ts"), "event_id")
        )

        # Commit discards before appending to the archive, so a replay cannot count its own rows as duplicates.
        batch_duplicates = deduplicated_valid.filter("n_deliveries > 1").selectExpr(
            "event_id", "n_deliveries - 1 AS n_discarded"
        )
        discards = batch_duplicates.unionByName(
            matched.selectExpr("event_id", "1L AS n_discarded")
        )
        superseded = matched.filter("stored_ts > received_ts").selectExpr(
            "event_id", "stored_ts AS received_ts"
        )
        quarantined = deduplicated.select("unreadable", "n_deliveries").dropna()
        commit_in_parallel(
            batch_id,
            {
                self._discards: discards,
                self._superseded: superseded,
                self.quarantine: quarantined,
            },
        )

        inserts = batch_events.join(
            matched.filter("stored_ts <= received_ts"), "event_id", "left_anti"
        )
        archive_rows = inserts.drop("unreadable").withColumn(
            "event_date", F.col("event_ts").cast("date")
        )
        archive_rows.hint("rebalance", "event_date").write.parquet(
            self._table.path, "append", "event_date"
        )

    def read(self) -> DataFrame:
        """Return the earliest delivery of each event."""
        if not self._table.names():
            return empty_dataframe(self.spark, ARCHIVE_SCHEMA)
        events = read_files(self.spark, self._table.path, ARCHIVE_SCHEMA)
        return events.join(
            self._superseded.read(), ["event_id", "received_ts"], "left_anti"
        ).select(*events.columns)

    def quality(self, funnel: Funnel) -> DataFrame:
        return compute_daily_quality_metrics(self.read(), self._discards.read(), funnel)
