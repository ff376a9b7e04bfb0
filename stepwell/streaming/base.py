"""Shared base for streaming jobs: checkpointing and idempotent micro-batches."""

import datetime as dt
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stepwell.sources.files import READ_OPTIONS, Folder


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    fmt: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream files recursively from `input_dir`, including those over a week old, which Spark skips by default."""
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        **READ_OPTIONS[fmt],
        **options,
    }
    return spark.readStream.load(input_dir, fmt, schema, **options)


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables are stored under `path`. Any streaming DataFrame can be its source.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. For exactly-once processing, jobs
    therefore write through `BatchTable` and read only what earlier batches wrote.
    """

    output_mode = "append"

    # How much earlier a row's arrival time may be than that of a row in a previous batch. None if any order is allowed.
    max_disorder: dt.timedelta | None = None

    # Whether the job expands each input row into several. If so, a feed sizes its tasks by row count instead of bytes.
    multiplies_rows = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    def keep_settings(self, settings: str) -> None:
        """Persist the settings that the job's state depends on, and raise if it was started with different ones."""
        folder = Folder(self.spark, self.path)
        if (saved_settings := folder.read_text("SETTINGS")) is None:
            folder.replace_text("SETTINGS", settings)
        elif saved_settings != settings:
            raise ValueError(
                f"The job at {self.path} was started with other settings ({saved_settings}); start a new job"
            )

    def copes_with(self, earliest_ts: dt.datetime, max_seen_ts: dt.datetime) -> bool:
        """Return whether rows from `earliest_ts` on are within `max_disorder`, which must be set, of `max_seen_ts`."""
        return max_seen_ts - earliest_ts <= self.max_disorder

    def needed(self, df: DataFrame) -> DataFrame:
        """Filter the input to the rows relevant to this job. A feed stages only these rows."""
        return df

    def stage(self, waves: range, df: DataFrame) -> None:
        """Stage any extra data that `waves` need. A feed calls this with its rows, whose `batch_id` is the wave."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as `processingTime="1 minute"`."""
        stream_writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return (stream_writer.trigger(**trigger) if trigger else stream_writer).start(
            checkpointLocation=self.checkpoint
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def drain_wave(self, wave: int, *streams: DataFrame) -> None:
        """Run `drain` on streams that contain exactly one staged wave."""
        self.drain(*streams)
