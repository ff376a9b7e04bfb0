"""Event log sources: files, a catalog table or a warehouse connection."""

import datetime as dt
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from stepwell.functions.dates import to_utc_ntz, timestamp_ntz_literal
from stepwell.settings import ATTRIBUTES
from stepwell.sources.csv_files import read_csv
from stepwell.sources.files import READ_OPTIONS, read_files
from stepwell.sources.tables import PLAIN_EVENTS_SCHEMA

SOURCE_KIND_ENV_VAR = "STEPWELL_SOURCE"
SOURCE_LOCATION_ENV_VAR = "STEPWELL_SOURCE_LOCATION"
SOURCE_OPTIONS_ENV_VAR = "STEPWELL_SOURCE_OPTIONS"

# Maps each warehouse to its Spark format and the name of that format's table option.
WAREHOUSE_CONNECTORS = {
    "jdbc": ("jdbc", "dbtable"),
    "postgres": ("jdbc", "dbtable"),
    "snowflake": ("snowflake", "dbtable"),
    "bigquery": ("bigquery", "table"),
}
KINDS = (*READ_OPTIONS, "table", *WAREHOUSE_CONNECTORS)

JDBC_CONNECTIONS = 32
JDBC_PARTITION_OPTIONS = (
    "partitionColumn",
    "numPartitions",
    "lowerBound",
    "upperBound",
)


@dataclass(frozen=True)
class EventSource:
    """An event log source of one of `KINDS`. `location` is a path for file sources and a table name otherwise.

    `options` are passed to the warehouse connector, whose JAR must be on the classpath. They may contain credentials,
    so they are excluded from the repr.
    """

    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(
                f"Unknown event source {self.kind!r}; choose one of {', '.join(KINDS)}"
            )

    @classmethod
    def choose(
        cls, default_path: str, kind: str | None = None, location: str | None = None
    ) -> "EventSource":
        """Resolve the source from the arguments, then the environment, defaulting to Parquet at `default_path`."""
        return cls(
            kind or os.environ.get(SOURCE_KIND_ENV_VAR, "parquet"),
            location or os.environ.get(SOURCE_LOCATION_ENV_VAR, default_path),
            json.loads(os.environ.get(SOURCE_OPTIONS_ENV_VAR, "{}")),
        )

    def read(self, spark: SparkSession, since: dt.date | None = None) -> DataFrame:
        """Read the seven `PLAIN_EVENTS_SCHEMA` columns from midnight UTC of `since` on. No other columns are required.

        The filter is applied to the column in its stored type so that it can be pushed down to the source. If the log
        is partitioned by `event_date`, as the archive is, earlier partitions are pruned.
        """
        if self.kind == "csv":
            events = read_csv(spark, self.location, PLAIN_EVENTS_SCHEMA)
        elif self.kind == "json":
            events = read_files(spark, self.location, PLAIN_EVENTS_SCHEMA, "json")
        elif self.kind == "parquet":
            events = spark.read.parquet(self.location)
        elif self.kind == "table":
            events = spark.table(self.location)
        else:
            events = self._read_warehouse(spark, since)
        is_tz_aware = isinstance(
            events.select("event_ts").schema[0].dataType, TimestampType
        )
        stored_ts = (
            F.col("event_ts")
            if is_tz_aware
            else F.col("event_ts").cast("timestamp_ntz")
        )
        if since:
            events = events.filter(
                stored_ts
                >= (
                    F.expr(f"TIMESTAMP '{since} 00:00:00Z'")
                    if is_tz_aware
                    else timestamp_ntz_literal(since)
                )
            )
            if "event_date" in events.columns:
                events = events.filter(F.col("event_date") >= since)
        string_cols = [
            F.col(name).cast("string").alias(name)
            for name in ("user_id", "event_name", "channel", *ATTRIBUTES)
        ]
        return events.select(
            *string_cols,
            (to_utc_ntz(stored_ts) if is_tz_aware else stored_ts).alias("event_ts"),
        )

    def _read_warehouse(self, spark: SparkSession, since: dt.date | None) -> DataFrame:
        fmt, table_option = WAREHOUSE_CONNECTORS[self.kind]
        options = dict(self.options)
        if fmt == "jdbc":
            options = _parallel_jdbc_options(spark, self.location, options, since)
        return spark.read.load(format=fmt, **{table_option: self.location}, **options)


def _parallel_jdbc_options(
    spark: SparkSession, table: str, options: dict[str, str], since: dt.date | None
) -> dict[str, str]:
    """Build options that partition the read on `partitionColumn`. By default, Spark reads a JDBC table in one task.

    The column defaults to `event_id` if the table has it, since client clock skew stretches the range of `event_ts`.
    """
    if "url" not in options:
        raise ValueError(
            f"A JDBC source needs the option 'url', for example in {SOURCE_OPTIONS_ENV_VAR}"
        )
    partition_options = {
        name: options.pop(name) for name in JDBC_PARTITION_OPTIONS if name in options
    }
    options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **options}
    if "partitionColumn" not in partition_options:
        columns = spark.read.load(format="jdbc", dbtable=table, **options).columns
        partition_options["partitionColumn"] = (
            "event_id" if "event_id" in map(str.lower, columns) else "event_ts"
        )
    if "lowerBound" not in partition_options:
        query = (
            "SELECT MIN({partitionColumn}) AS lo, MAX({partitionColumn}) AS hi FROM ".format(
                **partition_options
            )
            + table
        )
        where_clause = f" WHERE event_ts >= '{since}'" if since else ""
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", query=query + where_clause, **options
        ).first()
        if lower_bound is None:
            return options
        partition_options.update(
            lowerBound=str(lower_bound), upperBound=str(upper_bound)
        )
    return {**options, "numPartitions": str(JDBC_CONNECTIONS), **partition_options}
