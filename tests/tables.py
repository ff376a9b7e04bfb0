"""Helpers for building small input tables from Python rows."""

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stepwell import ONBOARDING
from stepwell.operators.uploads import DEFAULT_ALIASES
from stepwell.sources.tables import SCHEMAS

Rows = Iterable[Mapping[str, Any]]

SIGNUP, VERIFY, DETAILS, PRODUCT, PAYMENT, LAUNCH = ONBOARDING.event_names
MONDAY = dt.date(2026, 2, 2)
MIDNIGHT = dt.datetime(2026, 2, 2)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
ALL_SCHEMAS = {
    **SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "customer": "c_custkey bigint, c_mktsegment string",
}
CATALOGS = {
    "funnel_steps": [
        dict(
            step_order=order,
            event_name=step.event_name,
            step_key=step.key,
            step_label=step.label,
            effort=step.effort,
        )
        for order, step in enumerate(ONBOARDING.steps, start=1)
    ],
    "field_aliases": [
        dict(header_name=alias, field_name=field, alias_rank=rank)
        for field, aliases in DEFAULT_ALIASES.items()
        for rank, alias in enumerate(aliases, start=1)
    ],
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    fields = (field.split() for field in ALL_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(field, ARROW_TYPES[data_type]) for field, data_type in fields]),
    )


def table(name: str, rows: Rows) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, rows), ALL_SCHEMAS[name]
    )


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write every table to `folder` as Parquet. Catalogs default to their standard rows, other tables to empty."""
    folder.mkdir(exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, {**CATALOGS, **tables}.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def week(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(weeks=offset)


def hour(offset: float) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(hours=offset)


def merchants(
    count: int, channel: str | None = "A", steps: int = 6, **columns: Any
) -> list[dict]:
    """Build export rows that differ only in user ID. Six steps means activated, unless `columns` overrides it."""
    row = dict(
        channel=channel,
        steps_completed=steps,
        activated=int(steps == 6),
        cohort_week=MONDAY,
    )
    return [
        {"user_id": f"{channel}-{steps}-{index}", **row, **columns}
        for index in range(count)
    ]


def cohort(
    channel: str, week_number: int, launched: int, size: int, **columns: Any
) -> list[dict]:
    """Build export rows for one channel's weekly cohort, in which `launched` of `size` merchants launch."""
    columns["cohort_week"] = week(week_number)
    return merchants(launched, channel, 6, **columns) + merchants(
        size - launched, channel, 1, **columns
    )


def make_event(
    event_id: int,
    user_id: str,
    name: str,
    event_hour: float,
    received: float | None = None,
    **columns: Any,
) -> dict:
    """Build an event row. `event_hour` and `received` are hours since `MIDNIGHT`."""
    timestamps = dict(
        event_ts=hour(event_hour),
        received_ts=hour(event_hour if received is None else received),
    )
    return {
        "event_id": event_id,
        "user_id": user_id,
        "event_name": name,
        "channel": "A",
        **timestamps,
        **columns,
    }


def upload(upload_id: int, *lines: str) -> list[dict]:
    return [
        dict(upload_id=upload_id, line_no=line_no, line_text=text)
        for line_no, text in enumerate(lines, start=1)
    ]


def write_text_files(folder, contents_by_name: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_text(text, newline="")
    return str(folder)


def event_log_path(data_dir: str, name: str) -> Path:
    return Path(data_dir, "onboarding_events.parquet", f"{name}.parquet")
