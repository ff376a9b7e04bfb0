"""Readers for job configuration tables. Funnel steps and header aliases are collected to the driver with a size check."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from stepwell.funnel import Funnel, Step
from stepwell.settings import Assumptions
from stepwell.sources.tables import read_table

MAX_CATALOG_ROWS = 10_000


def collect_catalog_rows(
    catalog_df: DataFrame, max_rows: int = MAX_CATALOG_ROWS
) -> list[Row]:
    """Collect a configuration table to the driver. Raise `ValueError` rather than truncate if it exceeds `max_rows`."""
    rows = catalog_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"The catalogue with columns {catalog_df.columns} has more than {max_rows} rows"
        )
    return rows


def read_funnel(spark: SparkSession, data_dir: str) -> Funnel:
    rows = sorted(
        collect_catalog_rows(read_table(spark, data_dir, "funnel_steps")),
        key=lambda row: row.step_order,
    )
    funnel = Funnel(
        tuple(
            Step(row.event_name, row.step_key, row.step_label, row.effort)
            for row in rows
        )
    )
    if [row.step_order for row in rows] != list(funnel.orders):
        raise ValueError("funnel_steps must number its steps from 1 without gaps")
    return funnel


def read_aliases(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Map each upload field to its accepted header names, in priority order."""
    aliases: dict[str, list[str]] = {}
    for row in sorted(
        collect_catalog_rows(read_table(spark, data_dir, "field_aliases")),
        key=lambda row: row.alias_rank,
    ):
        aliases.setdefault(row.field_name, []).append(row.header_name)
    return aliases


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved assumption sets with their `scenario_id`, filling nulls with the defaults.

    Users can add any number of scenarios, so the table is not collected to the driver.
    """
    defaults = asdict(Assumptions())
    value_exprs = (
        f"bigint(coalesce({name}, {default})) AS {name}"
        for name, default in defaults.items()
    )
    return read_table(spark, data_dir, "assumption_sets").selectExpr(
        "scenario_id", *value_exprs
    )
