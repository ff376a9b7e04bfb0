"""Command-line interface: `python -m stepwell <plan> <data_dir> [options]`. Plan parameters become CLI options."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.operators.generation import BatchGenerator
from stepwell.operators.prompts import TextGenerator
from stepwell.plans import PlanRegistry, get_all_plans
from stepwell.session import build_session
from stepwell.settings import Assumptions
from stepwell.sources.files import WRITE_OPTIONS, writer

# Maps a parameter's type annotation to the argparse settings for its option.
OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    dt.date: {"type": dt.date.fromisoformat},
    dt.date | None: {"type": dt.date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    TextGenerator: {"type": resolve_name, "metavar": "MODULE:FUNCTION"},
    BatchGenerator | None: {"type": resolve_name, "metavar": "MODULE:OBJECT"},
}
DEFAULT_ASSUMPTIONS = asdict(Assumptions())


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    plans: PlanRegistry | None = None,
) -> None:
    options = vars(_build_parser(plans or get_all_plans()).parse_args(argv))
    plan, conf, save_path, fmt, num_rows = (
        options.pop(name) for name in ("plan", "conf", "save", "format", "show")
    )
    if assumptions := {
        name: options.pop(name) for name in DEFAULT_ASSUMPTIONS if name in options
    }:
        options["assumed"] = Assumptions(**assumptions)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stepwell").setLevel(logging.INFO)
    result_df = plan(
        spark
        or build_session(overrides=dict(setting.split("=", 1) for setting in conf)),
        **options,
    )
    if save_path:
        writer(
            _serialize_array_columns(result_df) if fmt == "csv" else result_df, fmt
        ).save(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _serialize_array_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.to_json(name)
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        }
    )


def _build_parser(plans: PlanRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stepwell", description="Onboarding funnel and cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        _add_plan_options(subparser, plan)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=WRITE_OPTIONS,
            default="parquet",
            help="the format for --save",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def _add_plan_options(
    subparser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    def add_option(name: str, annotation: object, default: object) -> None:
        optional_kwargs = {
            "default": default,
            "help": "default: %(default)s" if default else None,
        }
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else optional_kwargs
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}", **OPTION_TYPES[annotation], **kwargs
        )

    for parameter in inspect.signature(plan).parameters.values():
        if parameter.annotation is Assumptions:
            for name, default in DEFAULT_ASSUMPTIONS.items():
                add_option(name, int, default)
        elif parameter.kind is parameter.KEYWORD_ONLY:
            add_option(parameter.name, parameter.annotation, parameter.default)
