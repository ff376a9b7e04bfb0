"""Predefined reports and jobs that run against a data directory.

Each public function takes `(spark, data_dir)` and keyword parameters, and returns its result as a DataFrame.
Those with an `out` parameter also write tables there, defaulting to a new directory under `spark.checkpoint.dir`.
`sql/` contains plain SQL reference implementations that the tests use to verify exact results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PlanRegistry = dict[str, Callable[..., DataFrame]]

PLAN_MODULES = (
    "batch",
    "dashboard",
    "trends",
    "views",
    "uploads",
    "journeys",
    "explanations",
    "models",
    "streams",
)


def get_all_plans() -> PlanRegistry:
    """Return all plans, keyed by name."""
    return discover_plans(
        *(import_module(f"{__name__}.{name}") for name in PLAN_MODULES)
    )


def discover_plans(*modules: ModuleType) -> PlanRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
