"""Dashboard filters. All saved filters are applied in one pass, so any operator can then use `filter_id` as its scope.

A saved filter has a list of allowed values for each of `FILTER_LIST_COLUMNS`. A null list allows all values.
An empty list would match nothing, so any filter containing one is rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.operators.population import Scope, cross_join_cases
from stepwell.settings import ATTRIBUTES

VIEW_SCOPE = ("filter_id",)
FILTER_LIST_COLUMNS = ("channels", "business_types", "devices", "seller_types")

MAX_INLINED_FILTERS = 128


def refused_filters(saved_filters: DataFrame) -> DataFrame:
    """Return the ID, name and `empty_lists` of each rejected filter."""
    rejected = _with_empty_lists(saved_filters).filter("size(empty_lists) > 0")
    return rejected.select("filter_id", "filter_name", "empty_lists")


def apply_saved_filters(
    population: DataFrame, saved_filters: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Apply every valid filter to each dataset, tagging rows with `filter_id`. Expects the output of `preaggregate`.

    A null attribute matches every filter. A selected channel stays on the dashboard even if the attribute filters
    exclude all its merchants, so its excluded rows are kept with null values and a weight of 0.
    """
    valid_filters = (
        _with_empty_lists(saved_filters)
        .filter("size(empty_lists) = 0")
        .select("filter_id", *FILTER_LIST_COLUMNS)
    )
    predicates = (
        f"({name}s IS NULL OR {name} IS NULL OR array_contains({name}s, {name}))"
        for name in ATTRIBUTES
    )
    detail_columns = [
        name for name in population.columns if name not in (*scope, "channel", "cnt")
    ]
    return (
        cross_join_cases(population, valid_filters, MAX_INLINED_FILTERS)
        .filter("channels IS NULL OR array_contains(channels, channel)")
        .withColumn("shown", F.expr(" AND ".join(predicates)))
        .selectExpr(
            *scope,
            "filter_id",
            "channel",
            *(f"CASE WHEN shown THEN {name} END AS {name}" for name in detail_columns),
            "if(shown, cnt, 0) AS cnt",
        )
    )


def _with_empty_lists(saved_filters: DataFrame) -> DataFrame:
    empty_checks_sql = ", ".join(
        f"CASE WHEN size({name}) = 0 THEN '{name}' END" for name in FILTER_LIST_COLUMNS
    )
    return saved_filters.withColumn(
        "empty_lists", F.expr(f"array_compact(array({empty_checks_sql}))")
    )
