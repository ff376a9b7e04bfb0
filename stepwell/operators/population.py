"""The data model and helpers shared by the cohort operators.

A *population* has the columns of a progress table, a `week`, and a weight `cnt`. It can be either one row per
merchant with weight 1 or a stored cube of pre-aggregated counts; both give the same results.

A *scope* lists the key columns that identify independent datasets, such as an upload, a saved view or a run
date. These columns must not be null. Operators process all datasets in a scope in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stepwell.functions.dates import week_start_date
from stepwell.funnel import Funnel
from stepwell.settings import ATTRIBUTES, Profile

Scope = Sequence[str]

OUTCOME_COLUMNS = ("steps_completed", "activated", "days_to_activate")

MAX_INLINED_CHARS = 2**16
BUCKETS_PER_TASK = 4


def with_unit_weight(df: DataFrame) -> DataFrame:
    return df.withColumn("cnt", F.expr("1L"))


def to_population(
    progress: DataFrame, profile: Profile = Profile.DASHBOARD
) -> DataFrame:
    """Return the merchants with a non-null channel, adding a unit weight and the profile's reporting `week`."""
    week = (
        week_start_date("cohort_week")
        if profile is Profile.DASHBOARD
        else F.col("cohort_week")
    )
    return with_unit_weight(progress.filter("channel IS NOT NULL")).withColumn(
        "week", week
    )


def preaggregate(population: DataFrame, *columns: str) -> DataFrame:
    """Aggregate a population to one weighted row per combination of the given columns."""
    return population.groupBy(*columns).agg(F.sum("cnt").alias("cnt"))


def counts(
    population: DataFrame, keys: Sequence[str], funnel: Funnel | None = None
) -> DataFrame:
    """Compute `n` and `n_activated` per group. Given a funnel, `reached[k]` also counts merchants with at least k steps."""
    return population.groupBy(*keys).agg(*count_columns(funnel))


def count_columns(funnel: Funnel | None = None) -> list[Column]:
    measures = [
        "coalesce(sum(cnt), 0) AS n",
        f"{_weighted_count_sql('activated = 1')} AS n_activated",
    ]
    if funnel:
        reached = ", ".join(
            _weighted_count_sql(f"steps_completed >= {steps}")
            for steps in range(funnel.last + 1)
        )
        measures.append(f"array({reached}) AS reached")
    return [F.expr(measure) for measure in measures]


def rollup_count_columns(funnel: Funnel | None = None) -> list[Column]:
    """Return aggregate expressions that roll up the output of `counts` to a coarser grain."""
    measures = ["sum(n) AS n", "sum(n_activated) AS n_activated"]
    if funnel:
        reached = ", ".join(
            f"sum(reached[{steps}])" for steps in range(funnel.last + 1)
        )
        measures.append(f"array({reached}) AS reached")
    return [F.expr(measure) for measure in measures]


def _weighted_count_sql(condition: str) -> str:
    return f"coalesce(sum(CASE WHEN {condition} THEN cnt END), 0)"


def unpivot_dimensions(population: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot the dimensions into (`dimension`, `dim_value`) rows, so that one aggregation covers all of them."""
    id_columns = [name for name in population.columns if name not in dimensions]
    return population.unpivot(id_columns, list(dimensions), "dimension", "dim_value")


def with_totals(df: DataFrame, totals: DataFrame, scope: Scope = ()) -> DataFrame:
    """Add each dataset's totals to all of its rows. `totals` has one row per dataset.

    Totals come from an aggregation rather than a window, which would process an entire dataset in a single task.
    """
    if scope:
        return df.join(totals, list(scope))
    totals_subquery = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("totals", totals_subquery).select(*df.columns, "totals.*")


def cross_join_cases(
    df: DataFrame, cases: DataFrame, max_inlined: int = 0
) -> DataFrame:
    """Cross join pre-aggregated rows with `cases`, such as saved filters or scenarios.

    Up to `max_inlined` small cases are inlined as a literal in the query plan, avoiding a shuffle. Otherwise `df` is
    hashed into buckets and the cases are replicated to every bucket for a sort-merge join. Neither side is then held
    in memory, so both can be of any size.
    """
    if max_inlined:
        case_json = F.to_json(F.struct(*cases.columns))
        inlinable_json = F.when(F.length(case_json) <= MAX_INLINED_CHARS, case_json)
        serialized_cases = [
            text for (text,) in cases.select(inlinable_json).take(max_inlined + 1)
        ]
        if len(serialized_cases) <= max_inlined and all(serialized_cases):
            return df.select(
                "*",
                F.inline(
                    F.from_json(
                        F.lit(f"[{','.join(serialized_cases)}]"),
                        ArrayType(cases.schema),
                    )
                ),
            )
    num_partitions = _get_parallelism(df)
    num_buckets = BUCKETS_PER_TASK * num_partitions
    bucketed = df.withColumn(
        "lane", F.coalesce(F.pmod(F.hash(*df.columns), F.lit(num_buckets)), F.lit(0))
    )
    replicated = cases.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        bucketed.repartition(num_partitions, "lane")
        .join(replicated.repartition(num_partitions, "lane").hint("merge"), "lane")
        .drop("lane")
    )


def dimension_values(population: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the distinct non-null values of each filter dimension and of `week`, with their merchant counts."""
    values = unpivot_dimensions(
        population.withColumn("week", F.col("week").cast("string")),
        ["channel", *ATTRIBUTES, "week"],
    )
    return (
        values.filter("dim_value IS NOT NULL")
        .groupBy(*scope, "dimension", "dim_value")
        .agg(F.sum("cnt").alias("n"))
    )


def repartition_by_channel(channels: DataFrame) -> DataFrame:
    """Repartition by channel across all cores before slow work. Spark would otherwise coalesce such small data into few tasks."""
    return channels.repartition(_get_parallelism(channels), "channel")


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
