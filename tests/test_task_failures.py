"""Tests that jobs produce complete results when tasks fail partway and are retried."""

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.plans import get_all_plans
from stepwell.plans.sql import render_sql
from stepwell.sources import batches
from tests.compare import assert_matches_sql


@pytest.fixture
def failures(spark, tmp_path, monkeypatch):
    """Fail the first attempt of every task that writes a table or checkpoint. Return a failure-count function."""

    @F.pandas_udf("boolean")
    def fail_first_attempt(values: pd.Series) -> pd.Series:
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (tmp_path / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("lost for the test")
        return values

    def inject_failure(df: DataFrame) -> DataFrame:
        return df.where(fail_first_attempt.asNondeterministic()(F.lit(True)))

    df_class = type(spark.range(1))
    original_writer = batches.writer
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(inject_failure(df))
    )
    monkeypatch.setattr(
        batches, "writer", lambda df, fmt: original_writer(inject_failure(df), fmt)
    )
    return lambda: len(list(tmp_path.iterdir()))


@pytest.mark.parametrize(
    "name", ["opportunity_priority", "scheduled_weekly_runs", "stream_stall_alerts"]
)
def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, failures, name):
    assert_matches_sql(
        get_all_plans()[name](spark, awkward_dir), render_sql(name), awkward_dir
    )
    assert failures() > 0
