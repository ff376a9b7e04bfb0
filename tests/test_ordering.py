"""Check distributed ranks and quantiles against an in-memory sort."""

from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwell.operators.ordering import with_global_row_number, compute_order_statistics


def test_global_row_number_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr("id", "pmod(hash(id), 7) AS score")
    numbered = (
        with_global_row_number(df, [F.desc("score"), "id"], "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in numbered}) > 1
    assert [
        row.place for row in sorted(numbered, key=lambda row: (-row.score, row.id))
    ] == list(range(1, 5001))


@pytest.mark.parametrize("kind", [int, float])
def test_weighted_order_statistics_match_in_memory_sort(spark, kind):
    rng = Random(0)
    rows = []
    values_by_group = defaultdict(list)
    for _ in range(3000):
        group, weight = rng.choice("aaabbc"), rng.randrange(4)
        value = kind(rng.choice([0, 1e15, rng.gauss(0, 100), 5 + rng.random() / 1e4]))
        rows.append(dict(group=group, value=value, cnt=weight))
        values_by_group[group] += [value] * weight
    rows.append(dict(group="only nulls", value=None, cnt=1))
    positions = {
        "lowest": "1",
        "tenth": "n div 10",
        "most": "n * 55 div 100",
        "highest": "n",
    }
    result_df = compute_order_statistics(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["group"], "value", positions
    )
    expected = [
        (
            group,
            n := len(values),
            *(sorted(values)[rank - 1] for rank in (1, n // 10, n * 55 // 100, n)),
        )
        for group, values in values_by_group.items()
    ]
    assert sorted(result_df.collect()) == sorted(expected)
