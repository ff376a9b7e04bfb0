"""Helpers for inspecting executed Spark physical plans."""

from pyspark.sql import DataFrame


def collect_executed_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return its physical plan nodes. A reused shuffle is listed once."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, stack = [], [execution.executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for children in (node.children(), node.subqueries()):
                stack += [children.apply(index) for index in range(children.size())]
    return nodes


def count_scanned_rows(*dfs: DataFrame) -> int:
    """Execute the DataFrames and return the total number of rows read by their file scans."""
    scans = [
        node
        for df in dfs
        for node in collect_executed_nodes(df)
        if node.metrics().contains("numFiles")
    ]
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def max_shuffle_rows(*dfs: DataFrame) -> int:
    """Execute the DataFrames and return the row count of their largest shuffle."""
    shuffles = [
        node
        for df in dfs
        for node in collect_executed_nodes(df)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    return max(
        int(str(node.getRuntimeStatistics().rowCount().get())) for node in shuffles
    )


def largest_partition_share(df: DataFrame, input_row_count: int) -> float:
    """Return the fraction of input rows in the largest partition of any shuffle, estimated from its size in bytes."""
    shares = [0.0]
    for node in collect_executed_nodes(df):
        if node.nodeName() == "ShuffleQueryStage":
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            shuffle_row_count = int(str(node.getRuntimeStatistics().rowCount().get()))
            shares.append(
                shuffle_row_count
                / input_row_count
                * max(partition_bytes)
                / max(sum(partition_bytes), 1)
            )
    return max(shares)
