"""Clustering of channels with similar funnel drop-off profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.funnels import step_drops
from stepwell.operators.population import with_totals
from stepwell.settings import MIN_SAMPLE_SIZE
from stepwell.workspace import materialize

NUM_CLUSTERS = 5
MAX_ITERATIONS = 200

# k-means can produce an empty cluster, in which case it is restarted with different initial centroids.
MAX_INITIALIZATIONS = 10


def cluster_channel_funnels(
    channels_df: DataFrame,
    funnel: Funnel,
    num_clusters: int = NUM_CLUSTERS,
    min_rows: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Cluster channels with k-means on their post-signup drop-off rates (`drops`).

    `channels_df` holds per-channel counts, including `reached`. Clusters are numbered in order of their minimum
    `channel` value. `distance` is the Euclidean distance from a channel to its cluster's centroid.
    """
    drop_rates = F.slice(step_drops(F.col("reached"))["drop_pct"], 2, funnel.last)
    features_df = materialize(
        channels_df.filter(F.col("n") >= min_rows).select(
            "channel", drop_rates.alias("drops")
        )
    )
    assigned_df = _assign_clusters(features_df, num_clusters)
    centroid = F.array(
        *(F.avg(F.get("drops", index)) for index in range(funnel.last - 1))
    )
    clusters_df = assigned_df.groupBy("label").agg(
        F.min("channel").alias("first"), centroid.alias("centre")
    )
    cluster_list_df = clusters_df.agg(
        F.expr("sort_array(collect_list(struct(first, label, centre))) AS groups")
    )
    squared_diffs = "zip_with(drops, groups[cluster_no - 1].centre, (own, mean) -> pow(own - mean, 2))"
    return (
        with_totals(assigned_df, cluster_list_df)
        .withColumn("cluster_no", F.expr("int(array_position(groups.label, label))"))
        .selectExpr(
            "channel",
            "drops",
            "cluster_no",
            f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
        )
    )


def _assign_clusters(features_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `label` column that identifies each row's cluster."""
    if features_df.select("drops").distinct().count() <= num_clusters:
        return features_df.withColumn("label", F.col("drops"))
    for seed in range(MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=num_clusters,
            featuresCol="drops",
            predictionCol="label",
            maxIter=MAX_ITERATIONS,
            seed=seed,
        )
        model = kmeans.setInitSteps(2 + seed).fit(features_df)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return model.transform(features_df)
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {MAX_INITIALIZATIONS} starts"
    )
