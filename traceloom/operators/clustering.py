"""Cluster cases by their activity sets to separate the processes that share a feed."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceloom.scaling.scratch import materialize


def cluster_cases(events: DataFrame, n_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return each case's `n_activities`, `cluster_id` and `distance` to its cluster centroid.

    Each case is encoded as a sparse binary vector with one entry per activity in the feed. K-means
    runs on the distinct vectors, weighted by case count.
    """
    cases = events.groupBy("case_id").agg(
        F.expr("sort_array(collect_set(activity)) AS bag")
    )
    cases = materialize(cases.withColumn("bag_id", F.md5(F.to_json("bag"))))
    activity_sets = cases.groupBy("bag_id", "bag").agg(F.count("*").alias("n_cases"))
    assignments = _assign_clusters(
        materialize(activity_sets.sortWithinPartitions("bag_id")), n_clusters, seed
    )
    return cases.join(
        materialize(_compute_centroid_distances(assignments)), "bag_id"
    ).selectExpr(
        "case_id", "bigint(size(bag)) AS n_activities", "cluster_id", "distance"
    )


def _assign_clusters(activity_sets: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    k = activity_sets.limit(n_clusters).count()
    if k < 2:
        return activity_sets.withColumn("cluster_id", F.lit(0))
    n_activities = activity_sets.select(F.explode("bag")).distinct().count()
    vectorizer = CountVectorizer(
        vocabSize=n_activities, inputCol="bag", outputCol="features"
    )
    vectors = vectorizer.fit(activity_sets).transform(activity_sets)
    # K-means fails if initialization finds fewer than k centroids. Each init step adds more.
    kmeans = KMeans(
        k=k, initSteps=k, weightCol="n_cases", predictionCol="cluster_id", seed=seed
    )
    return materialize(kmeans.fit(vectors).transform(vectors).drop("features"))


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each activity set to its cluster centroid.

    For a binary vector x and centroid m, |x - m|^2 is |m|^2 plus the sum of (1 - 2m) over the
    non-zero entries of x.
    """
    exploded = assignments.withColumn("activity", F.explode("bag")).drop("bag")
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.expr("sum(n_cases) AS cluster_size")
    )
    centroids = (
        exploded.groupBy("cluster_id", "activity")
        .agg(F.expr("sum(n_cases) AS n_holding"))
        .join(cluster_sizes, "cluster_id")
        .selectExpr("cluster_id", "activity", "n_holding / cluster_size AS mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.expr("sum(mean * mean) AS norm")
    )
    overlaps = exploded.join(centroids, ["cluster_id", "activity"]).groupBy(
        "bag_id", "cluster_id"
    )
    overlaps = overlaps.agg(F.expr("sum(1 - 2 * mean) AS overlap")).join(
        squared_norms, "cluster_id"
    )
    distance_expr = "sqrt(greatest(norm + overlap, 0)) AS distance"
    return overlaps.selectExpr("bag_id", "cluster_id", distance_expr)
