"""Segment users by their view, click, purchase and session counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_distinct, lit, log1p

from trailhouse.functions.events import count_action, all_not_null
from trailhouse.workspace import checkpointed

_FEATURE_COLUMNS = ("n_views", "n_clicks", "n_purchases", "n_sessions")


def segment_users(facts: DataFrame, n_segments: int = 5, n_init: int = 3) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered from least to most active.

    Features are ``log(1 + count)``. Most users share a feature vector with many others, so the model
    is fitted to distinct vectors weighted by user count. The best of ``n_init`` runs is used.
    """
    users = checkpointed(
        facts.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count_action("view").alias("n_views"),
            count_action("click").alias("n_clicks"),
            count_action("purchase").alias("n_purchases"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    train_df = checkpointed(
        users.groupBy(*_FEATURE_COLUMNS).count().withColumn("features", features)
    )
    if train_df.count() < 2:
        return users.withColumn("segment", lit(0))
    model = min(
        (_fit_kmeans(train_df, n_segments, seed) for seed in range(n_init)),
        key=_model_sort_key,
    )

    activity = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(*users.columns, segment.alias("segment"))


def _fit_kmeans(train_df: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    # With very few points, k-means|| can produce too few centers; random initialization cannot.
    init_mode = "k-means||" if seed else "random"
    return KMeans(
        k=n_segments,
        weightCol="count",
        initMode=init_mode,
        seed=seed,
        maxIter=40,
        tol=0.005,
    ).fit(train_df)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Order models by most non-empty clusters, then by lowest training cost."""
    n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return -n_nonempty, model.summary.trainingCost
