"""Cluster stores by category mix so that each can be compared with its peers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_summary
from orderloom.operators.ordering import numbered
from orderloom.sources.scratch import materialize
from orderloom.sources.snapshots import Draft, Snapshot

SEGMENTS = "store_segments"
CENTROIDS = "segment_centres"

_MAX_FIT_ATTEMPTS = 20


def segment_stores(
    orders: DataFrame, num_segments: int, location: str, seed: int = 0
) -> Snapshot:
    """Cluster stores with k-means and publish the segment assignments and centroids.

    A store's mix is the share of its orders in each category, and a centroid is the unweighted mean
    of its stores' mixes. `num_segments` is capped at the number of distinct mixes.
    """
    order_counts = materialize(orders.groupBy("store_id", "category").count())
    categories = order_counts.select("category").distinct()
    categories = materialize(numbered(categories, "position", ["category"]))
    stores = _assign_segments(
        materialize(_compute_category_mixes(order_counts, categories)),
        num_segments,
        seed,
    )
    centroids = (
        stores.select("segment", F.posexplode("mix").alias("index", "share"))
        .groupBy("segment", (F.col("index") + 1).alias("position"))
        .agg(F.avg("share").alias("share"))
        .join(categories, "position")
        .select("segment", "category", "share")
    )
    with Draft(orders.sparkSession, location) as draft:
        draft.write(
            SEGMENTS, _with_distances(stores, draft.write(CENTROIDS, centroids))
        )
    return draft


def _compute_category_mixes(
    order_counts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each store's `orders` count and `mix`, an array of shares sorted by category name."""
    stores = (
        order_counts.join(categories, "category")
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("orders"),
            F.map_from_entries(F.collect_list(F.struct("position", "count"))).alias(
                "counts"
            ),
        )
    )
    mix = F.transform(
        F.sequence(F.lit(1).cast("bigint"), F.lit(categories.count())),
        lambda position: F.zeroifnull(F.col("counts")[position]) / F.col("orders"),
    )
    return stores.select("store_id", "orders", mix.alias("mix"))


def _assign_segments(mixes: DataFrame, num_segments: int, seed: int) -> DataFrame:
    num_segments = min(num_segments, mixes.select("mix").distinct().count())
    if num_segments < 2:
        return mixes.withColumn("segment", F.lit(0))
    features = mixes.withColumn("features", array_to_vector(F.col("mix")))
    return _fit(features, num_segments, seed).transform(features)


def _fit(features: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=500,
            tol=1e-9,
            predictionCol="segment",
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise ArithmeticError(
        f"Found no {num_segments} non-empty segments in {_MAX_FIT_ATTEMPTS} starts"
    )


def _with_distances(stores: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean distance from each store's mix to its segment's centroid."""
    sorted_shares = F.sort_array(F.collect_list(F.struct("category", "share")))
    centroid_vectors = centroids.groupBy("segment").agg(
        sorted_shares["share"].alias("centre")
    )
    squared_diffs = F.zip_with("mix", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_summary(stores, centroid_vectors, ["segment"]).select(
        "store_id", "orders", "segment", distance.alias("distance")
    )
