"""Store segmentation by k-means clustering on item sales mix."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.orders import sum_store_item_units
from tillstream.operators.pricing import filter_on_menu
from tillstream.schemas import STORE_KEY_COLUMNS
from tillstream.scratch import materialize
from tillstream.session import run_concurrently

FIT_PARTITIONS = 8
MAX_ITERATIONS = 300
# Centroid movement below this tolerance is floating-point noise caused by summation order.
ROUNDING_TOLERANCE = 1e-12


class Segmentation(NamedTuple):
    stores: DataFrame
    mean_profiles: DataFrame


def build_store_profiles(
    items: DataFrame, orders: DataFrame, stores: DataFrame, menu: DataFrame
) -> DataFrame:
    """Return each store's total `units` and its per-item `shares`, aligned with the menu's `item_ids`."""
    item_units = sum_store_item_units(filter_on_menu(items, menu), orders, stores)
    shares = F.transform(
        "item_ids",
        lambda item_id: F.coalesce(F.col("sold")[item_id], F.lit(0)) / F.col("units"),
    )
    return (
        item_units.groupBy(*STORE_KEY_COLUMNS)
        .agg(
            F.sum("units").alias("units"),
            F.map_from_entries(F.collect_list(F.struct("item_id", "units"))).alias(
                "sold"
            ),
        )
        .withColumn(
            "item_ids", menu.agg(F.sort_array(F.collect_set("item_id"))).scalar()
        )
        .select(*STORE_KEY_COLUMNS, "units", "item_ids", shares.alias("shares"))
    )


def _assign_segments(
    profiles: DataFrame,
    num_segments: int,
    restarts: int,
    seed: int,
    num_partitions: int,
    max_iterations: int,
) -> DataFrame:
    """Run k-means to convergence from several initializations and label the profiles with the lowest-cost model."""
    if profiles.count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    # Centroid initialization depends on partitioning and row order, so fix both for reproducibility.
    training_data = (
        profiles.repartition(num_partitions, *STORE_KEY_COLUMNS)
        .sortWithinPartitions(*STORE_KEY_COLUMNS)
        .withColumn("features", array_to_vector("shares"))
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed + restart,
            tol=ROUNDING_TOLERANCE,
            predictionCol="segment",
        )
        model = kmeans.setMaxIter(max_iterations + 1).fit(training_data)
        if model.summary.numIter > max_iterations:
            raise RuntimeError(
                f"k-means did not converge in {max_iterations} iterations"
            )
        return model

    models = run_concurrently(
        profiles.sparkSession,
        *(partial(fit_kmeans, restart) for restart in range(restarts)),
    )
    return (
        min(models, key=lambda model: round(model.summary.trainingCost, 9))
        .transform(training_data)
        .drop("features")
    )


def segment_stores(
    profiles: DataFrame,
    num_segments: int = 4,
    restarts: int = 4,
    seed: int = 0,
    num_partitions: int = FIT_PARTITIONS,
    max_iterations: int = MAX_ITERATIONS,
) -> Segmentation:
    """Cluster stores and return each store's segment and distance to its centroid, along with the centroids.

    Results are deterministic for a given `seed` and `num_partitions`. Raises `RuntimeError` if a fit does not converge.
    """
    materialized_profiles = materialize(profiles, "store_profiles")
    labelled = _assign_segments(
        materialized_profiles,
        num_segments,
        restarts,
        seed,
        num_partitions,
        max_iterations,
    )
    shares = labelled.select(
        *STORE_KEY_COLUMNS,
        "units",
        "segment",
        F.inline(F.arrays_zip("item_ids", "shares")).alias("item_id", "share"),
    )
    centroids = shares.groupBy("segment", "item_id").agg(
        F.avg("share").alias("mean_share")
    )
    distance = F.sqrt(F.sum(F.pow(F.col("share") - F.col("mean_share"), 2))).alias(
        "distance"
    )
    stores = (
        shares.join(centroids, ["segment", "item_id"])
        .groupBy(*STORE_KEY_COLUMNS, "units", "segment")
        .agg(distance)
    )
    return Segmentation(stores, centroids)
