"""K-means clustering of cities by price profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from martworks.operators.joins import lookup
from martworks.operators.ordered import OrderedRows, running_sum
from martworks.sources.scratch import materialize

_MIN_TASKS = 4
_CITIES_PER_TASK = 100_000
_MAX_ATTEMPTS = 20


def build_city_profiles(cells: DataFrame) -> DataFrame:
    """Build each city's dense array of log-price deviations from the product means, with 0 for missing products."""
    product_means = cells.groupBy("product_id").agg(avg("value").alias("mean"))
    ordered_products = OrderedRows.of(
        materialize(product_means).withColumn("basket", lit(0)),
        ["basket"],
        ["product_id"],
    )
    indexed_products = (
        ordered_products.with_running({"place": running_sum(lit(1))})
        .rows()
        .fillna(0, ["place"])
    )
    # Round off floating-point noise from summation order so that profiles are deterministic.
    deviation = F.round(col("value") - col("mean"), 11).alias("deviation")
    sparse_entries = sort_array(
        collect_list(struct(col("place").cast("int").alias("place"), deviation))
    )
    sparse_profiles = (
        lookup(cells, indexed_products, ["product_id"])
        .groupBy("city_id")
        .agg(sparse_entries.alias("own"))
    )
    leading_zeros = (
        "array_repeat(0d, cell.place - coalesce(get(own, i - 1).place + 1, 0))"
    )
    padded_entries = (
        f"transform(own, (cell, i) -> array_append({leading_zeros}, cell.deviation))"
    )
    trailing_zeros = (
        f"array_repeat(0d, {indexed_products.count() - 1} - element_at(own, -1).place)"
    )
    return sparse_profiles.selectExpr(
        "city_id",
        "bigint(size(own)) AS product_cnt",
        f"concat(flatten({padded_entries}), {trailing_zeros}) AS profile",
    )


def segment_cities(cells: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each city a ``segment`` by k-means on its profile and compute its ``distance`` to the centroid."""
    assignments = _assign_segments(
        materialize(build_city_profiles(cells)), num_segments
    )
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
        "distance"
    )
    return lookup(assignments, centroids, ["segment"]).select(
        "city_id", "product_cnt", "segment", distance
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    city_cnt, distinct_cnt = profiles.agg(count("*"), count_distinct("profile")).first()
    k = min(num_segments, distinct_cnt)
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    if k < 2:
        return vectors.withColumn("segment", lit(0))

    # K-means samples initial centroids per partition, so partitioning and row order must depend only on the data.
    num_partitions = _MIN_TASKS + city_cnt // _CITIES_PER_TASK
    repartitioned = vectors.repartition(num_partitions, "city_id").sortWithinPartitions(
        "city_id"
    )
    k_means = KMeans(k=k, maxIter=100, tol=1e-9, predictionCol="segment")
    for attempt in range(_MAX_ATTEMPTS):
        # k-means|| tends to pick outlier cities with a mistyped price as initial centroids, so use it only on retries.
        init_mode = "k-means||" if attempt else "random"
        model = k_means.setParams(
            seed=attempt, initMode=init_mode, initSteps=1 + attempt
        ).fit(repartitioned)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(vectors)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )
