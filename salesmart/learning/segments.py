"""Customer segmentation by recency, frequency and monetary value (RFM).

The model is two small tables, scaling statistics and centroids, so new customers can be assigned without refitting.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from salesmart.functions.money import total
from salesmart.sources.tables import TableStore, create_small_dataframe

SCALING_TABLE = "segment_scaling"
CENTROIDS_TABLE = "segment_centres"


def customer_profiles(headers: DataFrame, as_of: date) -> DataFrame:
    """Return the days since the last order, the order count and the total spend for each customer."""
    return headers.groupBy("customerid").agg(
        datediff(lit(as_of), F.max("orderdate")).alias("recency_days"),
        count("*").alias("order_count"),
        total("totaldue").alias("total_spent"),
    )


def fit_segments(
    profiles: DataFrame, model_store: TableStore, num_segments: int = 5, seed: int = 7
) -> None:
    """Fit segments with k-means and save them, numbered in ascending order of spend."""
    features = _rfm_features()
    moments = [avg(value).alias(f"{name}_mean") for name, value in features.items()]
    moments += [
        stddev_pop(value).alias(f"{name}_spread") for name, value in features.items()
    ]
    points = profiles.select(
        _point(model_store.replace(SCALING_TABLE, profiles.agg(*moments))).alias(
            "point"
        )
    )

    # With no more distinct points than segments, each point is its own centroid and k-means is skipped.
    centroids = [row.point for row in points.distinct().take(num_segments + 1)]
    if len(centroids) > num_segments:
        vectors = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids_by_spend = sorted(centroids, key=lambda centroid: centroid[::-1])
    rows = [
        {"segment": segment_id, "centre": centroid}
        for segment_id, centroid in enumerate(centroids_by_spend)
    ]
    model_store.replace(
        CENTROIDS_TABLE,
        create_small_dataframe(
            model_store.spark, rows, "segment int, centre array<double>"
        ),
    )


def assign_segments(profiles: DataFrame, model_store: TableStore) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid to each profile."""
    centroids = (
        model_store.read(CENTROIDS_TABLE)
        .agg(collect_list(struct("segment", "centre")))
        .scalar()
    )

    def squared_distance_to(centroid: Column) -> Column:
        squares = zip_with("_point", centroid["centre"], lambda x, y: (x - y) ** 2)
        return struct(
            aggregate(squares, lit(0.0), lambda acc, x: acc + x),
            centroid["segment"].alias("segment"),
        )

    nearest_segment = array_min(transform("_centres", squared_distance_to))["segment"]
    scaled_profiles = profiles.withColumns(
        {"_point": _point(model_store.read(SCALING_TABLE)), "_centres": centroids}
    )
    return scaled_profiles.select(*profiles.columns, nearest_segment.alias("segment"))


def _rfm_features() -> dict[str, Column]:
    return {
        "recency": col("recency_days"),
        "frequency": log("order_count"),
        "spend": log1p(greatest("total_spent", lit(0))),
    }


def _point(scaling: DataFrame) -> Column:
    """Return an array of the features standardized to mean 0 and variance 1. Constant features become 0."""
    moments = scaling.first()
    scaled = [
        (
            (value - moments[f"{name}_mean"]) / moments[f"{name}_spread"]
            if moments[f"{name}_spread"]
            else lit(0.0)
        )
        for name, value in _rfm_features().items()
    ]
    return array(*scaled)
