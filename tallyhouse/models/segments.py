"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_date,
    zeroifnull,
)

from tallyhouse.analysis.trends import filter_valid_order_dates
from tallyhouse.functions.columns import total
from tallyhouse.sources.scratch import checkpoint

FEATURES = ["recency_days", "n_orders", "total_sales"]


def build_customer_profiles(lines_df: DataFrame) -> DataFrame:
    """Return days since last order, distinct order count and total sales for each customer id."""
    customers_df = checkpoint(
        filter_valid_order_dates(lines_df)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("ordered_on").alias("last_order"),
            count_distinct("order_id").alias("n_orders"),
            zeroifnull(total(lines_df, "sales")).alias("total_sales"),
        )
    )
    latest_order_day = customers_df.agg(unix_date(F.max("last_order"))).first()[0]
    recency = (lit(latest_order_day) - unix_date("last_order")).cast("long")
    return customers_df.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )


def segment_customers(lines_df: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return :func:`build_customer_profiles` with a k-means ``cluster``, numbered by ascending spend.

    Features are log-transformed and standardized so that a few very large accounts do not dominate
    the clustering.
    """
    profiles_df = build_customer_profiles(lines_df)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    stats = profiles_df.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if stats[0][0] is None:
        return profiles_df.withColumn("cluster", lit(0).cast("long"))
    scaled_features = [
        (value - mean) / (stddev or 1)
        for value, (mean, stddev) in zip(log_features, stats)
    ]

    features_df = profiles_df.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=lambda c: c[-1]
    )
    distances = array(
        *(_squared_distance(scaled_features, centroid) for centroid in centroids)
    )
    return profiles_df.withColumn(
        "cluster", array_position(distances, array_min(distances)) - 1
    )


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(F.pow(x - c, 2) for x, c in zip(point, centroid))
