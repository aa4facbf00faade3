"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from loadbay.analytics.customers import compute_rfm_metrics

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_MAX_ITERATIONS = 50
_TOLERANCE = 5e-3
_SEED = 7


def customer_segments(purchases: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 0 by ascending monetary value.

    The metrics are long-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = compute_rfm_metrics(purchases)
    if not customers.n_rows:
        return customers.rows.withColumn("segment", lit(0))

    log_cols = [log1p(F.col(name).cast("double")) for name in _RFM_COLUMNS]
    stats = customers.rows.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    features_df = customers.rows.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=n_segments, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=_SEED
    ).fit(features_df)

    monetary_centers = [
        center[_RFM_COLUMNS.index("monetary")] for center in model.clusterCenters()
    ]
    cluster_order = sorted(
        range(len(monetary_centers)), key=monetary_centers.__getitem__
    )
    segment = array_position(lit(cluster_order), F.col("prediction")).cast("int") - 1
    return model.transform(features_df).select(
        *customers.rows.columns, segment.alias("segment")
    )
