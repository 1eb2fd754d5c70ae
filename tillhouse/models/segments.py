"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, lit, log1p

from tillhouse.functions.times import day_of
from tillhouse.reports.measures import buyer_totals
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers by days since their last order, number of orders and revenue (RFM).

    All three features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    buyers = materialize(buyer_totals(open_shop(spark, source)), "buyers")
    latest_order_date = buyers.agg(
        F.max(day_of("last_order_at")).cast("string")
    ).first()[0]
    recency = datediff(lit(latest_order_date).cast("date"), day_of("last_order_at"))
    buyers = buyers.withColumn("recency_days", recency).select(
        "source_customer_id", *RFM_FEATURES
    )
    if latest_order_date is None:
        return buyers.withColumn("segment", lit(0))

    features = buyers.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, RFM_FEATURES)))
    )
    features = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    # The block solver fails when there are fewer distinct buyers than segments.
    model = KMeans(
        k=segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select(*buyers.columns, "segment")
