"""Donor segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators.donors import donor_totals
from campaignmart.operators.gifts import DONOR_KEY, positive_gifts
from campaignmart.operators.joins import with_client_totals
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize

CLUSTERS = 5
CLUSTER_FEATURES = {
    "recency": "log1p(datediff(latest, last_gift_date))",
    "frequency": "ln(gifts)",
    "gift_size": "ln(double(gift_total) / gifts)",
}


def cluster_donors(
    gifts: DataFrame, n_clusters: int = CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each donor's `CLUSTER_FEATURES` and `cluster_id`.

    A single k-means model is fitted on the standardised features of all clients' donors.
    """
    totals = with_client_totals(donor_totals(gifts), gifts, latest=F.max("gift_date"))
    donors = materialize(
        totals.selectExpr(
            *DONOR_KEY,
            *(f"{expr} AS {name}" for name, expr in CLUSTER_FEATURES.items()),
        )
    )
    stat_exprs = (
        f"array(avg({name}), stddev_pop({name})) AS {name}" for name in CLUSTER_FEATURES
    )
    stats = donors.selectExpr("count(*) AS donors", *stat_exprs).first()
    if stats.donors < 2:
        return donors.withColumn("cluster_id", F.lit(0))

    z_scores = (
        F.zeroifnull(F.try_divide(F.col(name) - stats[name][0], F.lit(stats[name][1])))
        for name in CLUSTER_FEATURES
    )
    features = donors.withColumn("features", array_to_vector(F.array(*z_scores)))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
    ).fit(features)
    return model.transform(features).drop("features")


def donor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment donors into five clusters by recency, frequency and gift size."""
    return cluster_donors(positive_gifts(RawTables(spark, data_dir).gifts()))
