"""Cluster advisors with similar portfolios into groups for peer comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.arrears import overdue_balance
from lendmart.functions.money import or_zero, safe_divide
from lendmart.plans.portfolio import aggregate_portfolio
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger

_ADVISORS_PER_TASK = 250_000
_MIN_TASKS = 4
_SEED = 1


def build_advisor_profiles(ledger: Ledger, period: str) -> DataFrame:
    """Return each advisor's balance count, mean balance and portfolio share at least 9 days overdue."""
    measures = {"balance_rows": F.lit(1), "overdue": overdue_balance(9)}
    return aggregate_portfolio(
        ledger.in_periods([period]), ["advisor_id"], measures
    ).select(
        "advisor_id",
        "balance_rows",
        safe_divide("portfolio", "balance_rows").alias("mean_balance"),
        safe_divide(or_zero("overdue"), "portfolio").alias("arrears9_share"),
    )


def assign_peer_groups(profiles_df: DataFrame, num_groups: int = 5) -> DataFrame:
    """Add a ``peer_group`` column using k-means clustering.

    The features are log balance count, log mean balance and arrears share, all standardised.
    Groups are numbered in ascending order of their centroid's balance count.
    """
    profiles_df = materialise(profiles_df)
    features = [F.log("balance_rows"), F.log("mean_balance"), F.col("arrears9_share")]
    advisor_count, means, stddevs = profiles_df.agg(
        F.count("*"),
        F.array(*[F.round(F.avg(feature), 9) for feature in features]),
        F.array(*[F.round(F.stddev_pop(feature), 9) for feature in features]),
    ).first()
    if not any(stddevs):
        return profiles_df.withColumn("peer_group", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    # K-means initialisation samples by row position, so partition and sort deterministically.
    features_df = (
        profiles_df.repartition(
            max(_MIN_TASKS, advisor_count // _ADVISORS_PER_TASK), "advisor_id"
        )
        .sortWithinPartitions("advisor_id")
        .select(array_to_vector(F.array(*scaled_features)).alias("features"))
    )
    model = KMeans(k=num_groups, seed=_SEED, maxIter=100, tol=1e-2).fit(features_df)
    centroids = sorted(
        centroid.round(9).tolist() for centroid in model.clusterCenters()
    )
    return profiles_df.withColumn(
        "peer_group", _nearest_centroid(scaled_features, centroids)
    )


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
