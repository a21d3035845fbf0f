"""Clustering of operators into peer groups by cost structure."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.concurrency import run_concurrently
from quarterclose.functions.numbers import clamp, integer_divide, safe_ratio
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.operators.ledger import attributed_lines
from quarterclose.operators.measures import build_measure_aggregates
from quarterclose.operators.ordering import with_row_numbers
from quarterclose.plans.chart import get_required_accounts
from quarterclose.sinks.output import Output
from quarterclose.workspace import materialize

N_PEER_GROUPS = 5
FEATURES = ["loss_ratio", "operating_margin"]

_SEED = 1
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
_CONVERGENCE_WARNING = "operator_peer_groups: k-means was stopped after %d steps, and its centres may not have settled"

logger = logging.getLogger(__name__)

Centroids = list[Sequence[float]]


def operator_peer_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster operators into up to five peer groups using k-means on loss ratio and operating margin.

    Groups are numbered by ascending loss ratio. Their sizes and feature means are reported.
    """
    measures = ["premiums", "claims", "operating_result"]
    premiums = F.col("premiums")
    features_df = materialize(
        attributed_lines(read_ledger(spark, data_dir), get_required_accounts(measures))
        .groupBy("entity_id")
        .agg(*build_measure_aggregates(measures))
        .filter(premiums > 0)
        .select(
            "entity_id",
            clamp(safe_ratio(F.col("claims"), premiums), 0.0, 2.0).alias("loss_ratio"),
            clamp(safe_ratio(F.col("operating_result"), premiums), -1.0, 1.0).alias(
                "operating_margin"
            ),
        )
    )
    output = Output(spark, out_dir)
    clustered_df = output.table(
        "operator_peer_groups",
        features_df.withColumn("peer_group", fit_peer_groups(features_df)),
    )
    profile_aggs = [
        F.count("*").alias("n_operators"),
        *[F.avg(name).alias(name) for name in FEATURES],
    ]
    output.report("peer_groups", clustered_df.groupBy("peer_group").agg(*profile_aggs))
    return clustered_df


def fit_peer_groups(features_df: DataFrame) -> Column:
    """Fit centroids on ``FEATURES`` and return the 1-based index of each row's nearest centroid.

    With random initialisation, k-means can end at a higher cost than quantile bins of loss ratio. In that
    case it restarts from the bins' centroids, since further iterations cannot increase the cost.
    """
    n_operators, *has_variance = features_df.agg(
        F.count("*"), *[F.min(name) < F.max(name) for name in FEATURES]
    ).first()
    if not any(has_variance):
        return F.lit(1)
    (kmeans_centroids, kmeans_cost), (bin_centroids, bin_cost) = run_concurrently(
        features_df.sparkSession,
        lambda: _fit_kmeans(features_df),
        lambda: _fit_quantile_bins(features_df, n_operators),
    )
    return _nearest_centroid(
        kmeans_centroids
        if kmeans_cost <= bin_cost
        else _refine_centroids(features_df, bin_centroids)
    )


def _fit_kmeans(features_df: DataFrame) -> tuple[Centroids, float]:
    vectors_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features_df
    )
    model = KMeans(
        k=N_PEER_GROUPS, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(vectors_df)
    if model.summary.numIter == _MAX_ITERATIONS:
        logger.warning(_CONVERGENCE_WARNING, _MAX_ITERATIONS)
    return (
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
        model.summary.trainingCost,
    )


def _fit_quantile_bins(
    features_df: DataFrame, n_operators: int
) -> tuple[Centroids, float]:
    ranked_df = with_row_numbers(
        features_df, [], ["loss_ratio", "entity_id"], "position"
    )
    return _compute_centroids_and_cost(
        ranked_df,
        integer_divide((F.col("position") - 1) * N_PEER_GROUPS, F.lit(n_operators)),
    )


def _refine_centroids(features_df: DataFrame, centroids: Centroids) -> Centroids:
    """Run Lloyd's algorithm from the given centroids. MLlib's ``KMeans`` does not accept initial centroids."""
    for _ in range(_MAX_ITERATIONS):
        previous, (centroids, _) = centroids, _compute_centroids_and_cost(
            features_df, _nearest_centroid(centroids)
        )
        if centroids == previous:
            return centroids
    logger.warning(_CONVERGENCE_WARNING, _MAX_ITERATIONS)
    return centroids


def _compute_centroids_and_cost(
    features_df: DataFrame, cluster_id: Column
) -> tuple[Centroids, float]:
    """Return the sorted centroids of up to five clusters and the total within-cluster sum of squares."""
    cluster_cost = F.count("*") * sum(map(F.var_pop, FEATURES))
    clusters = (
        features_df.groupBy(cluster_id)
        .agg(F.array(*map(F.avg, FEATURES)), cluster_cost)
        .collect()
    )
    return sorted(centroid for _, centroid, _ in clusters), sum(
        cost for *_, cost in clusters
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.array(
        *[
            F.hypot(*[F.col(name) - coord for name, coord in zip(FEATURES, centroid)])
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
