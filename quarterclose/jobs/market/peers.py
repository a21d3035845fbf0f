"""Compare operators' loss ratios within each modality. The data may be heavily skewed towards one modality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import or_zero, safe_ratio
from quarterclose.jobs.market.segments import SEGMENT_KEY, market_results
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.outliers import find_sigma_clip_outliers
from quarterclose.operators.statistics import quantile, compute_value_distribution
from quarterclose.workspace import materialize

OUTLIER_DEVIATIONS = 3


def materialize_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claims / premiums for each filing with positive premiums and materialize the result for reuse."""
    results = market_results(spark, data_dir).filter(F.col("premiums") > 0)
    loss_ratio = safe_ratio(F.col("claims"), F.col("premiums"))
    return materialize(
        results.select("entity_id", *SEGMENT_KEY, loss_ratio.alias("loss_ratio"))
    )


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loss ratio with the exact median and its percentile rank within its modality and quarter."""
    ratios = materialize_loss_ratios(spark, data_dir)
    distribution = materialize(
        compute_value_distribution(
            ratios.withColumnRenamed("loss_ratio", "value"), SEGMENT_KEY
        )
    )
    medians = distribution.groupBy(*SEGMENT_KEY).agg(quantile(0.5).alias("peer_median"))
    percentiles = distribution.select(
        *SEGMENT_KEY,
        F.col("value").alias("loss_ratio"),
        F.col("group_total").alias("n_peers"),
        or_zero(
            F.try_divide(F.col("running_total") - F.col("n"), F.col("group_total") - 1)
        ).alias("peer_percentile"),
    )
    ranked = skew_safe_join(
        skew_safe_join(ratios, medians, SEGMENT_KEY),
        percentiles,
        [*SEGMENT_KEY, "loss_ratio"],
    )
    return ranked.select(*ratios.columns, "n_peers", "peer_median", "peer_percentile")


def loss_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loss ratio outliers by iterative sigma clipping, so large filing errors do not mask smaller ones."""
    return find_sigma_clip_outliers(
        materialize_loss_ratios(spark, data_dir),
        "modality",
        "loss_ratio",
        OUTLIER_DEVIATIONS,
    )
