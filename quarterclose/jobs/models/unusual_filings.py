"""Anomaly scores that rank filings for review by how far their account shares deviate from a baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterclose.functions.numbers import or_zero
from quarterclose.jobs.ledger.lines import read_ledger
from quarterclose.jobs.registry.current import with_operator_details
from quarterclose.operators.joins import skew_safe_join
from quarterclose.operators.ledger import FILING_KEY, attributed_lines
from quarterclose.operators.ordering import with_row_numbers
from quarterclose.plans.chart import STATEMENT_ACCOUNTS
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table
from quarterclose.workspace import materialize

# Weight of the market-wide prior in a modality's baseline, as an equivalent number of filings.
MARKET_PRIOR_WEIGHT = 20

# Lower bound on the spread, so that a tiny deviation in a near-constant account cannot blow up the score.
MIN_SPREAD = 0.005

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_QUANTILE_ACCURACY = 1000


def unusual_filing_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each filing by how far its statement account shares deviate from its modality's baseline.

    Shares are normalised by total absolute movement, so scores are scale-invariant. The baseline uses an
    outlier-robust median and spread, and is also written out. The fewer filings a modality has, the more
    its baseline shrinks towards the market's. ``score`` is the root mean square of the standardised
    deviations, ``review_rank`` ranks each quarter's filings by it, and ``top_account`` is the account with
    the largest deviation, reported with its actual and baseline shares.
    """
    lines_df = attributed_lines(read_ledger(spark, data_dir), STATEMENT_ACCOUNTS)
    shares_df = with_operator_details(
        compute_account_shares(lines_df),
        read_table(spark, data_dir, "operator_registry"),
    )
    shares_df = materialize(shares_df.drop("trade_name"))
    output = Output(spark, out_dir)
    scores_df = materialize(
        score_account_shares(
            shares_df,
            output.table("usual_account_mix", compute_baseline_shares(shares_df)),
        )
    )
    ranked_df = with_row_numbers(
        scores_df, ["period"], [F.desc("score"), "entity_id"], "review_rank"
    )
    return output.table("filing_scores", ranked_df)


def compute_account_shares(lines_df: DataFrame) -> DataFrame:
    """Compute each filing's ``shares``, one per statement account; all zero if there is no movement."""
    movement = F.col("movement").cast("double")
    account_sums = [
        or_zero(F.sum(F.when(F.col("account") == code, F.col("amount"))))
        for code in STATEMENT_ACCOUNTS
    ]
    total_abs_movement = F.aggregate(
        "sums", F.lit(0.0), lambda acc, amount: acc + F.abs(amount)
    )
    return (
        lines_df.withColumn("amount", movement)
        .groupBy(*FILING_KEY)
        .agg(F.array(*account_sums).alias("sums"))
        .withColumn(
            "moved", F.array_repeat(total_abs_movement, len(STATEMENT_ACCOUNTS))
        )
        .select(
            *FILING_KEY,
            F.zip_with("sums", "moved", lambda a, b: or_zero(F.try_divide(a, b))).alias(
                "shares"
            )
        )
    )


def compute_baseline_shares(shares_df: DataFrame) -> DataFrame:
    """Compute the median and spread of each account's share per modality, shrunk towards the market's."""
    deciles = F.percentile_approx("share", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    exploded_shares = F.explode(
        F.map_from_arrays(F.lit(STATEMENT_ACCOUNTS), "shares")
    ).alias("account", "share")
    stats_df = materialize(
        shares_df.select("modality", exploded_shares)
        .groupingSets([["modality", "account"], ["account"]], "modality", "account")
        .agg(
            F.count("*").alias("n_filings"),
            deciles[1].alias("usual_share"),
            F.greatest(
                (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, F.lit(MIN_SPREAD)
            ).alias("spread"),
        )
    )
    stat_columns = ("usual_share", "spread")
    market_df = stats_df.filter(F.col("modality").isNull()).select(
        "account", F.struct(*stat_columns).alias("market")
    )
    # Safe to broadcast: the market statistics have one row per statement account.
    modality_df = stats_df.dropna(subset="modality").join(
        F.broadcast(market_df), "account"
    )
    weight = F.col("n_filings") / (F.col("n_filings") + MARKET_PRIOR_WEIGHT)
    smoothed_stats = [
        (weight * F.col(name) + (1 - weight) * F.col("market")[name]).alias(name)
        for name in stat_columns
    ]
    return modality_df.select("modality", "account", "n_filings", *smoothed_stats)


def score_account_shares(shares_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Score each filing's account shares against its modality's baseline."""
    sorted_baselines = F.sort_array(
        F.collect_list(F.struct("account", "usual_share", "spread"))
    )
    modality_baselines_df = baseline_df.groupBy("modality").agg(
        sorted_baselines.alias("usual")
    )
    deviations = F.zip_with(
        "shares",
        "usual",
        lambda share, baseline: F.struct(
            F.pow((share - baseline["usual_share"]) / baseline["spread"], 2).alias(
                "squared"
            ),
            baseline["account"].alias("top_account"),
            share.alias("account_share"),
            baseline["usual_share"].alias("usual_share"),
        ),
    )
    sum_of_squares = F.aggregate(
        "deviations.squared", F.lit(0.0), lambda acc, square: acc + square
    )
    return (
        skew_safe_join(shares_df, modality_baselines_df, ["modality"])
        .withColumn("deviations", deviations)
        .withColumns(
            {
                "score": F.round(F.sqrt(sum_of_squares / len(STATEMENT_ACCOUNTS)), 6),
                "top": F.array_max("deviations"),
            }
        )
        .select(
            *FILING_KEY,
            "modality",
            "score",
            "top.top_account",
            "top.account_share",
            "top.usual_share"
        )
    )
