"""Repartition ledger lines by filing so that per-filing operations need no further shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, or_zero
from quarterclose.operators.ledger import FILING_KEY
from quarterclose.session import get_limit

# Per-filing operations hold up to this many copies of a line in memory, so the per-task row limit is divided by it.
_COPIES_PER_LINE = 4

# The widest decimal that Spark stores in 8 bytes. Wider types take 24 bytes regardless of the value.
_SHORT_MONEY_TYPE = "decimal(18,2)"


def gather_filings(lines: DataFrame, counted_by: str = "entity_id") -> DataFrame:
    """Repartition cleaned lines by filing, returning ``FILING_KEY``, ``account``, ``n_lines`` and ``movement``.

    Most filings have one line per account and would gain little from pre-aggregation, so they keep one row per line.
    Only filings too large for one task are pre-aggregated by account, in a separate scan. An initial pass over
    the keys finds these filings and sets the partition count. It collects at most one value per task.

    With ``counted_by="reg_ans"``, each raw variant of an operator ID is counted and aggregated separately. The extra
    scan then filters out other lines before cleaning, but a large filing's rarer variants are not pre-aggregated.
    """
    spark = lines.sparkSession
    rows_per_task = math.ceil(get_limit(spark, "rowsPerTask") / _COPIES_PER_LINE)
    # The path is cheaper to read than the period, and hashing also gives a key to lines with a null operator.
    # A hash collision with a large filing only causes a small filing to be pre-aggregated; totals are unaffected.
    filing_hash = F.xxhash64(counted_by, "archive_path")
    line_counts = lines.groupBy(counted_by, "archive_path").count()
    n_lines, large_filings = line_counts.agg(
        or_zero(F.sum("count")),
        F.collect_list(F.when(F.col("count") > rows_per_task, filing_hash)),
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_lines / rows_per_task)
    )

    keys = [*FILING_KEY, "account"]
    df = lines.select(
        *keys, F.lit(1).alias("n_lines"), "movement", filing_hash.alias("filing")
    )
    if large_filings:
        is_large = F.col("filing").isin(large_filings)
        sums = [F.sum(name).alias(name) for name in ("n_lines", "movement")]
        df = (
            df.filter(~is_large)
            .drop("filing")
            .unionByName(df.filter(is_large).groupBy(*keys).agg(*sums))
        )

    # The rare amounts that overflow the compact decimal type are shuffled as strings.
    compact_amount = F.col("movement").try_cast(_SHORT_MONEY_TYPE)
    overflow_amount = F.when(compact_amount.isNull(), F.col("movement").cast("string"))
    return (
        df.select(
            "n_lines",
            *keys,
            overflow_amount.alias("too_long"),
            compact_amount.alias("short")
        )
        .repartition(n_partitions, *FILING_KEY)
        .select(
            *keys,
            "n_lines",
            F.coalesce("short", F.col("too_long").cast(MONEY_TYPE)).alias("movement")
        )
    )
