"""Compare aggregated amounts between two versions of a dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.functions.numbers import MONEY_TYPE, or_zero


def diff_sums(
    df: DataFrame, keys: Sequence[str], amount_col: str, is_new: Column
) -> DataFrame:
    """Return the keys whose ``amount_col`` total was ``added``, ``removed`` or ``changed`` between two versions.

    ``df`` contains both versions, so a single aggregation replaces two aggregations and a full outer join.
    Amounts must not be null.
    """
    old = F.col(f"old_{amount_col}")
    new = F.col(f"new_{amount_col}")
    sums = df.groupBy(*keys).agg(
        F.sum(F.when(~is_new, F.col(amount_col)))
        .cast(MONEY_TYPE)
        .alias(f"old_{amount_col}"),
        F.sum(F.when(is_new, F.col(amount_col)))
        .cast(MONEY_TYPE)
        .alias(f"new_{amount_col}"),
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return sums.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_kind.alias("change_kind"),
        old,
        new,
        (or_zero(new) - or_zero(old)).alias("difference"),
    )
