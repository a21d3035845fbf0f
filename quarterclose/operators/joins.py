"""Join skewed fact tables, where one key may hold a third of the rows, to lookup tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterclose.operators.frames import content_hash
from quarterclose.session import get_limit
from quarterclose.workspace import materialize, materialize_if_needed

_BYTES_PER_FIELD = 16
_IDS_PER_PARTITION = 2**33

# Caps the broadcast list of hot keys. Any remaining key has under 1/_MAX_HOT_KEYS of the rows and is not salted.
_MAX_HOT_KEYS = 10_000

# Bloom filter sizing: keys per 64-bit word, and a maximum word count to limit the broadcast size.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 2**22


def skew_safe_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending a hot key in ``facts`` to a single task.

    ``lookup`` is materialized and measured unless the caller passes ``is_small``. If it fits, it is broadcast
    and ``facts`` is not shuffled. Otherwise both sides are shuffled, and each hot key is salted into a number
    of buckets proportional to its row count.
    """
    if is_small is None:
        lookup = materialize_if_needed(lookup)
        is_small = fits_broadcast(lookup)
    if is_small:
        return facts.join(F.broadcast(lookup), list(on), how)

    required_buckets = F.ceil(
        F.count("*") / get_limit(facts.sparkSession, "rowsPerSlice")
    ).cast("int")
    bucket_counts = (
        facts.groupBy(*on)
        .agg(required_buckets.alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    hot_keys = F.broadcast(
        materialize(bucket_counts.orderBy(F.desc("_slices")).limit(_MAX_HOT_KEYS))
    )
    if hot_keys.isEmpty():
        return facts.join(lookup, list(on), how)

    n_buckets = F.coalesce("_slices", F.lit(1))
    # Round-robin salting spreads even identical rows. Sorting by content first keeps it deterministic on retry.
    sorted_facts = facts.join(hot_keys, list(on), "left").sortWithinPartitions(
        F.when(n_buckets > 1, content_hash(facts))
    )
    round_robin_index = (
        F.monotonically_increasing_id() % _IDS_PER_PARTITION + F.spark_partition_id()
    )
    salted = sorted_facts.withColumn(
        "_slice", (round_robin_index % n_buckets).cast("int")
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*on, "_slice"], how)
        .drop("_slice")
    )


def semi_join_without_shuffle(
    df: DataFrame, target_keys: DataFrame, key: str
) -> DataFrame:
    """Semi join on a unique ``key`` when the rows of ``df`` are too large to shuffle, such as whole files.

    If ``target_keys`` is too large to broadcast, Bloom filters of the matching and non-matching keys resolve nearly
    every row without a shuffle. Only the few rows that pass both filters go through an exact join.
    """
    target_keys = materialize_if_needed(target_keys.select(key))
    if fits_broadcast(target_keys):
        return df.join(F.broadcast(target_keys), key, "left_semi")

    flagged_keys = materialize(
        df.select(key).join(
            target_keys.withColumn("_is_wanted", F.lit(True)), key, "left"
        )
    )
    word_index = F.pmod(
        F.xxhash64(key),
        F.lit(
            min(_MAX_FILTER_WORDS, flagged_keys.count() // _KEYS_PER_FILTER_WORD + 1)
        ),
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, `{key}`) & 63)" for seed in range(5))
    )
    bloom_filters = flagged_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(F.when(F.col("_is_wanted"), mask).otherwise(0)).alias("_wanted"),
        F.bit_or(F.when(F.col("_is_wanted"), 0).otherwise(mask)).alias("_unwanted"),
    )
    maybe_matched, maybe_unmatched = (
        F.col(name).bitwiseAND(mask) == mask for name in ("_wanted", "_unwanted")
    )
    candidates = (
        df.withColumn("_word", word_index)
        .join(F.broadcast(materialize(bloom_filters)), "_word")
        .filter(maybe_matched)
    )
    confirmed = candidates.filter(maybe_unmatched).join(target_keys, key, "left_semi")
    return (
        candidates.filter(~maybe_unmatched).unionByName(confirmed).select(*df.columns)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is within the broadcast size limit.

    The planner greatly overestimates the size of filtered or aggregated tables, and adaptive query execution
    corrects the estimate only after the other side has been shuffled.
    """
    size_exprs = [str(_BYTES_PER_FIELD * len(df.columns))]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary") or "<" in data_type:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    [size_bytes] = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()
    return size_bytes <= get_limit(df.sparkSession, "maxBroadcastBytes")
