"""Similarity self-join that finds all string pairs at edit distance 1 or 2 without a cross join.

Two such strings become equal after at most two deletions from each: at the first mismatch from the left and
at the first mismatch from the right. Blocking keys are therefore built by deleting characters at branch
positions, where any other string diverges from this one, and only strings that share a key are compared.
A string has few branch positions regardless of its length, and a shared word or stem alone yields no candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.operators.joins import skew_safe_join
from quarterclose.workspace import materialize

MAX_EDIT_DISTANCE = 2


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Return the pairs ``text_a`` < ``text_b`` of ``text`` values within two edits, with their exact ``distance``."""
    distinct_df = materialize(
        df.select("text").distinct().withColumn("id", F.xxhash64("text"))
    )
    return (
        generate_candidate_pairs(distinct_df)
        .join(distinct_df.toDF("one", "id_a"), "id_a")
        .join(distinct_df.toDF("other", "id_b"), "id_b")
        .select(
            F.least("one", "other").alias("text_a"),
            F.greatest("one", "other").alias("text_b"),
            F.levenshtein("one", "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(F.col("distance") > 0)
    )


def generate_candidate_pairs(df: DataFrame) -> DataFrame:
    """Return the pairs ``id_a`` < ``id_b`` of distinct strings that share a deletion key."""
    deletion_keys = materialize(_generate_deletion_keys(_with_branch_positions(df)))
    return (
        deletion_keys.toDF("id_a", "key")
        .join(deletion_keys.toDF("id_b", "key").hint("merge"), "key")
        .filter(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
        .distinct()
    )


def _with_branch_positions(df: DataFrame) -> DataFrame:
    """Add ``from_left`` and ``from_right``: the 1-based positions where another string first differs from this one."""
    pos = F.col("at")
    is_from_left = F.col("is_from_left")
    affix = F.when(is_from_left, F.left("text", pos - 1)).otherwise(
        F.substr("text", pos + 1)
    )
    # Positions just past either end get a sentinel, so a string branches from any longer string that extends it.
    positions = (
        df.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("text") + 1)))
        .withColumn("is_from_left", F.explode(F.lit([True, False])))
        .filter(F.when(is_from_left, pos > 0).otherwise(pos <= F.length("text")))
        .select(
            "id",
            "at",
            "is_from_left",
            F.xxhash64("is_from_left", affix).alias("node"),
            F.when(
                pos.between(1, F.length("text")), F.ascii(F.substring("text", pos, 1))
            )
            .otherwise(-1)
            .alias("next"),
        )
    )
    trie_nodes = positions.groupBy("node").agg(
        (F.min("next") < F.max("next")).alias("is_fork")
    )
    branch_positions = (
        skew_safe_join(
            positions,
            trie_nodes.filter("is_fork").select("node"),
            ["node"],
            "left_semi",
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.when(is_from_left, pos)).alias("from_left"),
            F.collect_list(F.when(~is_from_left, pos)).alias("from_right"),
        )
    )
    return df.join(branch_positions, "id")


def _generate_deletion_keys(df: DataFrame) -> DataFrame:
    """Hash each deletion variant. Position 0 deletes nothing; adjacent deletions cover a two-character insertion."""
    first_pos = F.col("first")
    second_pos = F.col("second")

    def delete_char(text: Column, pos: Column) -> Column:
        return F.concat(F.left(text, pos - 1), F.substr(text, pos + 1))

    return (
        df.withColumn("first", F.explode(F.array_append("from_left", 0)))
        .withColumn(
            "second",
            F.explode(F.array_union("from_right", F.array(F.lit(0), first_pos + 1))),
        )
        .filter((second_pos == 0) | (second_pos > first_pos))
        .select(
            "id",
            F.xxhash64(
                delete_char(delete_char(F.col("text"), second_pos), first_pos)
            ).alias("key"),
        )
    )
