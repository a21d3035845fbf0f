"""Check query plans for scalability problems that run times on small datasets would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from quarterclose.catalog import JOBS
from quarterclose.operators.filings import gather_filings
from quarterclose.operators.joins import skew_safe_join, semi_join_without_shuffle
from quarterclose.operators.ledger import clean_lines
from quarterclose.sources.tables import read_table
from tests.support.builders import make_ledger_line, write_tables
from tests.support.compare import collect_sorted_tuples

# Maximum number of shuffles allowed in the plan of each compute-only job.
SHUFFLE_COUNTS = {
    "ledger_movements": 0,
    "clean_movement_rows": 0,
    "account_matrix": 1,
    "amount_reading_differences": 1,
    "approx_ledger_profile": 1,
    "balance_continuity_breaks": 1,
    "clean_members": 1,
    "operating_result_reconciliation": 1,
    "repeated_ledger_lines": 1,
    "subaccount_reconciliation": 1,
    "operator_name_history": 2,
    "statement_history": 2,
    "trailing_year_results": 2,
    "consistency_audit": 3,
    "ledger_control_totals": 6,
}


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, sample_dir, final_plan, name
):
    plan = final_plan(JOBS[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") <= SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|descricao", plan)


def test_quarter_filter_is_pushed_down_to_scan(spark, sample_dir, final_plan):
    plan = final_plan(JOBS["ledger_movements"](spark, sample_dir))
    [pushed_paths] = re.findall(r"PushedFilters: \[In\(archive_path, \[(.*?)\]", plan)
    assert "2026/1T2026.zip" in pushed_paths
    assert "2022/1T2022.zip" not in pushed_paths


def test_member_deduplication_applies_group_limit_before_shuffle(
    spark, sample_dir, final_plan
):
    # A placeholder person ID would otherwise become a hot key in the shuffle.
    assert re.search(
        "(?s)Exchange.*WindowGroupLimit.*Partial",
        final_plan(JOBS["clean_members"](spark, sample_dir)),
    )


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_continuity_check_aggregates_in_bounded_partitions(
    spark, configure, final_plan, tmp_path, tasks_per_core
):
    configure({"spark.quarterclose.rowsPerTask": "10"})
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    operators = range(5 * n_tasks)
    lines = [
        make_ledger_line(str(operator), period, "311", "7", "4")
        for period in ("1T2024", "2T2024")
        for operator in operators
    ]
    breaks_df = JOBS["balance_continuity_breaks"](
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    shuffle_subplan = final_plan(breaks_df).partition("- Exchange ")[2]
    assert "Aggregate" not in shuffle_subplan
    assert re.match(rf"hashpartitioning\(.*, {n_tasks}\)", shuffle_subplan)
    assert collect_sorted_tuples(breaks_df, "entity_id", "difference") == [
        (operator, -3) for operator in operators
    ]


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_control_totals_shuffle_ledger_lines_once(
    spark, configure, final_plan, tmp_path, tasks_per_core
):
    configure({"spark.quarterclose.rowsPerTask": "40"})
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    lines = [
        make_ledger_line(str(operator), "1T2024", account, "7")
        for operator in range(5 * n_tasks)
        for account in ("3", "31")
    ]
    plan = final_plan(
        JOBS["ledger_control_totals"](spark, write_tables(tmp_path, ledger_lines=lines))
    )
    [operator_partitioning] = re.findall(
        r"Exchange hashpartitioning\(([^)]*entity_id[^)]*)\)", plan
    )
    assert re.fullmatch(rf"entity_id#\w+, period#\w+, {n_tasks}", operator_partitioning)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_reconciliation_explodes_lines_after_shuffle(
    spark, configure, final_plan, tmp_path, tasks_per_core
):
    configure({"spark.quarterclose.rowsPerTask": "40"})
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    operators = range(5 * n_tasks)
    lines = [
        make_ledger_line(str(operator), "1T2024", *fields)
        for operator in operators
        for fields in (("3", "7"), ("31", "4"))
    ]
    mismatches_df = JOBS["subaccount_reconciliation"](
        spark, write_tables(tmp_path, ledger_lines=lines)
    )
    shuffle_subplan = final_plan(mismatches_df).partition("- Exchange ")[2]
    assert not re.search("explode|Aggregate", shuffle_subplan)
    assert re.match(
        rf"hashpartitioning\(entity_id#\w+, period#\w+, {n_tasks}\)", shuffle_subplan
    )
    assert collect_sorted_tuples(mismatches_df, "entity_id", "difference") == [
        (operator, 3) for operator in operators
    ]


@pytest.mark.parametrize(
    ("spellings", "operator"), [(["7", "007", "7.0"], 7), ([None, "", "abc"], None)]
)
def test_oversized_filing_is_preaggregated(
    spark, configure, tmp_path, spellings, operator
):
    configure({"spark.quarterclose.rowsPerTask": "40"})
    # The malformed operator IDs are synthetic.
    large_filing = [
        make_ledger_line(raw_id, "1T2024", "311", "2") for raw_id in spellings * 5
    ]
    data_dir = write_tables(
        tmp_path,
        ledger_lines=large_filing
        + [make_ledger_line(spellings[0], "2T2024", "311", "2")] * 2,
    )
    filings_df = gather_filings(
        clean_lines(read_table(spark, data_dir, "ledger_lines"))
    )
    assert collect_sorted_tuples(filings_df, "*") == [
        (operator, "1T2024", "311", 15, 30),
        *[(operator, "2T2024", "311", 1, 2)] * 2,
    ]


def test_rare_id_variant_is_colocated_with_preaggregated_filing(
    spark, configure, tmp_path
):
    configure({"spark.quarterclose.rowsPerTask": "40"})
    lines = [make_ledger_line("7", "1T2024", "311", "2")] * 15 + [
        make_ledger_line("007", "1T2024", "31", "2")
    ] * 2
    cleaned_df = clean_lines(
        read_table(spark, write_tables(tmp_path, ledger_lines=lines), "ledger_lines")
    )
    filings_df = gather_filings(cleaned_df, counted_by="reg_ans")
    assert collect_sorted_tuples(filings_df, "account", "n_lines", "movement") == [
        ("31", 1, 2),
        ("31", 1, 2),
        ("311", 15, 30),
    ]
    assert len(set(collect_sorted_tuples(filings_df, F.spark_partition_id()))) == 1


@pytest.fixture
def skewed_join(spark):
    """Return a skewed fact table and a lookup table with missing and duplicate join keys.

    A third of the fact rows are identical, with key 0.
    """
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 50 > 1, F.col("id") % 500
    )
    facts_df = spark.range(0, 12000, 1, 32).select(join_key.alias("key"))
    return facts_df, spark.range(600).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(like_a_cluster, skewed_join, how):
    facts_df, lookup_df = skewed_join
    expected = collect_sorted_tuples(facts_df.join(lookup_df, "key", how), "*")
    assert (
        collect_sorted_tuples(skew_safe_join(facts_df, lookup_df, ["key"], how), "*")
        == expected
    )
    assert (
        collect_sorted_tuples(
            skew_safe_join(facts_df, lookup_df, ["key"], how, is_small=True), "*"
        )
        == expected
    )


@pytest.mark.parametrize("n_partitions", [1, 32])
def test_hot_key_is_distributed_when_lookup_is_too_large_to_broadcast(
    like_a_cluster, skewed_join, final_plan, n_partitions
):
    facts_df, lookup_df = skewed_join
    joined_df = skew_safe_join(
        facts_df.coalesce(n_partitions), lookup_df, ["key"], "left_semi"
    )
    assert re.search("SortMergeJoin.*LeftSemi", final_plan(joined_df))
    partition_sizes_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert (
        max(count for _, count in collect_sorted_tuples(partition_sizes_df, "*"))
        < 12000 / 4
    )


def test_skew_safe_join_computes_lookup_table_once(skewed_join, final_plan):
    facts_df, lookup_df = skewed_join
    assert "Aggregate" not in final_plan(
        skew_safe_join(facts_df, lookup_df.groupBy("key").count(), ["key"])
    )


def test_semi_join_keeps_nearly_all_rows_in_source_partition(spark, like_a_cluster):
    df = spark.range(0, 20_000, 1, 8).withColumn("read_by", F.expr("id div 2500"))
    matched_df = semi_join_without_shuffle(df, spark.range(0, 30_000, 2), "id")
    rows = collect_sorted_tuples(
        matched_df, "id", (F.col("read_by") == F.spark_partition_id()).alias("stayed")
    )
    assert [key for key, _ in rows] == list(range(0, 20_000, 2))
    assert sum(same_partition for _, same_partition in rows) > 0.98 * len(rows)
