"""Tests for applying refilings: out-of-order batches, idempotency and recovery from interrupted runs."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from quarterclose.jobs.refilings.merge import (
    apply_refilings,
    merge_refilings,
    get_merged_ledger_table,
    initialize_ledger,
)
from quarterclose.jobs.refilings.refresh import refresh_statement_incrementally
from quarterclose.jobs.refilings.versions import filing_version_history
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table
from tests.support.builders import make_ledger_line, write_tables
from tests.support.compare import (
    assert_same_rows,
    list_subfolders,
    run_sql,
    read_output_rows,
    collect_sorted_tuples,
)


def make_refiling_line(operator, period, account, closing, filing_id=1):
    return make_ledger_line(
        operator,
        period,
        account,
        closing,
        filing_id=filing_id,
        filed_at=datetime(2026, 1, 1),
    )


def test_merge_is_independent_of_batch_order(spark, odd_dir, out_dir):
    table = get_merged_ledger_table(Output(spark, out_dir))
    refilings_df = read_table(spark, odd_dir, "ledger_refilings")
    initialize_ledger(table, read_table(spark, odd_dir, "ledger_lines"))
    for batch_filter in ("entry_id % 3 = 2", "entry_id % 3 = 0", "entry_id % 3 > 0"):
        apply_refilings(table, refilings_df.filter(batch_filter))
    assert_same_rows(table.read().drop("filed_at"), run_sql(odd_dir, "merge_refilings"))


@pytest.mark.parametrize(
    "job",
    [merge_refilings, refresh_statement_incrementally],
    ids=lambda job: job.__name__,
)
def test_rerun_after_interrupted_update_is_idempotent(spark, odd_dir, out_dir, job):
    job(spark, odd_dir, out_dir)
    [base_marker], [change_marker] = (
        list(Path(out_dir).glob(f"*/*-{kind}/_SUCCESS")) for kind in ("base", "changes")
    )
    base_mtime = base_marker.stat().st_mtime_ns
    change_marker.unlink()
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, out_dir), run_sql(odd_dir, job.__name__))
    assert [
        path.stat().st_mtime_ns for path in Path(out_dir).glob("*/*-base/_SUCCESS")
    ] == [base_mtime]


def test_version_history_matches_sql_when_too_large_for_one_window(
    spark, like_a_cluster, configure, odd_dir
):
    configure({"spark.quarterclose.rowsPerSlice": "1"})
    assert_same_rows(
        filing_version_history(spark, odd_dir),
        run_sql(odd_dir, "filing_version_history"),
    )


def test_rejects_refilings_with_invalid_filing_key(spark, tmp_path, out_dir):
    refilings = [
        make_refiling_line(*key, "311", "1")
        for key in [("1", "1T2024"), ("?", "1T2024"), ("1", "5T2024")]
    ]
    merge_refilings(
        spark,
        write_tables(tmp_path, ledger_lines=[], ledger_refilings=refilings),
        out_dir,
    )
    assert sorted(
        row["entry_id"] for row in read_output_rows(f"{out_dir}/rejected_refilings")
    ) == [2, 3]


def test_incremental_refresh_writes_and_reports_only_changed_rows(
    spark, tmp_path, out_dir
):
    lines = [
        make_ledger_line(operator, period, "311", "10")
        for operator in "12"
        for period in ("1T2024", "2T2024", "3T2024")
    ]
    refilings = [
        make_refiling_line("1", "2T2024", "1", "5"),
        make_refiling_line("1", "4T2024", "411", "3", filing_id=2),
    ]
    data_dir = write_tables(tmp_path, ledger_lines=lines, ledger_refilings=refilings)
    summary_path = Path(out_dir, "reports/statement_refresh.json")

    history_df = refresh_statement_incrementally(spark, data_dir, out_dir)
    assert collect_sorted_tuples(
        history_df.filter("entity_id = 1"), "period", "filing_id", "ytd_net_result"
    ) == [
        ("1T2024", None, 10),
        ("3T2024", None, 20),
        ("4T2024", 2, 17),
    ]
    assert json.loads(summary_path.read_text()) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
    }
    _, changes_dir = list_subfolders(f"{out_dir}/statement_history")
    assert [
        row["entity_id"]
        for row in read_output_rows(f"{out_dir}/statement_history/{changes_dir}")
    ] == [1, 1, 1]

    refresh_statement_incrementally(spark, data_dir, out_dir)
    assert json.loads(summary_path.read_text()) == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }

    write_tables(tmp_path, ledger_lines=[make_ledger_line("3", "1T2024", "311", "1")])
    assert refresh_statement_incrementally(spark, data_dir, out_dir).count() == 7
