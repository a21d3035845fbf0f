"""Test that sketches stay within their error bounds, and that sampling and clipping match brute-force results."""

import pytest

from quarterclose.jobs.ledger.sampling import monetary_unit_sample
from quarterclose.jobs.ledger.totals import (
    approx_active_operators,
    approx_ledger_profile,
)
from quarterclose.jobs.market.peers import loss_ratio_outliers
from quarterclose.jobs.members.sheet import approx_member_quartiles
from quarterclose.sources.tables import read_table
from tests.support import brute_force
from tests.support.builders import make_ledger_line, write_tables
from tests.support.compare import assert_same_rows, collect_dicts, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a ledger with operator cardinality high enough that sketch counts are no longer exact."""
    lines = [
        make_ledger_line(str(operator), period, "311", str(operator * 7919 % 10007))
        for period_index, period in enumerate(["4T2022", "1T2023", "4T2023", "1T2024"])
        for operator in range(period_index * 9000, period_index * 9000 + 20000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), ledger_lines=lines, ledger_refilings=[]
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def ledger_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantiles(values, estimates):
    n = len(values)
    for q, estimate in estimates.items():
        assert sum(value < estimate for value in values) <= (q + 0.005) * n + 1
        assert sum(value <= estimate for value in values) >= (q - 0.005) * n - 1
    quantiles = [min(values), *estimates.values(), max(values)]
    assert quantiles == sorted(quantiles)


def assert_approx_count(estimate, lines, rel_tolerance):
    exact_count = len({row["entity_id"] for row in lines})
    assert abs(estimate - exact_count) <= max(rel_tolerance * exact_count, 2)


def test_ledger_profile(spark, ledger_dir):
    lines = [row for row in run_sql(ledger_dir, "attributed_lines") if row["account"]]
    groups = brute_force.group_rows(lines, "period", "account")
    profile = collect_dicts(approx_ledger_profile(spark, ledger_dir))
    assert len(profile) == len(groups)
    for row in profile:
        group = groups[row["period"], row["account"]]
        assert row["n_lines"] == len(group)
        assert_approx_count(row["approx_entities"], group, 0.05)
        assert_approx_quantiles(
            [line["movement"] for line in group],
            {0.01: row["p01"], 0.5: row["p50"], 0.99: row["p99"]},
        )


def test_active_operators(spark, ledger_dir):
    lines = run_sql(ledger_dir, "attributed_lines")
    quarter_indexes = {row["period"]: row["quarter_index"] for row in lines}
    counts = collect_dicts(approx_active_operators(spark, ledger_dir))
    assert len(counts) == len(quarter_indexes)
    assert sum(row["n_lines"] for row in counts) == len(lines)
    for row in counts:
        for column, window_size in {
            "quarter_entities": 1,
            "trailing_entities": 4,
            "cumulative_entities": 40000,
        }.items():
            window_lines = [
                line
                for line in lines
                if 0
                <= quarter_indexes[row["period"]] - line["quarter_index"]
                < window_size
            ]
            assert_approx_count(row[column], window_lines, 0.03)


def test_member_quartiles(spark, data_dir):
    members = run_sql(data_dir, "clean_members")
    estimates = {
        row["column_name"]: row
        for row in collect_dicts(approx_member_quartiles(spark, data_dir))
    }
    assert set(estimates) == {
        "mensalidade",
        "idade",
        "dependentes",
        "consultas",
        "custo_anual",
    }
    for column, row in estimates.items():
        values = [member[column] for member in members if member[column] is not None]
        assert row["n_values"] == len(values)
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        if values:
            assert_approx_quantiles(
                values, {0.25: row["p25"], 0.5: row["p50"], 0.75: row["p75"]}
            )


def test_audit_sample_is_independent_of_bucket_size(spark, data_dir):
    sample_df = monetary_unit_sample(
        read_table(spark, data_dir, "ledger_lines"), stretch_bits=3
    )
    assert_same_rows(sample_df, run_sql(data_dir, "ledger_audit_sample"))


def test_loss_ratio_outliers(spark, data_dir):
    columns = ["entity_id", "period", "modality", "loss_ratio"]
    results = run_sql(data_dir, "market_results")
    ratios = [
        {name: row[name] for name in columns} for row in results if row["premiums"] > 0
    ]
    expected = [
        {**peers[index], "round_no": round_no}
        for peers in brute_force.group_rows(ratios, "modality").values()
        for index, round_no in brute_force.clip(
            [row["loss_ratio"] for row in peers]
        ).items()
    ]
    assert expected
    assert_same_rows(loss_ratio_outliers(spark, data_dir), expected)
