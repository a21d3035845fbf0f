"""Test that the models beat their baselines on held-out rows and have no target leakage."""

import json
import math
import random
from collections import defaultdict
from pathlib import Path
from statistics import fmean, median

import numpy as np
import pytest

from quarterclose.jobs.models import outlook
from quarterclose.jobs.models.member_cost import impute_member_cost
from quarterclose.jobs.models.outlook import forecast_claims, predict_net_loss
from quarterclose.jobs.models.peer_groups import operator_peer_groups
from quarterclose.jobs.models.unusual_filings import (
    MARKET_PRIOR_WEIGHT,
    unusual_filing_scores,
)
from tests.support import brute_force
from tests.support.builders import (
    make_ledger_line,
    make_archive_path,
    read_table_rows,
    write_tables,
)
from tests.support.compare import (
    collect_dicts,
    run_sql,
    read_output_rows,
    collect_sorted_tuples,
)


def split_train_test(data_dir):
    """Return the rows before the latest quarter, and (previous, latest) quarter row pairs for operators with both."""
    quarters = defaultdict(dict)
    for row in run_sql(data_dir, "statement_history"):
        quarters[row["year"] * 4 + row["quarter"]][row["entity_id"]] = row
    previous = quarters[max(quarters) - 1]
    latest = quarters.pop(max(quarters))
    train_rows = [row for rows in quarters.values() for row in rows.values()]
    return train_rows, [
        (previous[operator], latest[operator])
        for operator in sorted(previous.keys() & latest.keys())
    ]


def summary(out_dir, name):
    return json.loads(Path(out_dir, f"reports/{name}.json").read_text())


def test_claims_forecast(spark, data_dir, out_dir):
    forecasts = collect_sorted_tuples(forecast_claims(spark, data_dir, out_dir), "*")
    _, test_pairs = split_train_test(data_dir)
    assert [row[:4] for row in forecasts] == [
        (latest["entity_id"], latest["period"], previous["claims"], latest["claims"])
        for previous, latest in test_pairs
        if previous["claims"] > 0 and latest["claims"] > 0
    ]
    assert all(0 <= row[4] < math.inf for row in forecasts)
    if len(forecasts) >= 50:
        model_error, baseline_error = (
            median(abs(float(row[index]) / float(row[3]) - 1) for row in forecasts)
            for index in (4, 2)
        )
        assert model_error <= 0.9 * baseline_error
        assert summary(out_dir, "forecast_claims")[
            "model_median_error"
        ] == pytest.approx(model_error, rel=0.1)


def test_net_loss_prediction(spark, data_dir, out_dir):
    predictions = collect_sorted_tuples(predict_net_loss(spark, data_dir, out_dir), "*")
    train_rows, test_pairs = split_train_test(data_dir)
    assert [row[:4] for row in predictions] == [
        (
            latest["entity_id"],
            latest["period"],
            previous["net_result"] < 0,
            latest["net_result"] < 0,
        )
        for previous, latest in test_pairs
    ]
    assert all(0 <= row[4] <= 1 for row in predictions)
    if len(predictions) >= 50:
        base_rate = fmean(row["net_result"] < 0 for row in train_rows)
        model_brier_score = fmean(
            (probability - is_loss) ** 2 for *_, is_loss, probability in predictions
        )
        baseline_brier_score = fmean(
            (base_rate - is_loss) ** 2 for *_, is_loss, _ in predictions
        )
        assert model_brier_score <= 0.85 * baseline_brier_score
        assert summary(out_dir, "predict_net_loss")[
            "baseline_brier_score"
        ] == pytest.approx(baseline_brier_score)


@pytest.mark.parametrize(
    "job", [forecast_claims, predict_net_loss], ids=lambda job: job.__name__
)
def test_target_quarter_does_not_leak_into_model(spark, sample_dir, tmp_path, job):
    original = {
        row[0]: row for row in collect_sorted_tuples(job(spark, sample_dir), "*")
    }
    [target_path] = {make_archive_path(row[1]) for row in original.values()}
    lines = [
        (
            {**row, "vl_saldo_final": "123,45"}
            if row["archive_path"] == target_path
            else row
        )
        for row in read_table_rows(sample_dir, "ledger_lines")
    ]
    perturbed = {
        row[0]: row
        for row in collect_sorted_tuples(
            job(spark, write_tables(tmp_path, ledger_lines=lines)), "*"
        )
    }
    common_operators = original.keys() & perturbed.keys()
    assert len(common_operators) > 50
    assert all(
        original[operator][-1] == perturbed[operator][-1]
        for operator in common_operators
    )


def test_member_cost(spark, data_dir):
    predictions = {
        row["row_id"]: row for row in collect_dicts(impute_member_cost(spark, data_dir))
    }
    members = run_sql(data_dir, "clean_members")
    assert len(predictions) == len(members)
    for member in members:
        row = predictions[member["row_id"]]
        role = (
            "missing"
            if member["custo_anual"] is None
            else "train" if member["row_id"] % 5 else "test"
        )
        assert (row["row_role"], row["custo_anual"]) == (role, member["custo_anual"])
        assert 0 <= row["predicted_cost"] < math.inf
    for group in brute_force.group_rows(
        members, "plano", "idade", "mensalidade", "dependentes", "consultas"
    ).values():
        assert (
            len(
                {
                    predictions[group_row["row_id"]]["predicted_cost"]
                    for group_row in group
                }
            )
            == 1
        )


def test_member_cost_beats_median_baseline_on_held_out_rows(spark, sample_dir):
    splits = brute_force.group_rows(
        collect_dicts(impute_member_cost(spark, sample_dir)), "row_role"
    )
    train_median = median(row["custo_anual"] for row in splits[("train",)])
    model_mae = fmean(
        abs(row["custo_anual"] - row["predicted_cost"]) for row in splits[("test",)]
    )
    assert model_mae <= 0.85 * fmean(
        abs(row["custo_anual"] - train_median) for row in splits[("test",)]
    )


@pytest.fixture
def evenly_spaced_dir(tmp_path):
    """Write a ledger whose optimal clusters are equal loss-ratio bins, which random initialization rarely finds."""
    lines = [
        make_ledger_line(str(n), "1T2024", *fields)
        for n in range(150)
        for fields in (("311", "200"), ("411", str(n)))
    ]
    return write_tables(tmp_path, ledger_lines=lines, ledger_refilings=[])


@pytest.mark.parametrize("tables", ["sample", "odd", "evenly_spaced"])
def test_peer_groups(spark, request, tables, out_dir):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    rows = collect_sorted_tuples(operator_peer_groups(spark, data_dir, out_dir), "*")
    expected = {}
    history = run_sql(data_dir, "statement_history")
    measures = ("premiums", "claims", "operating_result")
    for (operator,), operator_rows in sorted(
        brute_force.group_rows(history, "entity_id").items()
    ):
        premiums, claims, operating_result = (
            sum(row[name] for row in operator_rows) for name in measures
        )
        if premiums > 0:
            expected[operator] = np.clip(
                [float(claims / premiums), float(operating_result / premiums)],
                [0, -1],
                [2, 1],
            )
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert [row[0] for row in rows] == list(expected)
    assert np.allclose(points, list(expected.values()))
    assert set(labels) <= {1, 2, 3, 4, 5}

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum()
            for cluster in clusters
            if len(cluster)
        )

    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    nearest_labels = cluster_ids[
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    ]
    assert (nearest_labels == labels).mean() >= 0.97
    quintiles = np.array_split(points[points[:, 0].argsort()], 5)
    assert compute_inertia(
        points[labels == cluster_id] for cluster_id in cluster_ids
    ) <= compute_inertia(quintiles) * (1 + 1e-12)
    assert sum(
        row["n_operators"] for row in read_output_rows(f"{out_dir}/reports/peer_groups")
    ) == len(rows)


@pytest.mark.parametrize(
    "job",
    [forecast_claims, predict_net_loss, operator_peer_groups],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize(
    "claims", [["5", "5"], ["5", "5", "5"], ["5", "12", "5", "12"]], ids=len
)
def test_models_handle_single_operator(spark, tmp_path, job, claims):
    lines = [
        make_ledger_line("1", f"{quarter}T2024", account, amount)
        for quarter, claim in enumerate(claims, 1)
        for account, amount in (("311", "10"), ("411", claim))
    ]
    [row] = collect_sorted_tuples(
        job(spark, write_tables(tmp_path, ledger_lines=lines)), "*"
    )
    assert math.isfinite(row[-1])


def test_injected_anomalies_rank_first_regardless_of_operator_size(spark, tmp_path):
    rng, lines, registry = random.Random(6), [], []
    baseline_mix = {
        "Dental": {"311": 100, "411": 30, "46": 50},
        "Médica": {"311": 100, "411": 80, "46": 10},
    }
    for operator in range(1, 161):
        modality = "Dental" if operator % 2 else "Médica"
        account_mix = {
            1: baseline_mix["Médica"],
            2: {**baseline_mix["Médica"], "47": 60},
        }.get(operator, baseline_mix[modality])
        scale = 10 ** rng.randint(1, 7)
        for account, weight in account_mix.items():
            lines.append(
                make_ledger_line(
                    str(operator),
                    "1T2024",
                    account,
                    str(int(scale * weight * rng.uniform(0.9, 1.1))),
                )
            )
        registry.append({"registro_operadora": str(operator), "modalidade": modality})
    scores_df = unusual_filing_scores(
        spark, write_tables(tmp_path, ledger_lines=lines, operator_registry=registry)
    )
    top_anomalies = dict(
        collect_sorted_tuples(
            scores_df.filter("review_rank <= 2"), "entity_id", "top_account"
        )
    )
    assert top_anomalies.keys() == {1, 2}
    assert top_anomalies[2] == "47"


def test_every_filing_is_scored_and_ranked(spark, data_dir):
    scores_df = unusual_filing_scores(spark, data_dir)
    history = run_sql(data_dir, "statement_history")
    assert collect_sorted_tuples(scores_df, "entity_id", "period") == sorted(
        (row["entity_id"], row["period"]) for row in history
    )
    for rows in brute_force.group_rows(collect_dicts(scores_df), "period").values():
        rows.sort(key=lambda row: (-row["score"], row["entity_id"]))
        assert [row["review_rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert all(0 <= row["score"] < math.inf for row in rows)


def test_shrinkage_to_market_prior_uses_same_formula_for_all_modality_sizes(
    spark, tmp_path, out_dir
):
    accounts = {"small": ["411"] * 5, "middle": ["411"] * 60, "large": ["311"] * 200}
    operators = list(
        enumerate(
            (modality, account)
            for modality in accounts
            for account in accounts[modality]
        )
    )
    tables = {
        "ledger_lines": [
            make_ledger_line(str(n), "1T2024", account, "10")
            for n, (_, account) in operators
        ],
        "operator_registry": [
            {"registro_operadora": str(n), "modalidade": modality}
            for n, (modality, _) in operators
        ],
    }
    unusual_filing_scores(spark, write_tables(tmp_path, **tables), out_dir)
    baseline_rows = read_output_rows(f"{out_dir}/usual_account_mix")
    baseline_shares = {
        (row["modality"], row["account"]): row["usual_share"] for row in baseline_rows
    }
    assert [
        baseline_shares["small", "411"],
        baseline_shares["middle", "411"],
    ] == pytest.approx([n / (n + MARKET_PRIOR_WEIGHT) for n in (5, 60)])


def test_forecast_training_set_includes_extreme_growth(spark, tmp_path, monkeypatch):
    train_counts = []
    original_fit = outlook.fit_linear
    monkeypatch.setattr(
        outlook,
        "fit_linear",
        lambda df, *args: train_counts.append(df.count()) or original_fit(df, *args),
    )
    lines = [
        make_ledger_line(str(n), f"{quarter}T2024", "411", str(n**quarter))
        for n in range(1, 11)
        for quarter in (1, 2, 3, 4)
    ]
    forecast_claims(spark, write_tables(tmp_path, ledger_lines=lines))
    assert train_counts == [20]
