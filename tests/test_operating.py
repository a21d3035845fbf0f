"""Tests for operating report validation, outputs and workbook export."""

from pathlib import Path

import pytest

from quarterclose.jobs.operating.audit import (
    InconsistentOperatorsError,
    consistency_audit_digest,
)
from quarterclose.jobs.operating.export import export_operating_workbooks
from quarterclose.jobs.operating.report import (
    operating_result,
    operating_result_from_ledger,
)
from quarterclose.operators.frames import MissingColumnsError
from tests.support import brute_force
from tests.support.builders import make_movement_row, write_tables
from tests.support.compare import (
    assert_same_rows,
    read_latest_export,
    list_subfolders,
    collect_dicts,
    run_sql,
    read_output_rows,
)

HEADERS = [
    "REGISTRO_OPERADORA",
    "Nome_Fantasia",
    "Modalidade",
    "Contraprestações Efetivas/Prêmios Ganhos de Assistência à Saúde",
    "41",
    "RES_OPERACIONAL",
]


def expected_report_rows(data_dir):
    return sorted(
        run_sql(data_dir, "operating_result"),
        key=lambda row: (row["workbook"], row.pop("report_position")),
    )


def test_writes_summary_period_outputs_and_audit_violations(spark, data_dir, out_dir):
    operating_result(spark, data_dir, out_dir)
    expected = expected_report_rows(data_dir)
    assert read_output_rows(f"{out_dir}/operating_result/summary") == expected
    by_period_dir = f"{out_dir}/operating_result/by_period"
    outputs = [
        read_output_rows(f"{by_period_dir}/{folder}")
        for folder in list_subfolders(by_period_dir)
    ]
    assert {(rows[0]["period"],): rows for rows in outputs} == brute_force.group_rows(
        expected, "period"
    )
    violations = run_sql(data_dir, "consistency_audit")
    assert_same_rows(
        read_output_rows(f"{out_dir}/reports/operating_result_offenders"), violations
    )
    rejected = read_output_rows(f"{out_dir}/reports/operating_result_refused")
    assert sorted(row["workbook"] for row in rejected) == sorted(
        {row["workbook"] for row in violations}
    )


def test_ledger_report_is_sorted_chronologically(
    spark, like_a_cluster, sample_dir, out_dir
):
    operating_result_from_ledger(spark, sample_dir, out_dir)
    rows = read_output_rows(f"{out_dir}/ledger_operating_result/summary")
    assert rows == sorted(
        rows, key=lambda row: (row["period"][2:], row["period"], row["entity_id"])
    )
    assert len(list_subfolders(f"{out_dir}/ledger_operating_result/by_period")) == len(
        {row["period"] for row in rows}
    )


def test_strict_mode_raises_with_audit_summary_before_writing(spark, tmp_path, out_dir):
    rows = [
        make_movement_row("w", str(operator), f"Nome {n}")
        for operator in range(23)
        for n in range(7)
    ]
    data_dir = write_tables(tmp_path, movement_rows=rows)
    with pytest.raises(InconsistentOperatorsError) as exc_info:
        operating_result(spark, data_dir, out_dir, strict=True)
    assert (
        str(exc_info.value).count("['Nome 0', 'Nome 1', 'Nome 2', 'Nome 3', 'Nome 4']")
        == 20
    )
    assert "and 3 more operators" in str(exc_info.value)
    assert not Path(out_dir).exists()
    with pytest.raises(InconsistentOperatorsError):
        consistency_audit_digest(spark, data_dir, strict=True)


def test_strict_mode_error_includes_digest_for_every_workbook(spark, tmp_path):
    rows = [
        make_movement_row(f"w{n % 15}", str(n), name)
        for n in range(15 * 21)
        for name in ("Alfa", "Beta")
    ]
    with pytest.raises(
        InconsistentOperatorsError, match="315 findings in 15 workbooks"
    ) as exc_info:
        consistency_audit_digest(
            spark, write_tables(tmp_path, movement_rows=rows), strict=True
        )
    assert exc_info.value.digest.count() == 300


def test_strict_mode_accepts_padded_and_blank_names(spark, tmp_path):
    rows = [
        make_movement_row("w", "1", name) for name in ("Alfa", " Alfa\t", " ", None)
    ]
    assert (
        operating_result(
            spark, write_tables(tmp_path, movement_rows=rows), strict=True
        ).count()
        == 1
    )


def test_error_lists_missing_input_columns(spark, sample_dir, tmp_path):
    df = spark.read.parquet(f"{sample_dir}/movement_rows.parquet").drop(
        "trimestre", "diferenca"
    )
    df.write.parquet(f"{tmp_path}/movement_rows.parquet")
    with pytest.raises(MissingColumnsError, match="diferenca, trimestre"):
        operating_result(spark, str(tmp_path))


def test_exported_workbooks_match_report_rows(spark, data_dir, out_dir):
    groups = brute_force.group_rows(
        expected_report_rows(data_dir), "workbook", "period"
    )
    exported = collect_dicts(export_operating_workbooks(spark, data_dir, out_dir))
    assert len(exported) == len(groups)
    for sheet in exported:
        rows = [
            list(row.values())[2:] for row in groups[sheet["workbook"], sheet["period"]]
        ]
        sheet_name = "".join(
            "_" if char in ":\\/?*[]" else char for char in sheet["period"] or "NAN"
        )[:31]
        assert (sheet["sheet_name"], sheet["n_rows"]) == (sheet_name, len(rows))
        assert sheet["total_result"] == sum(row[-1] for row in rows)
        cells = [[*row[:3], *map(float, row[3:])] for row in rows]
        assert brute_force.read_sheet_as_lists(sheet["content"]) == (
            sheet_name,
            [HEADERS, *cells],
        )
    saved_contents = read_latest_export(out_dir, "operating_workbooks").values()
    assert sorted(saved_contents) == sorted(sheet["content"] for sheet in exported)
