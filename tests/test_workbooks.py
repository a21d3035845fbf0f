"""Tests for jobs that read XLSX files."""

from quarterclose.jobs.members.workbooks import (
    profile_member_workbooks,
    union_member_workbooks,
    workbook_group_sums,
)
from quarterclose.jobs.operating.report import operating_result_from_workbooks
from tests.support.brute_force import as_number, as_text, describe, load_readable_sheets
from tests.support.builders import MOVEMENT_HEADER, make_workbook, write_tables
from tests.support.compare import assert_same_rows, run_sql, read_output_rows


def test_union_by_header(spark, data_dir):
    numeric_headers = {
        "age": "Idade",
        "monthly_fee": "Mensalidade",
        "dependants": "Dependentes",
        "visits": "Consultas",
        "annual_cost": "Custo_Anual",
    }
    expected = [
        {
            "file_id": sheet.file_id,
            "row_no": row_no,
            "person_id": as_text(sheet.cell(row, "CPF")),
            "plan": as_text(sheet.cell(row, "Plano")),
            **{
                name: as_number(sheet.cell(row, header))
                for name, header in numeric_headers.items()
            },
        }
        for sheet in load_readable_sheets(data_dir, "members")
        for row_no, row in sheet.rows.items()
    ]
    assert_same_rows(union_member_workbooks(spark, data_dir), expected)


def expected_chart_data(data_dir):
    age_bands = {"<30": (0, 30), "30-50": (30, 50), ">50": (50, 100)}
    for sheet in load_readable_sheets(data_dir, "members"):
        for measure in sheet.numeric_columns()[:1]:
            totals = {} if sheet.has("Plano") else dict.fromkeys(age_bands, 0.0)
            for row in sheet.people():
                age = as_number(sheet.cell(row, "Idade")) or 0
                age_band = next(
                    (
                        label
                        for label, (low, high) in age_bands.items()
                        if low < age <= high
                    ),
                    None,
                )
                label = (
                    as_text(sheet.cell(row, "Plano"))
                    if sheet.has("Plano")
                    else age_band
                )
                if label is not None:
                    totals[label] = totals.get(label, 0.0) + row.get(measure, 0.0)
            for label, total in totals.items():
                yield {
                    "file_id": sheet.file_id,
                    "group_kind": "plan" if sheet.has("Plano") else "age_band",
                    "group_label": label,
                    "measure_name": sheet.headers[measure],
                    "total": total,
                }


def test_group_sums(spark, data_dir):
    assert_same_rows(
        workbook_group_sums(spark, data_dir), list(expected_chart_data(data_dir))
    )


def test_profile_computes_stats_and_writes_reports(spark, data_dir, out_dir):
    sheets = load_readable_sheets(data_dir, "members")
    expected = [
        {
            "file_id": sheet.file_id,
            "column_no": column,
            "header": sheet.headers[column],
            **describe(row.get(column) for row in sheet.people()),
        }
        for sheet in sheets
        for column in sheet.numeric_columns()
    ]
    assert_same_rows(profile_member_workbooks(spark, data_dir, out_dir), expected)
    assert_same_rows(
        read_output_rows(f"{out_dir}/member_workbook_chart_data"),
        list(expected_chart_data(data_dir)),
    )
    previews = {
        (row["file_id"], row["row_no"])
        for row in read_output_rows(f"{out_dir}/reports/member_workbook_previews")
    }
    assert previews == {
        (sheet.file_id, row_no) for sheet in sheets for row_no in list(sheet.rows)[:5]
    }
    validation_results = {
        row["file_id"]: row
        for row in read_output_rows(f"{out_dir}/reports/member_workbooks")
    }
    for sheet in sheets:
        assert validation_results[sheet.file_id]["headers"] == list(
            sheet.headers.values()
        )
        assert (validation_results[sheet.file_id]["status"] == "missing_columns") == (
            not sheet.has("Idade")
        )


def test_operating_result(spark, data_dir, tmp_path, out_dir):
    rows = [
        {
            "workbook": str(sheet.file_id),
            **{
                name.lower(): as_text(sheet.cell(row, name)) for name in MOVEMENT_HEADER
            },
        }
        for sheet in load_readable_sheets(data_dir, "movements")
        if all(map(sheet.has, MOVEMENT_HEADER))
        for row in sheet.rows.values()
    ]
    reference_dir = write_tables(
        tmp_path,
        movement_rows=rows,
        ledger_lines=[],
        operator_registry=[],
        block_rows=[],
    )
    expected = [
        {"file_id": int(row["workbook"]), **dict(list(row.items())[1:-1])}
        for row in run_sql(reference_dir, "operating_result")
    ]
    assert expected
    assert_same_rows(
        operating_result_from_workbooks(spark, data_dir, out_dir), expected
    )
    rejected = {
        row["file_id"]: row
        for row in read_output_rows(f"{out_dir}/reports/refused_movement_workbooks")
    }
    for sheet in load_readable_sheets(data_dir, "movements"):
        if missing := sorted(
            header for header in MOVEMENT_HEADER if not sheet.has(header)
        ):
            assert rejected[sheet.file_id]["missing_columns"] == missing
