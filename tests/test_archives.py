"""Jobs that read ZIP archives. The damaged archives are made up for the tests."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from quarterclose.jobs.archives import close, extract
from quarterclose.jobs.archives.landing import (
    archive_header_audit,
    archive_ingest_status,
    unpack_ledger_archives,
)
from quarterclose.plans.chart import STATEMENT_ACCOUNTS
from quarterclose.sinks.output import Output
from quarterclose.sources import decoding
from quarterclose.streaming.archives import stream_archive_ingest
from tests.support import brute_force
from tests.support.builders import (
    LEDGER_HEADER,
    make_archive_fetch,
    make_ledger_zip,
    make_archive_path,
    read_table_rows,
    write_tables,
    make_zip,
)
from tests.support.compare import (
    assert_same_rows,
    list_subfolders,
    collect_dicts,
    run_sql,
    read_output_rows,
    collect_sorted_tuples,
)

BLOCK_FORMULAS = {
    extract.extract_underwriting_block: {
        "premiums": "311 312 313 32",
        "claims": "411 414",
        "underwriting_result": "311 312 313 32 -411 -414",
    },
    extract.extract_other_operating_block: {
        **{f"acct_{code}": code for code in ("331", "332", "333", "34", "441", "442")},
        "other_operating": "331 332 333 34 -441 -442",
    },
    extract.extract_operating_adjustment_block: {
        "operating_adjustment": "314 315 -443 -43 -46 -415 -416"
    },
    extract.extract_financial_equity_block: {
        "acct_35": "35",
        "acct_45": "45",
        "financial_result": "35 -45",
        "acct_36": "36",
        "acct_47": "47",
        "equity_result": "36 -47",
        "financial_equity_total": "35 -45 36 -47",
    },
    extract.extract_tax_block: {
        **{f"acct_{code}": code for code in ("6111", "6112", "6119")},
        "taxes": "6111 6112 6119",
        "acct_612": "612",
        "profit_sharing": "612",
        "tax_total": "6111 6112 6119 612",
    },
}


@pytest.fixture
def unpacked_dir(data_dir, tmp_path):
    """The archives' records, unpacked by brute force, as a ledger that the SQL can read."""
    return write_tables(
        tmp_path / "unpacked",
        ledger_lines=brute_force.read_archive_lines(data_dir),
        ledger_refilings=[],
    )


def test_unpacked_records(spark, data_dir):
    unpacked = unpack_ledger_archives(spark, data_dir)
    lines = brute_force.read_archive_lines(data_dir)
    assert_same_rows(
        unpacked, [{name: line[name] for name in unpacked.columns} for line in lines]
    )


def test_header_audit(spark, data_dir):
    expected = []
    for archive in brute_force.read_archives(data_dir):
        for member, (header, _) in (archive["members"] or {}).items():
            columns = brute_force.find_columns_by_prefix(
                header, sorted(brute_force.LEDGER_PREFIXES)
            )
            renamed = {
                index: prefix for prefix, found in columns.items() for index in found
            }
            expected.append(
                {
                    "archive_id": archive["archive_id"],
                    "member": member,
                    "headers": header,
                    "canonical_headers": [
                        renamed.get(index, name) for index, name in enumerate(header)
                    ],
                    "missing": [
                        prefix for prefix, found in columns.items() if not found
                    ],
                    "ambiguous": [
                        prefix for prefix, found in columns.items() if len(found) > 1
                    ],
                    "conforms": all(len(found) == 1 for found in columns.values()),
                }
            )
    assert_same_rows(archive_header_audit(spark, data_dir), expected)


def test_ingest_status(spark, data_dir):
    opened = {
        (archive["feed"], archive["period"]): archive
        for archive in brute_force.read_archives(data_dir)
    }
    expected = []
    for feed in {row["feed"] for row in read_table_rows(data_dir, "ledger_archives")}:
        for period in [
            f"{quarter}T{year}"
            for year in range(2022, 2027)
            for quarter in (1, 2, 3, 4)
        ]:
            archive = opened.get(
                (feed, period),
                {"archive_id": None, "n_fetches": 0, "members": {}, "records": []},
            )
            accounts = [
                re.sub("[^0-9]", "", record["cd_conta_contabil"] or "")
                for record in archive["records"]
            ]
            n_useful = sum(account in STATEMENT_ACCOUNTS for account in accounts)
            statuses = {
                "missing": not archive["n_fetches"],
                "failed": archive["members"] is None,
                "no_csv": not archive["members"],
                "no_rows": not n_useful,
                "ok": True,
            }
            expected.append(
                {
                    "feed": feed,
                    "period": period,
                    "archive_path": make_archive_path(period),
                    "archive_id": archive["archive_id"],
                    "n_fetches": archive["n_fetches"],
                    "status": next(
                        status for status, applies in statuses.items() if applies
                    ),
                    "n_records": len(accounts),
                    "n_useful": n_useful,
                }
            )
    assert_same_rows(archive_ingest_status(spark, data_dir), expected)


@pytest.mark.parametrize("job", BLOCK_FORMULAS, ids=lambda job: job.__name__)
def test_extracted_block(spark, data_dir, unpacked_dir, job):
    formulas = {name: terms.split() for name, terms in BLOCK_FORMULAS[job].items()}
    accounts = {term.lstrip("-") for terms in formulas.values() for term in terms}
    movements = [
        row
        for row in run_sql(unpacked_dir, "ledger_movements")
        if row["account"] in accounts
    ]

    def total(rows, terms):
        return sum(
            row["movement"]
            * ((row["account"] in terms) - (f"-{row['account']}" in terms))
            for row in rows
        )

    expected = [
        {
            "entity_id": entity_id,
            "period": period,
            **{name: total(rows, terms) for name, terms in formulas.items()},
        }
        for (entity_id, period), rows in brute_force.group_rows(
            movements, "entity_id", "period"
        ).items()
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_archives_streamed_in_any_batches_give_the_same_movements(
    spark, data_dir, unpacked_dir, tmp_path, out_dir
):
    sources = brute_force.read_archive_lines(data_dir)
    lines = [
        {**sources[row["line_id"] - 1], **row}
        for row in run_sql(unpacked_dir, "clean_ledger_lines")
    ]
    keys = ["feed", "period", "entity_id", "account", "archive_id"]
    expected = [
        {
            **dict(zip(keys, key)),
            "n_records": len(rows),
            "movement": sum(row["movement"] for row in rows),
        }
        for key, rows in brute_force.group_rows(lines, *keys).items()
        if key[2] is not None and key[3]
    ]
    fetches = read_table_rows(data_dir, "ledger_archives")
    for start in (2, 0, 1):
        table = stream_archive_ingest(
            spark,
            write_tables(tmp_path / "in", ledger_archives=fetches[start::3]),
            out_dir,
        )
    assert_same_rows(table, expected)


def test_failures_and_skipped_members_are_listed_and_a_rerun_doubles_nothing(
    spark, tmp_path, out_dir
):
    archives = [
        make_archive_fetch(
            "1T2024",
            make_zip(
                {
                    "a.csv": f'{LEDGER_HEADER}\n1;311;"a;""ç""\r\n";NA',
                    "b.csv": "REG_ANS\n1",
                }
            ),
        ),
        make_archive_fetch(
            "2T2024", make_ledger_zip("1;311;0;1", '1;311;0;"never closed')
        ),
    ]
    data_dir = write_tables(tmp_path, ledger_archives=archives)
    unpack_ledger_archives(spark, data_dir, out_dir)
    records = unpack_ledger_archives(spark, data_dir, out_dir)
    assert collect_sorted_tuples(records, "vl_saldo_inicial", "vl_saldo_final") == [
        ('a;"ç"\r\n', None)
    ]
    assert list_subfolders(f"{out_dir}/unpacked/kind=record") == ["period=1T2024"]
    report = read_output_rows(f"{out_dir}/reports/unpack_problems")
    problems = {(row["problem"], row["archive_id"], row["member"]) for row in report}
    assert problems == {("skipped_member", 1, "b.csv"), ("failed_archive", 2, None)}


def test_a_large_file_is_decoded_once(spark):
    n_calls = spark.sparkContext.accumulator(0)
    kind = decoding.RECORD

    def decode(content):
        n_calls.add(1)
        yield from (
            (kind, {"n": range(start, start + 50_000)})
            for start in range(0, 400_000, 50_000)
        )

    decoded = decoding.decode_files(
        spark.sql("SELECT 1 AS file_id, X'00' AS content"), decode, "n bigint"
    )
    assert collect_sorted_tuples(
        decoded.selectExpr("count(n) AS n", "sum(n) AS total"), "*"
    ) == [(400_000, sum(range(400_000)))]
    assert n_calls.value == 1


def test_records_are_numbered_on_through_members_of_the_same_name(spark, tmp_path):
    members = {
        name: f"{LEDGER_HEADER}\n1;311;0;1\n2;311;0;1"
        for name in ("same.csv", "other.csv", "twin.csv")
    }
    archives = [
        make_archive_fetch(
            "1T2024", make_zip(members).replace(b"twin.csv", b"same.csv")
        )
    ]
    unpacked = unpack_ledger_archives(
        spark, write_tables(tmp_path, ledger_archives=archives)
    )
    assert [no for _, no in collect_sorted_tuples(unpacked, "member", "record_no")] == [
        1,
        2,
        1,
        2,
        3,
        4,
    ]


def test_a_large_archive_is_still_all_or_nothing(spark, tmp_path):
    records = ["1;311;0;1"] * 450_000
    archives = [
        make_archive_fetch("1T2024", make_ledger_zip(*records)),
        make_archive_fetch("2T2024", make_ledger_zip(*records, "1;2;3;4;5")),
    ]
    unpacked = unpack_ledger_archives(
        spark, write_tables(tmp_path, ledger_archives=archives)
    )
    assert collect_sorted_tuples(
        unpacked.distinct().groupBy("period").count(), "*"
    ) == [("1T2024", len(records))]
    assert unpacked.count() == len(records)


def test_a_block_snapshot_replaces_only_its_own_date(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        ledger_archives=[make_archive_fetch("1T2024", make_ledger_zip("1;612;0;5"))],
    )
    for day in (29, 30):
        extract.extract_tax_block(spark, data_dir, out_dir, date(2026, 6, day))
    write_tables(
        tmp_path,
        ledger_archives=[
            make_archive_fetch("1T2024", make_ledger_zip("1;612;0;8"), day=2),
            make_archive_fetch("2T2024", None),
        ],
    )
    extract.extract_tax_block(spark, data_dir, out_dir, date(2026, 6, 30))

    stored = spark.read.parquet(f"{out_dir}/blocks/taxes")
    assert collect_sorted_tuples(stored, "snapshot_date", "tax_total") == [
        (date(2026, 6, 29), 5),
        (date(2026, 6, 30), 8),
    ]
    statuses = sorted(
        row["status"] for row in read_output_rows(f"{out_dir}/reports/taxes_archives")
    )
    assert statuses == ["failed"] + ["missing"] * 18 + ["ok"]
    summary = json.loads(Path(out_dir, "reports/taxes.json").read_text())
    assert (summary["rows"], summary["operators"]) == (1, 1)


@pytest.mark.parametrize(
    "job", [extract.extract_underwriting_block, close.income_statement_from_archives]
)
def test_nothing_is_published_without_underwriting_movements(
    spark, tmp_path, out_dir, job
):
    data_dir = write_tables(
        tmp_path,
        ledger_archives=[
            make_archive_fetch("1T2024", make_ledger_zip("1;612;0;5", "abc;311;0;5"))
        ],
    )
    assert job(spark, data_dir, out_dir).isEmpty()
    assert {"blocks", "closed_statement"}.isdisjoint(list_subfolders(out_dir))


@pytest.mark.parametrize(
    "stop_at", ["landed", "blocks/financial_equity", "closed_statement"]
)
def test_a_stopped_close_resumes_where_it_was(
    spark, tmp_path, out_dir, monkeypatch, stop_at
):
    records = ["10;311;0;9", "9;411;0;2", "9;35;0;4", "9;612;0;1"]
    data_dir = write_tables(
        tmp_path,
        ledger_archives=[make_archive_fetch("1T2024", make_ledger_zip(*records))],
    )
    write = Output.table
    written = []
    stops = [stop_at]

    def write_or_stop(output, name, rows, *args):
        written.append(name.rpartition("/")[0])
        if name.rpartition("/")[0] in stops:
            write(output, name, rows.limit(0), *args)
            raise KeyboardInterrupt(stops.pop())
        return write(output, name, rows, *args)

    monkeypatch.setattr(Output, "table", write_or_stop)
    with pytest.raises(KeyboardInterrupt):
        close.income_statement_from_archives(spark, data_dir, out_dir)
    statement = close.income_statement_from_archives(spark, data_dir, out_dir)

    assert collect_sorted_tuples(statement, "entity_id", "net_result") == [
        (9, 1),
        (10, 9),
    ]
    assert {name for name in written if written.count(name) > 1} == {stop_at}
    published = read_output_rows(
        f"{out_dir}/closed_statement/snapshot_date=2026-06-30/period=1T2024"
    )
    assert [row["entity_id"] for row in published] == [9, 10]


def test_a_finished_close_is_redone_when_an_archive_arrives(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        ledger_archives=[
            make_archive_fetch("1T2024", make_ledger_zip("1;311;0;9", "1;612;0;4"))
        ],
    )
    close.income_statement_from_archives(spark, data_dir, out_dir)
    write_tables(
        tmp_path,
        ledger_archives=[
            make_archive_fetch("1T2024", make_ledger_zip("1;311;0;7"), day=2)
        ],
    )
    assert [
        row["net_result"]
        for row in collect_dicts(
            close.income_statement_from_archives(spark, data_dir, out_dir)
        )
    ] == [7]
