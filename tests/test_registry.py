"""Tests for loading, upserting, joining and comparing the registry."""

import csv
import io
import json
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F
from quarterclose.jobs.registry.loading import load_registry_files
from quarterclose.jobs.registry.relations import similar_trade_names
from quarterclose.sinks.output import Output
from quarterclose.sources.tables import read_table
from tests.support import brute_force
from tests.support.builders import MOVEMENT_HEADER, make_ledger_line, write_tables
from tests.support.compare import (
    assert_same_rows,
    read_latest_export,
    collect_dicts,
    run_sql,
    read_output_rows,
    collect_sorted_tuples,
)


def write_input_tables(folder, **tables):
    empty_tables = dict.fromkeys(
        ["ledger_lines", "ledger_refilings", "movement_rows", "block_rows"], []
    )
    return write_tables(folder, **{**empty_tables, **tables})


def read_csv_rows(out_dir):
    texts = (
        content.decode()
        for content in read_latest_export(out_dir, "registry_csv").values()
    )
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_registry_files_round_trip(spark, data_dir, tmp_path, out_dir):
    records = brute_force.read_registry_records(data_dir)
    entries = run_sql(
        write_input_tables(tmp_path, operator_registry=records), "registry_entries"
    )
    entity_id_by_row = {entry["row_id"]: entry["entity_id"] for entry in entries}
    expected = [
        {
            "file_id": record["file_id"],
            "record_no": record["record_no"],
            "entity_id": entity_id_by_row.get(row_id),
            "trade_name": record["nome_fantasia"],
            "modality": record["modalidade"],
        }
        for row_id, record in enumerate(records, 1)
    ]
    assert_same_rows(load_registry_files(spark, data_dir, out_dir), expected)
    headers = MOVEMENT_HEADER[:3]
    exported = [[row[header] for header in headers] for row in read_csv_rows(out_dir)]
    assert sorted(exported) == sorted(
        [record[header.lower()] or "" for header in headers] for record in records
    )


def test_csv_export_preserves_all_columns_in_source_order(spark, tmp_path, out_dir):
    extra_columns = [f"c{i}" for i in range(297)]
    contents = [
        b"registro;nome_fantasia;modalidade;UF;a.b;;a.b\n1;n;m;XA;p;q;r",
        f"{';'.join(extra_columns)};Modalidade;Nome_Fantasia;Registro\n{';'.join(extra_columns)};m;n;2".encode(),
        b"Registro;Nome_Fantasia\n3;n",
    ]
    data_dir = write_tables(
        tmp_path,
        registry_files=[{"file_name": "r.csv", "content": c} for c in contents],
    )
    load_registry_files(spark, data_dir, out_dir)
    assert [list(row.items()) for row in sorted(read_csv_rows(out_dir), key=len)] == [
        [
            *zip(MOVEMENT_HEADER, "1nm"),
            ("UF", "XA"),
            ("a.b", "p"),
            ("_6", "q"),
            ("a.b_7", "r"),
        ],
        [*zip(extra_columns, extra_columns), *zip(MOVEMENT_HEADER[2::-1], "mn2")],
    ]
    assert [
        row["file_id"]
        for row in read_output_rows(f"{out_dir}/reports/rejected_registry_files")
    ] == [3]
    assert json.loads(Path(out_dir, "reports/registry.json").read_text()) == {
        "rows": 2,
        "rejected_files": 1,
    }


def test_pairs_for_skewed_names_are_balanced_across_partitions(spark, tmp_path):
    entries = [
        {"registro_operadora": str(n), "nome_fantasia": f"saúde alfa {n % 2}"}
        for n in range(1600)
    ]
    pairs_df = similar_trade_names(
        spark, write_tables(tmp_path, operator_registry=entries)
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            pairs_df.groupBy(F.spark_partition_id()).count(), "*"
        )
    ]
    assert sum(partition_sizes) == 800 * 800
    assert max(partition_sizes) <= 3 * sum(partition_sizes) / min(
        spark.sparkContext.defaultParallelism, 8
    )
