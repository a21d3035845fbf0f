"""Builders for small input tables and files, independent of the library under test."""

import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

BLOCK_AMOUNTS = """
    contraprestacoes eventos_liquidos resultado c331 c332 c333 c34 c441 c442 aux_res_bru x c35 c45
    resultado_financeiro c36 c47 resultado_patrimonial c6111 c6112 c6119 impostos c612 participacoes
    resultado_final""".split()

LEDGER_HEADER = "REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL"
MOVEMENT_HEADER = [
    "REGISTRO_OPERADORA",
    "Nome_Fantasia",
    "Modalidade",
    "Trimestre",
    "CD_CONTA_CONTABIL",
    "Diferenca",
]
# Required workbook headers, keyed by each block's file prefix. The total column is listed last.
BLOCK_HEADERS = {
    "base_financeira_agrupada_dinamica": [
        "Contraprestações efetivas",
        "Eventos Líquidos",
        "Resultado",
    ],
    "base_auxresbru_dinamica": ["331", "332", "333", "34", "441", "442", "AuxResBru"],
    "base_calculo_dinamico_X": ["X"],
    "base_fin_patrimonial_dinamica": [
        "Resultado Financeiro Líquido",
        "Resultado Patrimonial",
        "Resultado Final",
    ],
    "base_impostos_participacoes": ["6111", "6112", "6119", "612", "Resultado Final"],
}

_TYPES = {
    "": pa.string(),
    "id": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "money": pa.decimal128(20, 2),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "bytes": pa.binary(),
}
_COLUMNS = {
    "ledger_lines": """line_id:id archive_path data_ref reg_ans cd_conta_contabil descricao vl_saldo_inicial
        vl_saldo_final landed_at:time""",
    "ledger_refilings": """entry_id:id filing_id:id filed_at:time archive_path reg_ans cd_conta_contabil
        vl_saldo_inicial vl_saldo_final""",
    "ledger_archives": "archive_id:id feed archive_path fetched_at:time content:bytes",
    "operator_registry": """row_id:id registro_operadora cnpj razao_social nome_fantasia modalidade cidade uf
        data_registro""",
    "registry_files": "file_id:id file_name content:bytes",
    "movement_rows": """row_id:id workbook registro_operadora nome_fantasia modalidade trimestre cd_conta_contabil
        diferenca""",
    "folder_files": "file_id:id folder file_name modified_at:time",
    "block_rows": "row_id:id file_id:id reg_ans trimestre "
    + " ".join(f"{name}:money" for name in BLOCK_AMOUNTS),
    "plan_members": """row_id:id cpf plano mensalidade:double idade:double dependentes:int consultas:int
        custo_anual:double data_adesao:date observacao""",
    "workbook_files": "file_id:id inbox file_path content:bytes",
    "block_workbooks": "file_id:id content:bytes",
    "statement_formulas": "term_id:id measure_name operand factor:int",
}
SCHEMAS = {
    table: pa.schema(
        [
            (name, _TYPES[dtype])
            for name, _, dtype in (column.partition(":") for column in spec.split())
        ]
    )
    for table, spec in _COLUMNS.items()
}


def write_tables(folder, **tables):
    """Append one Parquet file to each named table. Rows without an ID get an auto-incremented one."""
    for name, rows in tables.items():
        schema, table_dir = SCHEMAS[name], Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        existing_counts = [
            pq.read_metadata(part).num_rows for part in table_dir.iterdir()
        ]
        rows_with_ids = [
            {schema.names[0]: row_id, **row}
            for row_id, row in enumerate(rows, sum(existing_counts) + 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema),
            table_dir / f"batch-{len(existing_counts)}.parquet",
        )
    return str(folder)


def write_files(folder, files):
    """Write files under ``folder`` from a mapping of relative path to content."""
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)


def read_table_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def make_archive_path(period):
    return f"{period[2:]}/{period}.zip"


def make_ledger_line(operator, period, account, closing, opening="0", **overrides):
    return {
        "archive_path": make_archive_path(period),
        "reg_ans": operator,
        "cd_conta_contabil": account,
        "vl_saldo_inicial": opening,
        "vl_saldo_final": closing,
        "landed_at": datetime(2025, 1, 1),
        **overrides,
    }


def make_archive_fetch(period, content, feed="main", day=1):
    return {
        "feed": feed,
        "archive_path": make_archive_path(period),
        "fetched_at": datetime(2026, 1, day),
        "content": content,
    }


def make_movement_row(
    workbook,
    operator,
    name,
    period="1T2024",
    account="311",
    amount="1",
    modality="Cooperativa",
):
    cells = (operator, name, modality, period, account, amount)
    return {
        "workbook": workbook,
        **{header.lower(): cell for header, cell in zip(MOVEMENT_HEADER, cells)},
    }


def make_zip(members, encoding="latin-1"):
    """Build an uncompressed ZIP archive, so tests can corrupt a member by replacing its text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode(encoding))
    return buffer.getvalue()


def make_ledger_zip(*records):
    return make_zip({"ledger.csv": "\n".join([LEDGER_HEADER, *records])})


def make_block_workbooks(totals, date_suffix="01_02_2025", keys=((7, "1T2024"),)):
    """Build the five block workbooks by file name. Each key's row has the block's total in every amount column."""
    return {
        f"{prefix}_{date_suffix}.xlsx": make_workbook(
            [
                ["REG_ANS", "Trimestre", *headers],
                *[[*key, *[total] * len(headers)] for key in keys],
            ]
        )
        for (prefix, headers), total in zip(BLOCK_HEADERS.items(), totals)
    }


def make_workbook(rows):
    """Build an XLSX file of text and numeric cells.

    None omits a cell. Bytes are inserted as raw XML for the cell's remaining attributes and content.
    """
    shared_strings, rows_xml = [], ""
    for row_no, row in enumerate(rows, 1):
        cells_xml = ""
        for index, value in enumerate(row):
            cell_prefix = (
                f'<c r="{" ABC"[index // 26].strip()}{chr(65 + index % 26)}{row_no}"'
            )
            if isinstance(value, bytes):
                cells_xml += f"{cell_prefix} {value.decode()}</c>"
            elif isinstance(value, str) and row_no % 2:
                shared_strings.append(
                    f'<si><t xml:space="preserve">{escape(value)}</t></si>'
                )
                cells_xml += f'{cell_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'
            elif isinstance(value, str):
                cells_xml += f'{cell_prefix} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
            elif value is not None:
                cells_xml += f"{cell_prefix}><v>{value}</v></c>"
        rows_xml += f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else ""
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rel_uri = f"{base_uri}/officeDocument/2006/relationships"

    def build_relationships_xml(*targets):
        items = [
            f'<Relationship Id="r{n}" Type="{rel_uri}/{t[0]}" Target="{t[1]}"/>'
            for n, t in enumerate(targets)
        ]
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(items)}</Relationships>'

    # The first worksheet is deliberately not stored in the first sheet file.
    sheets_xml = '<sheet name="Dados" sheetId="2" r:id="r1"/><sheet name="Notas" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_uri}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    return make_zip(parts, "utf-8")
