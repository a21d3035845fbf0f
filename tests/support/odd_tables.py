"""Small test tables full of edge-case values. All data is synthetic, including the corrupt files."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.builders import (
    BLOCK_AMOUNTS,
    BLOCK_HEADERS,
    LEDGER_HEADER,
    MOVEMENT_HEADER,
    make_archive_path,
    make_workbook,
    make_zip,
)

WIDE_SPACE = chr(0x3000)
SMILE = chr(0x1F600)
PRIVATE = chr(0xE000)

PERIODS = [
    f"{q}T{year}"
    for year in range(2021, 2028)
    for q in (1, 2, 3, 4)
    if (q, year) != (2, 2025)
]
ACCOUNTS = """311 312 313 32 411 414 331 332 333 34 441 442 314 315 443 43 46 415 416 35 36 45 47
    6111 6112 6119 612 3 31 3117 3119 41 4 61 611 311 311 411 41""".split()
EDGE_CASE_PATHS = [
    "2024/1T2023.zip",
    "2024/5T2024.zip",
    "2024/1T2024.zip\n",
    "x/2024/1T2024.zip",
    "",
    "2024/1t2024.zip",
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "abc",
    "007",
    "7.0",
    "\xa07.0\t",
    "7.00",
    "7.5",
    "1.2-3",
    "+7",
    "-7",
    "7e0",
    "70e-1",
    "7.",
    "9223372036854775807",
    "9223372036854775808",
    f"{WIDE_SPACE}2",
    "0",
]
EDGE_CASE_ACCOUNTS = [
    None,
    "",
    "TOTAL",
    "3.1.1",
    "311.0",
    " 311\t",
    "\xa041",
    "0311",
    "311.5",
    "3.11e2",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "-",
    ",",
    "0",
    "R$ -1.234,56",
    "(10,00)",
    "10,00-",
    "1,2,3",
    "1e3",
    "1,5E+2",
    "1234.56",
    ",5",
    "5,",
    "0,005",
    "-0,005",
    "2,675",
    "+3,10",
    "\xa04,20\t",
    "--5",
    "999999999999999999,99",
    "9" * 19,
    "n/d",
]
NAMES = [
    None,
    "",
    " \t",
    "Saúde Alfa",
    " Saúde Alfa\xa0",
    "SAÚDE ALFA",
    "Saude Alfa",
    "Saúde Alfas",
    "Plano Beta",
    "Plano  Beta",
    'Vida & <Cia> "Sul"',
    "linha\r\nquebrada",
    f"{SMILE} Saúde Sorriso",
    f"{PRIVATE} Saúde Sorriso",
]
MODALITIES = [
    "Cooperativa",
    "Cooperativa",
    "cooperativa",
    " Seguradora ",
    "unknown",
    "",
    None,
]
PERIOD_LABELS = [
    "1T2024",
    "1t2024 ",
    "1T24",
    "4T79",
    "1T80",
    "4T2023",
    "5T2024",
    "1T/2024",
    "1T:2024",
    "",
    None,
    "x" * 300,
]
BLOCK_PREFIXES = [
    "base_financeira_agrupada_dinamica",
    "base_auxresbru_dinamica",
    "base_calculo_dinamico_X",
    "base_fin_patrimonial_dinamica",
    "base_impostos_participacoes",
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    folder_files = _make_folder_files(rng)
    return {
        "ledger_lines": _make_ledger_lines(rng),
        "ledger_refilings": _make_refilings(rng),
        "ledger_archives": _make_archives(rng),
        "operator_registry": _make_registry(rng),
        "registry_files": _make_registry_files(rng),
        "movement_rows": _make_movement_rows(rng),
        "folder_files": folder_files,
        "block_rows": _make_block_rows(rng, len(folder_files)),
        "plan_members": _make_members(rng),
        "workbook_files": _make_workbooks(rng),
        "statement_formulas": _make_formulas(),
        "block_workbooks": _make_block_workbooks(rng, folder_files),
    }


def _make_block_workbooks(rng, folder_files):
    ids = [7, "007", " 8.0", 7.5, "abc", None]
    periods = ["1T2024", "1t2024", "1T/2024", "1T_2024", "4T2023", "NA"]
    amounts = [0.005, -2.675, 100.10000000000001, 1e18, 3, None, "#N/A"]
    files = []
    for file_id, file in enumerate(folder_files, 1):
        for *terms, total in (
            names
            for prefix, names in BLOCK_HEADERS.items()
            if file["file_name"].startswith(prefix)
        ):
            choices = [
                amounts,
                periods,
                ids,
                *[amounts + ["R$ 1.234,56", "nada"]] * (len(terms) + 2),
            ]
            rows = [list(map(rng.choice, choices)) for _ in range(12)]
            content = make_workbook(
                [[total, "Trimestre", "REG_ANS", *terms, total, "331"], *rows]
            )
            files.append({"file_id": file_id, "content": content})
    return files


def _maybe_edge_case(rng, default, edge_cases, probability=0.25):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_operator_id(rng):
    return _maybe_edge_case(rng, rng.choice("7777123456"), EDGE_CASE_IDS)


def _random_ledger_cells(rng):
    def random_amount(upper_bound):
        return _maybe_edge_case(
            rng,
            f"{rng.randrange(upper_bound)},{rng.choice(['00', '50'])}",
            EDGE_CASE_AMOUNTS,
        )

    return {
        "reg_ans": _random_operator_id(rng),
        "cd_conta_contabil": _maybe_edge_case(
            rng, rng.choice(ACCOUNTS), EDGE_CASE_ACCOUNTS, 0.15
        ),
        "vl_saldo_inicial": random_amount(3),
        "vl_saldo_final": random_amount(9),
    }


def _random_archive_path(rng):
    return _maybe_edge_case(
        rng, make_archive_path(rng.choice(PERIODS)), EDGE_CASE_PATHS, 0.05
    )


def _make_ledger_lines(rng):
    boundary_times = [
        datetime(2025, 6, 30, 23, 59, 59),
        datetime(2025, 7, 1),
        datetime(2026, 1, 1),
        datetime(2026, 7, 1),
    ]
    lines = [
        {
            "archive_path": _random_archive_path(rng),
            **_random_ledger_cells(rng),
            "landed_at": rng.choice(boundary_times),
        }
        for _ in range(3000)
    ]
    return lines + rng.choices(lines, k=100) + [lines[0]] * 1000


def _make_refilings(rng):
    rows = []
    for filing_id in range(60):
        filing = {
            "filing_id": filing_id % 50,
            "filed_at": datetime(2026, 1, rng.randint(1, 3)),
            "archive_path": _maybe_edge_case(
                rng,
                make_archive_path(rng.choice(["1T2024", "2T2024", "4T2024", "1T2019"])),
                EDGE_CASE_PATHS,
                0.1,
            ),
            "reg_ans": _random_operator_id(rng),
        }
        rows += [
            {**_random_ledger_cells(rng), **filing, "entry_id": len(rows) + n}
            for n in range(rng.choice([1, 1, 6]))
        ]
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _make_csv(rng, headers, records):
    def format_cell(cell):
        cell = rng.choice(["", "NA", "#N/A N/A"]) if cell is None else cell
        cell = cell.encode("latin-1", "replace").decode("latin-1")
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set(';"\r\n') or rng.random() < 0.2
            else cell
        )

    lines = [
        ";".join(
            map(format_cell, _maybe_edge_case(rng, record, [record[:2], []], 0.08))
        )
        for record in records
    ]
    return rng.choice(["\n", "\r\n"]).join(
        ["", ";".join(map(format_cell, headers)), *lines][rng.randint(0, 1) :]
    )


def _make_archives(rng):
    def make_ledger_csv(headers=None, suffix=""):
        column_order = rng.sample(range(5), 5)
        headers = headers or [
            "Reg_Ans_x",
            "cd_conta_contabil",
            "VL_SALDO_INICIAL ",
            "VL_SALDO_FINAL",
            "Descrição",
        ]
        records = [
            [*_random_ledger_cells(rng).values(), 'a;"b"\nc']
            for _ in range(rng.choice([0, 25, 25]))
        ]
        return (
            _make_csv(
                rng,
                [headers[i] for i in column_order],
                [[record[i] for i in column_order] for record in records],
            )
            + suffix
        )

    def make_archive_content():
        invalid_header_csv = make_ledger_csv(
            [" REG_ANS", *LEDGER_HEADER.split(";")[1:], "vl_saldo_final_2"]
        )
        edge_cases = [
            None,
            b"<html>not found</html>",
            make_zip({"a.csv": make_ledger_csv()})[:-30],
            make_zip({"notes.txt": make_ledger_csv()}),
            make_zip(
                {
                    "B.CSV": make_ledger_csv(),
                    "sub/z.csv": make_ledger_csv(),
                    "a.csv": make_ledger_csv(),
                    "empty.csv": "",
                }
            ),
            make_zip({"lacking.csv": invalid_header_csv, "a.csv": make_ledger_csv()}),
            make_zip(
                {
                    "a.csv": make_ledger_csv(),
                    "lacking.csv": invalid_header_csv + "\n1;2;3;4;5;6",
                }
            ),
            make_zip(
                {"a.csv": make_ledger_csv(), "b.csv": f"{LEDGER_HEADER}\nintact"}
            ).replace(b"intact", b"broken"),
            make_zip({"a.csv": make_ledger_csv(suffix="\n1;2;3;4;5;")}),
        ]
        return _maybe_edge_case(
            rng, make_zip({"a.csv": make_ledger_csv()}), edge_cases, 0.5
        )

    return [
        {
            "feed": rng.choice(["north", "north", "south/2", ""]),
            "archive_path": _random_archive_path(rng),
            "fetched_at": datetime(2026, 1, rng.randint(1, 2)),
            "content": make_archive_content(),
        }
        for _ in range(150)
    ]


def _make_registry(rng):
    cnpjs = [
        None,
        "",
        "123",
        "11.111.111/0001-11",
        "11111111000111",
        *[f"{n:014d}" for n in range(40)],
    ]
    return [
        {
            "registro_operadora": _maybe_edge_case(
                rng, str(rng.randint(2, 40)), EDGE_CASE_IDS
            ),
            "cnpj": rng.choice(cnpjs),
            "nome_fantasia": _maybe_edge_case(rng, None, NAMES, 0.5),
            "modalidade": rng.choice(MODALITIES),
        }
        for _ in range(70)
    ]


def _make_registry_files(rng):
    def make_registry_csv(headers):
        records = [
            [_random_operator_id(rng), rng.choice(NAMES), rng.choice(MODALITIES), "x"]
            for _ in range(8)
        ]
        return _make_csv(rng, headers, records).encode("latin-1")

    contents = [
        make_registry_csv(["REGISTRO_OPERADORA", "Nome_Fantasia", "Modalidade", "UF"]),
        make_registry_csv(
            ["registro", "nome_fantasia_2", "MODALIDADE", "Razão.Social"]
        ),
        make_registry_csv(["Registro", "Nome_Fantasia", "Modalidade", "Registro_Data"]),
        make_registry_csv(["Registro", " Nome_Fantasia", "Modalidade", "uf"]),
        make_registry_csv(["Registro", "Nome_Fantasia", "Modalidade"]),
        b"",
        None,
    ]
    return [{"file_name": "cadastro.csv", "content": content} for content in contents]


def _random_movement_cells(rng, is_consistent):
    operator = _maybe_edge_case(
        rng, str(rng.randint(1, 8 if is_consistent else 30)), EDGE_CASE_IDS
    )
    name = rng.choice(
        [
            None,
            "\t",
            f"Nome <{(operator or '').strip()}>",
            f" Nome <{(operator or '').strip()}>\r\n",
        ]
    )
    edge_case_amounts = [
        None,
        "1,5",
        "2.675",
        "-0.005",
        "1e2",
        "-1.5E-1",
        ".5",
        "1e18",
        "1e-30",
        "0.30000000000000004",
        "x",
    ]
    return [
        operator,
        name if is_consistent else rng.choice(NAMES),
        rng.choice(
            [None, "Cooperativa", " Cooperativa"] if is_consistent else MODALITIES
        ),
        rng.choice(PERIOD_LABELS),
        _maybe_edge_case(
            rng, rng.choice(["311", "312", "32", "41", "3117"]), EDGE_CASE_ACCOUNTS
        ),
        _maybe_edge_case(rng, f"{rng.uniform(-9, 9):.2f}", edge_case_amounts),
    ]


def _make_movement_rows(rng):
    columns = [header.lower() for header in MOVEMENT_HEADER]
    workbooks = rng.choices(
        ["a/b.xlsx", "a_b.xlsx", "A_B.xlsx", "", "mixed", "mixed", "mixed too"], k=1200
    )
    return [
        {
            "workbook": name,
            **dict(zip(columns, _random_movement_cells(rng, "mixed" not in name))),
        }
        for name in workbooks
    ]


def _make_folder_files(rng):
    suffixes = [
        "_01_02_2025.xlsx",
        "_31_12_2024.xlsx",
        "_01_02_2025 (1).xlsx",
        "_31_02_2025.xlsx",
        "_final.xlsx",
        "_2025_02_01.xlsx",
        "_99_99_9999_01_01_2030.xlsx",
        "_101_03_20251.xlsx",
        ".xlsx",
        "_01_01_2030.XLSX",
    ]
    files = [
        ("no blocks", "notes.txt"),
        ("no blocks", f"~${BLOCK_PREFIXES[0]}_01_02_2025.xlsx"),
    ]
    for folder in ["a/1", "a/2", "", "b", "c", "d", "e", "f"]:
        for prefix in BLOCK_PREFIXES:
            files += [
                (folder, prefix + suffix)
                for suffix in rng.choices(suffixes, k=rng.randint(1, 4))
            ]
    return [
        {"folder": folder, "file_name": name, "modified_at": datetime(2026, 1, 1)}
        for folder, name in files
    ]


def _make_block_rows(rng, n_files):
    file_ids = rng.sample(range(n_files + 3), n_files * 9 // 10)
    return [
        {
            "file_id": rng.choice(file_ids),
            "reg_ans": _random_operator_id(rng),
            "trimestre": _maybe_edge_case(rng, "1T2024", PERIOD_LABELS, 0.4),
            **{
                name: _maybe_edge_case(rng, Decimal(rng.randint(-1, 1)), [None])
                for name in BLOCK_AMOUNTS
            },
        }
        for _ in range(900)
    ]


def _make_members(rng):
    missing_values = [None, float("nan"), float("inf"), float("-inf")]
    return [
        {
            "row_id": row_id,
            "cpf": _maybe_edge_case(
                rng,
                str(rng.randrange(400)),
                [None, "", "000", "000", "000", " 000"],
                0.4,
            ),
            "plano": rng.choice([None, "", "Básico", "BÁSICO", " Básico", "<30"]),
            "mensalidade": _maybe_edge_case(
                rng, round(rng.uniform(-50, 900), 2), [*missing_values, 0.0, -0.0]
            ),
            "idade": _maybe_edge_case(
                rng,
                float(rng.randint(1, 30)),
                [*missing_values, -1.0, 0.0, 30.0, 50.5, 100.0, 130.0],
            ),
            "dependentes": None,
            "consultas": rng.choice([None, -1, 0, 3, 2**31 - 1]),
            "custo_anual": _maybe_edge_case(rng, 1e9 + rng.random(), missing_values),
            "data_adesao": _maybe_edge_case(
                rng, date(1969, 12, 1) + timedelta(rng.randrange(90)), [None]
            ),
        }
        for row_id in rng.sample(range(-300, 900), 600)
    ]


def _make_workbooks(rng):
    value_factories = {
        "CPF": lambda: _maybe_edge_case(rng, rng.randrange(12) * 1e20, [None]),
        "Plano": lambda: rng.choice(["Básico", " Básico", "NA", None, 7, 0.00001]),
        "Idade": lambda: _maybe_edge_case(
            rng,
            rng.choice([0, 30, 30.5, 101]),
            [None, "n/a", "trinta", b't="b"><v>1</v>'],
            0.1,
        ),
        "Mensalidade": lambda: _maybe_edge_case(
            rng, round(rng.uniform(0, 9), 1), [None, "NULL", "1,5"], 0.1
        ),
        "Custo_Anual": lambda: None,
        "idade": lambda: 1,
        None: lambda: rng.choice([None, 5]),
    }

    def make_members_sheet():
        headers = rng.sample(
            [*value_factories, "Idade", "Mensalidade"], rng.randint(2, 8)
        )
        return [
            headers,
            *[
                [value_factories[header]() for header in headers]
                for _ in range(rng.choice([0, 1, 20, 20]))
            ],
        ]

    def make_movements_sheet():
        rows = [
            _random_movement_cells(rng, is_consistent=True)
            for _ in range(rng.choice([0, 40, 40]))
        ]
        rows += rng.choice(
            [
                [],
                [[7.0, "Nome <7>", None, "1T2024", 311.0, 1e-7]],
                [["1", "a"], ["1", "b"]],
            ]
        )
        header = _maybe_edge_case(
            rng, MOVEMENT_HEADER, [MOVEMENT_HEADER[:4] + ["Diferença"]]
        )
        return [
            [*header, "Trimestre"],
            *[[*row, None, None, None, None][:6] + ["ignored"] for row in rows],
        ]

    files = [("members", make_workbook(make_members_sheet())) for _ in range(30)]
    files += [("movements", make_workbook(make_movements_sheet())) for _ in range(16)]
    corrupt_contents = [None, b"", files[0][1][:-40], make_zip({"notes.txt": "x"})]
    files += [
        (inbox, content)
        for inbox in ("members", "movements")
        for content in corrupt_contents
    ]
    files += [
        ("other", make_workbook([])),
        ("other", make_workbook([[], [None] * 27 + ["far right"]])),
        files[0],
    ]
    return [
        {"inbox": inbox, "file_path": "dados.xlsx", "content": content}
        for inbox, content in files
    ]


def _make_formulas():
    terms = [
        ("gross", "net", 1),
        ("gross", "411", 1),
        ("net", "311", 1),
        ("net", "411", -1),
        ("net", "311", 2),
        ("41", "net", -7),
        ("uses a measure named like an account", "41", 3),
        ("cancels", "32", 1),
        ("cancels", "32", -1),
        ("unfiled", "399", 1),
        ("blank", "", 1),
        ("it's `odd`.", "gross", 1000),
        ("itself", "itself", 0),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
        ("after", "ping", 1),
        ("after", "35", 1),
    ]
    return [
        {"measure_name": measure, "operand": operand, "factor": factor}
        for measure, operand, factor in terms
    ]
