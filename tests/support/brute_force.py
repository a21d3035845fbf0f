"""Brute-force reference implementations of the jobs that read ZIP, CSV and XLSX files."""

import io
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from xml.dom import minidom

import numpy as np

from tests.support.builders import LEDGER_HEADER, read_table_rows

MISSING_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
LEDGER_PREFIXES = LEDGER_HEADER.split(";")
READ_ERRORS = (zipfile.BadZipFile, zlib.error, ValueError, KeyError)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def parse_csv(content):
    """Parse CSV bytes into a header and records, using None for omitted fields and missing-value markers."""
    records = [[]]
    for field, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^;\r\n]*)(;|\r?\n)', content.decode("latin-1") + "\n"
    ):
        records[-1].append(field)
        if delimiter != ";":
            records.append([])
    lines = [record for record in records if record not in ([], [""])]
    header, *data = [
        [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in r]
        for r in lines
    ] or [[]]
    if any(len(record) > len(header) for record in data):
        raise ValueError("too many fields")
    return header, [
        [None if cell in MISSING_VALUES else cell for cell in r]
        + [None] * (len(header) - len(r))
        for r in data
    ]


def find_columns_by_prefix(header, prefixes):
    return {
        prefix: [i for i, name in enumerate(header) if name.upper().startswith(prefix)]
        for prefix in prefixes
    }


def read_archives(data_dir, first_only=False):
    """Return the latest fetch per feed and valid path, with its ``members`` (None if unreadable) and ``records``."""
    archives = []
    for (_, path), fetches in group_rows(
        read_table_rows(data_dir, "ledger_archives"), "feed", "archive_path"
    ).items():
        if not re.fullmatch(r"(\d{4})/[1-4]T\1\.zip", path):
            continue
        latest_fetch = max(
            fetches, key=lambda row: (row["fetched_at"], row["archive_id"])
        )
        try:
            archive = zipfile.ZipFile(io.BytesIO(latest_fetch["content"] or b""))
            names = [
                name
                for name in archive.namelist()
                if (name if first_only else name.lower()).endswith(".csv")
            ]
            members = {
                name: parse_csv(archive.read(name))
                for name in (names[:1] if first_only else names)
            }
        except READ_ERRORS:
            members = None
        records = []
        for name, (header, data) in (members or {}).items():
            columns = find_columns_by_prefix(header, LEDGER_PREFIXES)
            if all(len(indices) == 1 for indices in columns.values()):
                records += [
                    {
                        "member": name,
                        "record_no": record_no,
                        **{
                            p.lower(): cells[indices[0]]
                            for p, indices in columns.items()
                        },
                    }
                    for record_no, cells in enumerate(data, 1)
                ]
        derived_fields = {
            "period": path[5:11],
            "n_fetches": len(fetches),
            "members": members,
            "records": records,
        }
        archives.append({**latest_fetch, **derived_fields})
    return archives


def read_archive_lines(data_dir, first_only=False):
    """Flatten archive records into ``ledger_lines`` rows that also include their archive's columns."""
    return [
        {**archive, **record, "landed_at": archive["fetched_at"]}
        for archive in read_archives(data_dir, first_only)
        for record in archive["records"]
    ]


def read_registry_records(data_dir):
    """Parse registry files into ``operator_registry`` rows, skipping unreadable files."""
    records = []
    for file in read_table_rows(data_dir, "registry_files"):
        try:
            header, data = parse_csv(file["content"] or b"")
            [[operator_idx], [name_idx], [modality_idx]] = find_columns_by_prefix(
                header, ["REGISTRO", "NOME_FANTASIA", "MODALIDADE"]
            ).values()
        except ValueError:
            continue
        records += [
            {
                "file_id": file["file_id"],
                "record_no": record_no,
                "registro_operadora": cells[operator_idx],
                "nome_fantasia": cells[name_idx],
                "modalidade": cells[modality_idx],
            }
            for record_no, cells in enumerate(data, 1)
        ]
    return records


def parse_workbook(content, sheet_index=0):
    """Return a worksheet's name and its cells as ``{row: {column: text or number}}``."""
    package = zipfile.ZipFile(io.BytesIO(content or b""))

    def find_elements(part, tag):
        return minidom.parseString(package.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag):
        text = "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    sheet_element = find_elements("xl/workbook.xml", "sheet")[sheet_index]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_element.getAttribute("r:id")
    ]
    has_shared_strings = "xl/sharedStrings.xml" in package.namelist()
    shared_strings = (
        [
            extract_text(item, "t")
            for item in find_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )
    readers = {
        "s": lambda cell: shared_strings[int(extract_text(cell, "v"))],
        "inlineStr": lambda cell: extract_text(cell, "t"),
        "": lambda cell: float(extract_text(cell, "v")),
    }
    sheet = defaultdict(dict)
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        if cell.getAttribute("t") in readers:
            sheet[int(row)][column] = readers[cell.getAttribute("t")](cell)
    return sheet_element.getAttribute("name"), dict(sheet)


def read_all_sheets(content):
    """Read every worksheet with :func:`read_sheet_as_lists`."""
    n_sheets = (
        zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml").count(b"<sheet ")
    )
    return [
        read_sheet_as_lists(content, sheet_index) for sheet_index in range(n_sheets)
    ]


def read_sheet_as_lists(content, sheet_index=0):
    """Return a worksheet's name and its rows as lists, padded or truncated to the header width."""
    name, sheet = parse_workbook(content, sheet_index)
    return name, [
        [sheet[row].get(column) for column in range(1, len(sheet[1]) + 1)]
        for row in sorted(sheet)
    ]


class Sheet:
    """A workbook's first sheet: ``headers`` by column number and ``rows`` by row number, omitting missing values."""

    def __init__(self, file):
        self.file_id = file["file_id"]
        self.inbox = file["inbox"]
        _, cells = parse_workbook(file["content"])
        rows = {
            row_no: {column: v for column, v in row.items() if v not in MISSING_VALUES}
            for row_no, row in cells.items()
        }
        self.headers = {
            column: as_text(value) for column, value in rows.pop(1, {}).items()
        }
        self.rows = {row_no: row for row_no, row in sorted(rows.items()) if row}

    def has(self, header):
        return header in self.headers.values()

    def cell(self, row, header):
        return row.get(
            min(
                (column for column, name in self.headers.items() if name == header),
                default=None,
            )
        )

    def people(self):
        rows = list(self.rows.values())
        if self.has("CPF"):
            first_row_by_cpf = {
                as_text(self.cell(row, "CPF")): row for row in reversed(rows)
            }
            rows = [row for cpf, row in first_row_by_cpf.items() if cpf is not None]
        return [row for row in rows if self.cell(row, "Idade") is not None]

    def numeric_columns(self):
        if not self.people():
            return []
        return [
            c
            for c in sorted(self.headers)
            if not any(isinstance(row.get(c), str) for row in self.rows.values())
        ]


def load_readable_sheets(data_dir, inbox=None):
    sheets = []
    for file in read_table_rows(data_dir, "workbook_files"):
        try:
            sheets.append(Sheet(file))
        except READ_ERRORS:
            continue
    return [sheet for sheet in sheets if inbox in (None, sheet.inbox)]


def as_text(value):
    return (
        np.format_float_positional(value, trim="-")
        if isinstance(value, float)
        else value
    )


def as_number(value):
    return value if isinstance(value, float) else None


def describe(values):
    values = sorted(value for value in values if value is not None)
    quartiles = (
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist() if values else [None] * 5
    )
    return {
        "n_values": len(values),
        "total": float(sum(values)),
        "mean": statistics.fmean(values) if values else None,
        "stddev": statistics.stdev(values) if len(values) > 1 else None,
        **dict(zip(["min_value", "p25", "p50", "p75", "max_value"], quartiles)),
        "top_values": values[::-1][:5],
    }


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def clip(values, n_sigma=3):
    """Run iterative sigma clipping and map each outlier's index to the number of the pass that flagged it."""
    flagged = {}
    while (
        len(remaining := {i: v for i, v in enumerate(values) if i not in flagged}) > 1
    ):
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outliers = [
            i
            for i, value in remaining.items()
            if stddev and abs(value - mean) > n_sigma * stddev
        ]
        if not outliers:
            break
        flagged.update(dict.fromkeys(outliers, max(flagged.values(), default=0) + 1))
    return flagged
