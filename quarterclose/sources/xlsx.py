"""Read the text and numeric cells of an XLSX file's first sheet, row by row."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Row = tuple[int, dict[int, str | float]]

# The XLSX escape sequence for characters that XML cannot represent.
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def iter_first_sheet_rows(content: bytes) -> Iterator[Row]:
    """Yield each row's number and its values keyed by column number. Only text and numeric cells are included."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = next(
            part
            for rel_type, part in _read_relationships(package, "").values()
            if rel_type == "officeDocument"
        )
        workbook = ElementTree.fromstring(package.read(workbook_part))
        namespace = workbook.tag.removesuffix("workbook")
        relationships = _read_relationships(package, workbook_part)
        first_sheet = workbook.find(f"{namespace}sheets/{namespace}sheet")
        _, sheet_part = relationships[
            next(value for name, value in first_sheet.items() if name.endswith("}id"))
        ]
        shared_strings = [
            _extract_text(item, namespace)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings" and part in package.namelist()
            for item in _iter_elements(package, part, f"{namespace}si")
        ]
        row_no = 0
        for row in _iter_elements(package, sheet_part, f"{namespace}row"):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, _parse_row_values(row, namespace, shared_strings)


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target of each of a part's relationships, keyed by relationship id."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in ElementTree.fromstring(
            package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_values(
    row: Element, namespace: str, shared_strings: list[str]
) -> dict[int, str | float]:
    values: dict[int, str | float] = {}
    column_no, value_tag = 0, f"{namespace}v"
    for cell in row:
        column_no = _column_number(cell.get("r", "")) or column_no + 1
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            values[column_no] = "".join(
                _extract_text(item, namespace)
                for item in cell.findall(f"{namespace}is")
            )
        elif raw_value and cell_type == "s":
            values[column_no] = shared_strings[int(raw_value)]
        elif raw_value and cell_type == "str":
            values[column_no] = raw_value
        elif (
            raw_value and cell_type == "n" and math.isfinite(number := float(raw_value))
        ):
            values[column_no] = number
    return values


def _extract_text(item: Element, namespace: str) -> str:
    """Concatenate and unescape the plain text and rich text runs, ignoring phonetic hints."""
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number
