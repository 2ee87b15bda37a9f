"""Helpers for building small XLSX files in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import LEDGER, LOADED_AT, make_df
from tillhouse.schemas import HEADERS, WORKBOOK_SCHEMA

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are date formats. Style 3 has date format characters only in its colour and quoted literal.
_STYLES = (
    f"<styleSheet {_MAIN_XMLNS}><numFmts>"
    '<numFmt numFmtId="164" formatCode="DD\\.MM\\.YYYY"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


class RawXml(str):
    """Raw XML for a single cell or for all rows of a sheet."""


def make_xlsx(
    sheets: Mapping[str, Sequence[Sequence] | RawXml],
    use_1904_epoch: bool = False,
    inline_strings: bool = False,
    omit_part: str | None = None,
) -> bytes:
    """Build an XLSX file from rows of strings, numbers, booleans and datetimes, omitting None cells."""
    shared_strings: list[str] = []
    epoch = datetime(1904, 1, 1) if use_1904_epoch else datetime(1899, 12, 30)

    def render_cell(value, cell_ref: str) -> str:
        if isinstance(value, RawXml):
            return value.replace("<c", f'<c r="{cell_ref}"', 1)
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="1"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value:.17g}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values: Sequence, row_number: int) -> str:
        populated = [
            (value, column) for column, value in enumerate(values) if value is not None
        ]
        cells = (
            render_cell(value, f"{_column_letters(column)}{row_number}")
            for value, column in populated
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if populated else ""

    parts, sheet_entries, relationships = {}, [], []
    for index, (name, rows) in enumerate(sheets.items()):
        # Number the ZIP members in reverse so sheet order can only be resolved through the relationships.
        member = f"worksheets/sheet{len(sheets) - index}.xml"
        body = (
            rows
            if isinstance(rows, RawXml)
            else "".join(map(render_row, rows, range(1, len(rows) + 1)))
        )
        parts[f"xl/{member}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="r{index}"/>'
        )
        relationships.append(("worksheet", f"/xl/{member}" if index % 2 else member))
    relationships += [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    parts |= {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{use_1904_epoch:d}"/>'
            f"<sheets>{''.join(sheet_entries)}</sheets></workbook>"
        ),
        "xl/styles.xml": _STYLES,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member in sorted(parts.keys() - {omit_part}):
            archive.writestr(member, parts[member])
    return buffer.getvalue()


def make_ledger_workbook(rows: Sequence[tuple] = LEDGER) -> bytes:
    """Build a workbook from landing rows, with one sheet per `source_sheet` value."""
    sheet_names = sorted({row[8] for row in rows})
    return make_xlsx(
        {
            name: [list(HEADERS), *(r[:8] for r in rows if r[8] == name)]
            for name in sheet_names
        }
    )


def write_sample_workbooks(folder: Path) -> None:
    """Write workbooks at paths that file discovery could miss, plus synthetic corrupt files."""
    files = {
        name: make_ledger_workbook(LEDGER[:2])
        for name in ("_b.xlsx", "_old/.c %41.xlsx", "sub/[1] {é} %41.xlsx")
    }
    files |= {
        "jan/sales.xlsx": make_ledger_workbook(),
        "feb/sales.xlsx": b"PK",
        "z.xlsx": b"",
        "notes.txt": b"no",
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def make_file_rows(files: Mapping[str, bytes]) -> list[tuple]:
    return [(name, LOADED_AT, content) for name, content in files.items()]


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return make_df(spark, make_file_rows(files), WORKBOOK_SCHEMA)


def _column_letters(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_ns}">{"".join(entries)}</Relationships>'
