"""Standard-library reference parsers for CSV deliveries and XML responses, used as test oracles."""

import codecs
import csv
import io
import math
import re
from datetime import date
from functools import cache
from itertools import takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from shelfprice.functions.csv_text import MISSING_TOKENS
from shelfprice.schemas import RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from tests.support.compare import group_rows
from tests.support.tables import read_table_rows


def parse_number(text: str | None) -> float | None:
    try:
        value = (
            float(text)
            if re.fullmatch(r"[\s0-9+\-.eE]+", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None
    return value if value is not None and math.isfinite(value) else None


def parse_numbered_records(text: str) -> list[tuple[int, list[str] | None]]:
    """Return each record's starting line number and fields (None if a quote is unterminated)."""
    # Only LF terminates a line here, so mask any lone CR before parsing.
    masked = re.sub(r"\r(?!\n)", "\N{SYMBOL FOR CARRIAGE RETURN}", text)
    reader = csv.reader(io.StringIO(f"{masked}\nthe end", newline=""))
    records = []
    line_no = 1
    for fields in reader:
        if fields:
            restored = [
                field.replace("\N{SYMBOL FOR CARRIAGE RETURN}", "\r")
                for field in fields
            ]
            records.append((line_no, restored))
        line_no = reader.line_num + 1
    line_no, fields = records.pop()
    return records if fields == ["the end"] else [*records, (line_no, None)]


def decode_content(content: bytes) -> tuple[str, str | None]:
    """Return the detected encoding and the decoded text (None if decoding fails)."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    elif (
        content.startswith(codecs.BOM_UTF8)
        or content.decode(errors="ignore").encode() == content
    ):
        encoding = "utf-8-sig"
    else:
        encoding = "windows-1252"
    try:
        return encoding.removesuffix("-sig"), content.decode(encoding)
    except UnicodeDecodeError:
        return encoding.removesuffix("-sig"), None


def _parse_by_type(text: str) -> dict:
    is_bigint = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    is_date = re.fullmatch(
        r"\d{4}-\d\d-\d\d(T00:00:00(Z|[+-]\d\d:\d\d)?)?", text, re.ASCII
    )
    try:
        day = is_date and date.fromisoformat(text[:10])
    except ValueError:
        day = None
    integer = int(text) if is_bigint else None
    return {
        "bigint": integer,
        "double": parse_number(text),
        "date": day,
        "string": text,
    }


def infer_cell_types(raw_cells: list[tuple[tuple, str, str]]) -> list[tuple]:
    """Infer each field's type from (position, field name, text) cells.

    Return each cell's position, field name and inferred type, plus one value per candidate type.
    """
    cells = [
        _parse_by_type(text) | {"place": pos, "name": name}
        for pos, name, text in raw_cells
    ]
    dtypes, typed_cells = list(_parse_by_type("")), []
    for name, field_cells in group_rows(cells, "name").items():
        counts = {
            dtype: sum(cell[dtype] is not None for cell in field_cells)
            for dtype in dtypes
        }
        inferred_type = next(
            dtype for dtype in dtypes if 10 * counts[dtype] >= 9 * len(field_cells)
        )
        for cell in field_cells:
            cell_type = "string" if cell[inferred_type] is None else inferred_type
            values = (cell[dtype] if dtype == cell_type else None for dtype in dtypes)
            typed_cells.append((*cell["place"], name, inferred_type, *values))
    return typed_cells


@cache
def delivered_files(data_dir: str) -> list[dict]:
    """Return each file with its validation result, record counts and accepted ``records``."""
    files = []
    for file in read_table_rows(data_dir, "listing_files"):
        text = (file["csv_text"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        missing = sorted(set(REQUIRED_RAW_COLUMNS) - set(header))
        records = []
        for position, fields in enumerate(rows, 1):
            raw = dict(reversed(list(zip(header, fields))))
            values = {
                name: raw[name] for name in raw if raw[name] not in MISSING_TOKENS
            }
            if not missing and len(fields) <= len(header):
                record_key = {"file_id": file["file_id"], "record_pos": position}
                records.append(
                    record_key | {name: values.get(name) for name in RAW_COLUMNS}
                )
        files.append(
            file
            | {
                "verdict": (
                    "empty" if not header else "missing_columns" if missing else "ok"
                ),
                "missing_columns": ",".join(missing) or None,
                "data_records": len(rows),
                "short_records": sum(len(fields) < len(header) for fields in rows),
                "overlong_records": sum(len(fields) > len(header) for fields in rows),
                "records": records,
            }
        )
    return files


def _child_elements(node: minidom.Element) -> list[minidom.Element]:
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _fields(row: minidom.Element) -> dict[str, str | None]:
    fields = {
        attribute.localName: attribute.value
        for attribute in row.attributes.values()
        if not attribute.name.startswith("xmlns")
    }
    for child in _child_elements(row):
        leading = takewhile(
            lambda node: node.nodeType != node.ELEMENT_NODE, child.childNodes
        )
        fields[child.localName] = "".join(
            n.data for n in leading if isinstance(n, minidom.Text)
        )
    return {name: text.strip() or None for name, text in fields.items()}


def xml_rows(body: str | None) -> list[dict] | None:
    try:
        return list(
            map(
                _fields,
                _child_elements(minidom.parseString(body or "").documentElement),
            )
        )
    except ExpatError:
        return None


@cache
def responses(data_dir: str) -> list[dict]:
    """Return deduplicated responses with their parsed ``rows`` (None for failed responses)."""
    parsed = []
    raw_responses = read_table_rows(data_dir, "indicator_responses")
    for response, *_ in group_rows(raw_responses, "response_id").values():
        body = response["xml_body"] if (response["status"] or 400) < 400 else None
        parsed.append(response | {"rows": xml_rows(body)})
    return parsed


@cache
def series(data_dir: str) -> list[dict]:
    """Return the indicator reports within the study period, ordered by fetch time."""
    catalog = group_rows(
        read_table_rows(data_dir, "indicator_catalog"), "codigo_indicador"
    )
    reports = []
    for response in responses(data_dir):
        for position, fields in enumerate(response["rows"] or (), 1):
            try:
                day = date.fromisoformat((fields.get("fecha") or "")[:10])
            except ValueError:
                continue
            if date(2025, 1, 1) <= day <= date(2026, 5, 27):
                row = {
                    "row_pos": position,
                    "fecha": day,
                    "valor": parse_number(fields.get("valor")),
                }
                row |= {name: fields.get(name) for name in ("estado", "unidad", "nota")}
                reports += [
                    response | entry | row
                    for entry in catalog[response["codigo_indicador"]]
                ]
    return sorted(
        reports, key=lambda row: (row["fetched_at"], row["response_id"], row["row_pos"])
    )


@cache
def indicator_values(data_dir: str) -> list[dict]:
    non_null_reports = (
        report for report in series(data_dir) if report["valor"] is not None
    )
    return [
        reports[-1]
        | {
            "first_valor": reports[0]["valor"],
            "revised": len(group_rows(reports, "valor")) > 1,
        }
        for reports in group_rows(
            non_null_reports, "codigo_indicador", "fecha"
        ).values()
    ]


@cache
def in_force(data_dir: str, code: int, day: date) -> tuple:
    """Return the (date, value) of an indicator's latest positive value on or before ``day``."""
    candidates = [
        (row["fecha"], row["valor"])
        for row in indicator_values(data_dir)
        if row["codigo_indicador"] == code and row["valor"] > 0 and row["fecha"] <= day
    ]
    return max(candidates, default=(None, None))
