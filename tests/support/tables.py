"""Helpers to write small input tables and read tables and SQL results as lists of dicts."""

from datetime import UTC, date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfprice.plans import sql
from shelfprice.schemas import RAW_COLUMNS

_TEXT = pa.string()
_ID = pa.int64()
_MOMENT = pa.timestamp("us", "UTC")
_PAGES_TYPE = pa.list_(pa.struct({"name": _TEXT, "url": _TEXT}))
TABLE_COLUMNS = {
    "retailer_catalog": {
        "catalog_pos": _ID,
        "retailer": _TEXT,
        "base_url": _TEXT,
        "has_enabled": pa.bool_(),
        "enabled": pa.bool_(),
        "categories": _PAGES_TYPE,
    },
    "page_captures": {
        "capture_id": _ID,
        "url": _TEXT,
        "captured_on": pa.date32(),
        "fetched_at": _MOMENT,
        "status": pa.int32(),
        "html": _TEXT,
        "rendered_text": _TEXT,
    },
    "raw_listings": {
        "row_seq": _ID,
        **dict.fromkeys(RAW_COLUMNS, _TEXT),
        "loaded_at": _MOMENT,
    },
    "listing_files": {
        "file_id": _ID,
        "file_path": _TEXT,
        "received_at": _MOMENT,
        "csv_text": _TEXT,
    },
    "indicator_catalog": {"codigo_indicador": _ID, "indicador": _TEXT},
    "indicator_responses": {
        "response_id": _ID,
        "codigo_indicador": _ID,
        "fetched_at": _MOMENT,
        "status": pa.int32(),
        "xml_body": _TEXT,
    },
    "match_labels": {
        "pair_id": _ID,
        "producto_a": _TEXT,
        "producto_b": _TEXT,
        "same_product": pa.bool_(),
    },
}

NOON = datetime(2026, 5, 21, 12, tzinfo=UTC)
USD_INDICATOR = {"codigo_indicador": 318, "indicador": "Venta"}
DATED_HEADER = (
    "fecha_extraccion,retailer,categoria,producto,"
    "precio_lista_crc,precio_oferta_crc,presentacion_ml"
)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet and return their directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_multi_file_tables(output_dir: Path, data_dir: str, num_files: int) -> str:
    """Copy a data directory, splitting each table round-robin across ``num_files`` files."""
    for name, columns in TABLE_COLUMNS.items():
        rows = read_table_rows(data_dir, name)
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for index in range(num_files):
            part = pa.Table.from_pylist(rows[index::num_files], pa.schema(columns))
            pq.write_table(part, table_dir / f"{index}-of-{num_files}.parquet")
    return str(output_dir)


def make_listing(
    row_seq: int, product: str | None = "Vino Uno", price: object = 5000, **fields
) -> dict:
    return {
        "row_seq": row_seq,
        "fecha_extraccion": "2026-05-21",
        "retailer": "Tienda A",
        "categoria": "tinto",
        "producto": product,
        "precio_lista_crc": None if price is None else str(price),
        "presentacion_ml": "750",
        "loaded_at": NOON,
        **fields,
    }


def make_capture(capture_id: int, url: str, html: str | None = None, **fields) -> dict:
    defaults = {"captured_on": date(2026, 5, 21), "fetched_at": NOON, "status": 200}
    return {"capture_id": capture_id, "url": url, "html": html, **defaults, **fields}


def make_catalog_entry(
    catalog_pos: int, retailer: str, *pages: tuple[str | None, str | None], **fields
) -> dict:
    categories = [{"name": name, "url": url} for name, url in pages]
    defaults = {"has_enabled": False, "categories": categories}
    return {"catalog_pos": catalog_pos, "retailer": retailer, **defaults, **fields}


def make_rate_response(response_id: int, rates: dict[str, float], **fields) -> dict:
    """Build an indicator response with the USD selling rate for each given date."""
    rows = "".join(
        f'<dato fecha="{day}" valor="{rate}"/>' for day, rate in rates.items()
    )
    defaults = {"codigo_indicador": 318, "fetched_at": NOON, "status": 200}
    return {
        "response_id": response_id,
        "xml_body": f"<serie>{rows}</serie>",
        **defaults,
        **fields,
    }


def make_delivery(file_id: int, *lines: str, **fields) -> dict:
    """Build a ``listing_files`` row from CSV lines, the first of which is the header."""
    defaults = {"file_path": f"{file_id}.csv", "received_at": NOON}
    return {"file_id": file_id, "csv_text": "\n".join(lines), **defaults, **fields}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def sql_rows(data_dir: str, statement: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql.build_query(statement))).to_pylist()
