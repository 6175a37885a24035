"""Test CSV ingestion and export against the standard library's reader."""

import csv
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from shelfprice.functions.csv_text import MISSING_TOKENS
from shelfprice.plans import history, listings, streams
from shelfprice.sources.csv_files import read_csv
from shelfprice.sources.outputs import Outputs
from tests.support.compare import assert_rows, group_rows
from tests.support.slow_files import delivered_files, parse_number
from tests.support.tables import NOON, sql_rows, write_tables


def as_read_back(row):
    return {
        name: None if value in MISSING_TOKENS else value for name, value in row.items()
    }


def test_streaming_ingest_deduplicates_files(spark, data_dir):
    unique_files = [
        group[0] for group in group_rows(delivered_files(data_dir), "csv_text").values()
    ]
    records = []
    for record in (record for file in unique_files for record in file["records"]):
        offer_price, list_price = (
            parse_number(record[f"precio_{kind}_crc"]) for kind in ("oferta", "lista")
        )
        retailer = " ".join((record["retailer"] or "").lower().split())
        records.append(
            record
            | {
                "retailer": retailer,
                "price": list_price if offer_price is None else offer_price,
            }
        )
    expected = [
        (
            name,
            len(group_rows(rows, "file_id")),
            len(rows),
            sum((r["price"] or 0) > 0 for r in rows),
        )
        for name, rows in group_rows(records, "retailer").items()
    ]
    assert_rows(streams.stream_csv_ingest(spark, data_dir), expected)


def test_corrections_are_upserted_into_history(spark, data_dir, tmp_path):
    arrival_key = itemgetter("received_at", "file_id")
    newest_first = sorted(delivered_files(data_dir), key=arrival_key, reverse=True)
    records = [record for file in newest_first for record in file["records"]]
    archive_rows = [
        record | {"row_seq": n, "loaded_at": NOON} for n, record in enumerate(records)
    ]
    merge_keys = ("retailer", "product", "price_day")
    archive_dir = write_tables(tmp_path, raw_listings=archive_rows)
    incoming = group_rows(sql_rows(archive_dir, "daily_prices"), *merge_keys)
    existing = group_rows(sql_rows(data_dir, "daily_prices"), *merge_keys)

    merge_defaults = {"file_id": None, "merge_action": "kept"}
    expected = {key: old | merge_defaults for key, (old,) in existing.items()}
    for key, (new,) in incoming.items():
        is_equal = [
            (old["price"], old["ml"]) == (new["price"], new["ml"])
            for old in existing[key]
        ]
        action = (
            "inserted" if not is_equal else "confirmed" if all(is_equal) else "updated"
        )
        file_id = records[new["row_seq"]]["file_id"]
        expected[key] = new | {"file_id": file_id, "merge_action": action}
    assert len(group_rows(expected.values(), "merge_action")) == 4
    assert_rows(history.merge_csv_corrections(spark, data_dir), expected.values())


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Build random strings from characters that CSV writers and readers often mishandle.
    rng = Random(3)
    tokens = [
        *"\",\n\r\\ \t#'añ🍷\x00\x85",
        "\r\n",
        '""',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "NA",
    ]
    rows = [
        {"id": n}
        | {name: "".join(rng.choices(tokens, k=rng.randrange(5))) for name in "ab"}
        for n in range(5000)
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    outputs = Outputs(spark, tmp_path)
    outputs.write_csv("texts", df)
    assert_rows(
        read_csv(spark, outputs.path("texts"), df.schema), map(as_read_back, rows)
    )

    written_rows = []
    for path in sorted(Path(outputs.path("texts")).glob("*.csv")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfid,a,b")
        with path.open(encoding="utf-8-sig", newline="") as file:
            written_rows += [
                row | {"id": int(row["id"])} for row in csv.DictReader(file)
            ]
    assert written_rows == rows
