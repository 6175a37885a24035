"""Test reading and writing saved pages and XML responses. The corrupt files are synthetic."""

import codecs
import json
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfprice.cli import main
from shelfprice.operators import typed_fields
from shelfprice.sources import xml_files
from shelfprice.sources.blocks import (
    OPEN_COST_SETTING,
    RECORD_BYTES_SETTING,
    materialize_scan,
)
from shelfprice.sources.saved_files import save_files
from tests.conftest import changed_settings
from tests.support.compare import assert_rows, collect_rows
from tests.support.slow_files import infer_cell_types, xml_rows
from tests.support.tables import USD_INDICATOR, make_catalog_entry, write_tables

URL = "https://a.example/vinos?de=1,2"
PAGE = '<meta charset="koi8-r"><p>Vino Añejo “Peña” 1,5 L</p><p>&#8353;5.990</p>'


def test_page_yields_same_listing_across_encodings(spark, tmp_path):
    files = {
        "plain.html": PAGE.encode(),
        "marked 100%+ñ.htm": PAGE.encode("utf-8-sig"),
        "deep/er/wide.html": PAGE.encode("utf-16"),
        "windows.html": PAGE.encode("cp1252"),
        "damaged.html": PAGE.encode() + b"\x81",
        "empty.html": b"",
        "stray.html": PAGE.encode(),
    }
    pages_dir = tmp_path / "saved pages"
    (pages_dir / "deep/er").mkdir(parents=True)
    for name, content in files.items():
        (pages_dir / name).write_bytes(content)
    index = [
        f'{name},{n},"{URL}",2026-05-21' for n, name in enumerate(list(files)[:-1])
    ]
    header = "file_name,capture_id,url,captured_on"
    (pages_dir / "index.csv").write_text(
        "\n".join([header, *index * 2]), encoding="utf-8"
    )

    data_dir = write_tables(
        tmp_path, retailer_catalog=[make_catalog_entry(1, "A", ("tinto", URL))]
    )
    command = ["extract", "--page-files", str(pages_dir), "--out", str(tmp_path)]
    assert main([*command, "--catalog", f"{data_dir}/retailer_catalog.parquet"]) == 0
    listings_df = spark.read.parquet(f"{tmp_path}/page_file_listings")
    assert_rows(
        listings_df.select(
            "capture_id", "encoding", "producto", "precio_lista_crc", "presentacion_ml"
        ),
        [
            (n, encoding, "Vino Añejo “Peña” 1,5 L", 5990, 1500)
            for n, encoding in enumerate(["utf-8", "utf-8", "utf-16", "windows-1252"])
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_page_files").select(
            "file_name", "problem"
        ),
        zip(list(files)[-3:], ["undecodable", "missing_file", "not_in_index"]),
    )


def test_saved_pages_are_extracted_with_retailer_rules(spark, tmp_path):
    pages_dir = tmp_path / "saved"
    other_url = "https://b.example/wines"
    pages_dir.mkdir()
    (pages_dir / "a.html").write_bytes(PAGE.encode("utf-16"))
    (pages_dir / "b.html").write_bytes("<p>Wine Rosé</p><p>€12,50</p>".encode("cp1252"))
    (pages_dir / "c.html").write_bytes(b"<p>Wine Red</p><p>EUR 9,50</p>\x81")
    index = ["file_name,capture_id,url,captured_on", f'a.html,1,"{URL}",2026-05-21']
    index += [f"b.html,2,{other_url},2026-05-21", f"c.html,3,{other_url},2026-05-22"]
    (pages_dir / "index.csv").write_text("\n".join(index), encoding="utf-8")
    rules = (
        "catalog_pos,category_pos,keyword,sign,currency,lines_ahead\n2,1,Wine,€,EUR,"
    )
    (tmp_path / "rules.csv").write_text(rules, encoding="utf-8")
    retailers = [
        make_catalog_entry(1, "A", ("tinto", URL)),
        make_catalog_entry(2, "B", ("rosé", other_url)),
    ]
    catalog_path = (
        f"{write_tables(tmp_path, retailer_catalog=retailers)}/retailer_catalog.parquet"
    )

    command = [
        "extract",
        "--page-files",
        str(pages_dir),
        "--rules",
        f"{tmp_path}/rules.csv",
    ]
    assert main([*command, "--catalog", catalog_path, "--out", str(tmp_path)]) == 0
    listings_df = spark.read.parquet(f"{tmp_path}/listings_by_currency")
    expected = [("Vino Añejo “Peña” 1,5 L", 5990, "CRC"), ("Wine Rosé", 12.5, "EUR")]
    assert_rows(listings_df.select("producto", "price", "currency"), expected)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_page_files")
    assert_rows(
        unreadable_df.select("file_name", "problem"), [("c.html", "undecodable")]
    )


def test_scan_packs_small_files_into_tasks_and_preserves_session_config(
    spark, tmp_path
):
    def count_files_per_task():
        files_df = spark.read.format("binaryFile").load(str(tmp_path))
        tasks_df = materialize_scan(
            files_df.select(F.spark_partition_id().alias("task"))
        )
        return [row["count"] for row in collect_rows(tasks_df.groupBy("task").count())]

    for i in range(320):
        (tmp_path / f"{i}.html").write_bytes(PAGE.encode())
    with changed_settings(spark, {OPEN_COST_SETTING: "4m"}):
        assert count_files_per_task() == [32] * 10
        assert spark.conf.get(OPEN_COST_SETTING) == "4m"
        spark.conf.unset(OPEN_COST_SETTING)
        assert count_files_per_task() == [80] * 4
        assert spark.conf.get(OPEN_COST_SETTING, None) is None


def test_save_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../out.xml", b"x")], "file_name string, content binary"
    )
    with pytest.raises(Exception, match="leads out"):
        save_files(files_df, f"{tmp_path}/saved")
    assert not (tmp_path / "out.xml").exists()


def make_edge_case_documents() -> list[str]:
    """Build XML with markup-like text in attributes, CDATA, comments, etc., plus corrupt copies."""
    rng = Random(4)
    fragments = [
        '<d a="1>" b=\'"/>\'/>',
        "<fila><v>&e; ñ</v><d><d>deep</d></d><n:w>2</n:w></fila>",
        "<d><v><![CDATA[</d></n:s> <d> <!-- <?]]>x</v></d>",
        "<!-- </n:s> <d a='<x><y> ]]> <![CDATA[ -->",
        "<?note </d> <d> <!-- ?>",
        " text > \n",
    ]
    prefix = '<?xml version="1.0" encoding="latin-1"?><!DOCTYPE s [<!ENTITY e "é">]>'
    prefix += '<n:s xmlns:n="u">'
    valid_docs = [
        f"{prefix}{''.join(rng.choices(fragments, k=n))}</n:s><!-- <a> -->"
        for n in range(30)
    ]
    corrupt_docs = []
    for doc in valid_docs:
        offset = rng.randrange(len(prefix), len(doc))
        corrupt_docs += [
            doc[:offset],
            doc[:offset] + rng.choice(["<d>", "</d>", "<", "&"]) + doc[offset:],
        ]
    extra_docs = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_docs[9],
        valid_docs[9] + "<",
        valid_docs[5] + valid_docs[6],
    ]
    return [
        *valid_docs,
        *corrupt_docs,
        *extra_docs,
        "<s/>",
        "<s/><",
        "<s><d a='1'/></s>",
        "no XML",
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 150, xml_files.CHUNK_BYTES])
def test_xml_rows_are_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, blocks_of, chunk_bytes
):
    elements = "".join(f"<d n='{n}'/>" for n in range(5000))
    docs = [
        *make_edge_case_documents(),
        f"<s>{elements}</s>",
        f"<s>{elements}<d></e>{elements}</s>",
    ]
    for i, doc in enumerate([*docs, f"<s><one>{elements * 2}</one></s>"]):
        (tmp_path / f"{i}.xml").write_text(doc, encoding="utf-8")
    monkeypatch.setattr(xml_files, "CHUNK_BYTES", chunk_bytes)
    blocks_of(20_000)
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": (
            "50" if chunk_bytes > 150 else "5"
        ),
        RECORD_BYTES_SETTING: "10000",
    }
    with changed_settings(spark, conf_overrides):
        reader = xml_files.XmlFiles(spark, str(tmp_path))

    files_df = reader.files.withColumn(
        "n", F.regexp_extract("file_id", r"(\d+)\.xml$", 1).cast("int")
    )
    expected = list(map(xml_rows, docs))
    expected_problems = [
        None if rows is not None else "malformed_xml" for rows in expected
    ]
    assert_rows(
        files_df.select("n", "problem"), enumerate([*expected_problems, "oversized"])
    )
    actual = collect_rows(reader.rows(files_df.filter("problem IS NULL")))
    assert sorted(
        (row["n"], row["row_pos"], dict(row["fields"])) for row in actual
    ) == [
        (n, *row) for n, rows in enumerate(expected) for row in enumerate(rows or (), 1)
    ]


def test_infers_column_types_without_data_loss(spark, tmp_path):
    midnight_timestamps = ["0999-01-02T00:00:00Z", "2026-05-03T00:00:00-06:00"]
    columns = {
        "whole": [*map(str, range(-4, 4)), "+007", str(2**63)],
        "widened": [*"12345678", "1.5", "2e3"],
        "day": [*["2026-05-01"] * 7, *midnight_timestamps, "2026-02-30"],
        "mixed": [*["007"] * 8, "N/D", "2026-05-01"],
        "row_pos": [*"123456789", ""],
        "Whole": ["a"] * 10,
        "a.b-c": ["1.0"] * 10,
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    rows[0] |= {f"f{n:03}": ["01", "0.5", "2026-01-01", "x"][n % 4] for n in range(501)}
    rows[1] |= {"f500": "not a number"}
    row_attrs = (
        " ".join(f'{name}="{value}"' for name, value in row.items()) for row in rows
    )
    body = f"<s>{''.join(f'<d {attrs}/>' for attrs in row_attrs)}</s>".encode()
    files = [
        ("a/1.xml", body, 1, 318),
        ("2.xml", body[:-3], 2, 318),
        ("3.xml", body, 3, 999),
    ]
    schema = "file_name string, content binary, response_id long, codigo_indicador long"
    save_files(spark.createDataFrame(files, schema), f"{tmp_path}/saved")

    data_dir = write_tables(tmp_path, indicator_catalog=[USD_INDICATOR])
    command = [
        "indicator-files",
        "--files",
        f"{tmp_path}/saved",
        "--out",
        str(tmp_path),
    ]
    assert (
        main([*command, "--indicators", f"{data_dir}/indicator_catalog.parquet"]) == 0
    )
    typed_df, fields_df, unreadable_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in (
            "typed_indicator_rows",
            "indicator_fields",
            "unreadable_indicator_files",
        )
    )
    assert_rows(unreadable_df.select("response_id", "problem"), [(2, "malformed_xml")])
    expected_types = {
        "whole_": "bigint",
        "widened": "double",
        "day": "date",
        "mixed": "string",
    }
    assert (
        dict(typed_df.dtypes).items()
        >= (expected_types | {"row_pos_": "bigint", "a_b_c": "double"}).items()
    )
    (last_row,) = (
        typed_df.filter("row_pos = 10")
        .select("indicador", F.to_json("misfits"))
        .collect()
    )
    assert (last_row[0], json.loads(last_row[1])) == (
        "Venta",
        {"whole": str(2**63), "day": "2026-02-30"},
    )

    raw_cells = [
        ((n,), *cell)
        for n, row in enumerate(rows, 1)
        for cell in row.items()
        if cell[1]
    ]
    assert_rows(
        typed_fields.unpivot_typed_table(typed_df, fields_df, ["row_pos"]),
        infer_cell_types(raw_cells),
    )


def test_save_files_bounds_arrow_batch_size(spark, tmp_path):
    @F.arrow_udf("long")
    def measure_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents))

    file_name = F.format_string("%05d.html", "id")
    content = F.repeat(file_name, 10_000).cast("binary").alias("content")
    files_df = spark.range(200, numPartitions=1).select(
        file_name.alias("file_name"), content
    )
    save_files(
        files_df.withColumn("batch_bytes", measure_batch_bytes("content")),
        str(tmp_path),
    )
    assert [file.stat().st_size for file in tmp_path.glob("*.html")] == [100_000] * 200
    index_df = spark.read.parquet(f"{tmp_path}/index.parquet")
    assert index_df.agg(F.max("batch_bytes")).first()[0] < 3 << 20
