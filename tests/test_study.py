"""End-to-end tests for the study command, its replay mode and resumable daily runs."""

import csv
from datetime import date
from pathlib import Path

import pytest

from shelfprice.cli import main
from shelfprice.plans import daily_runs, listings
from shelfprice.plans.inputs import Inputs
from shelfprice.schemas import RAW_COLUMNS
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.tables import read_catalog
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import NOON, sql_rows, read_table_rows, write_tables

REPORTS = (
    "retailer_category_summary",
    "quality_report",
    "chart_retailer_means",
    "chart_price_histogram",
)
CATALOG_YAML = """
scraping_sources:
  - retailer: Tienda Ñ
    categories:
      - {name: Vino tinto, url: "https://n.example/tinto"}
  - {retailer: Dudosa, enabled: null}
  - {retailer: Apagada, enabled: false}
  - {retailer: Sin páginas, enabled: true, base_url: "https://s.example"}
"""
HEADER = (
    "retailer,categoria,producto,precio_lista_crc,precio_oferta_crc,presentacion_ml\n"
)


def read_published_rows(csv_dir: Path) -> list[dict]:
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def write_archive(archive_dir, data_dir, records):
    """Write a data directory with the records as raw_listings, so the SQL queries can run on it."""
    string_rows = [
        {name: str(record[name]) for name in RAW_COLUMNS if record[name] is not None}
        for record in records
    ]
    archive_rows = [
        row | {"row_seq": seq, "loaded_at": NOON} for seq, row in enumerate(string_rows)
    ]
    catalog = read_table_rows(data_dir, "retailer_catalog")
    return write_tables(
        archive_dir, raw_listings=archive_rows, retailer_catalog=catalog
    )


def assert_reports_match(out_dir, archive_dir):
    for name in REPORTS:
        expected = sorted(
            sql_rows(archive_dir, name), key=lambda row: list(row.values())[:2]
        )
        for row, expected_row in zip(
            read_published_rows(out_dir / name), expected, strict=True
        ):
            for column, value in expected_row.items():
                is_number = isinstance(value, (int, float))
                assert (float(row[column]) if is_number else row[column]) == (
                    pytest.approx(value, rel=1e-12) if is_number else value or ""
                )


def test_in_place_replay_is_idempotent(spark, tiny_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    common_args = [
        "--catalog",
        f"{tiny_dir}/retailer_catalog.parquet",
        "--out",
        str(tmp_path),
    ]
    assert (
        main(["study", *common_args, "--pages", f"{tiny_dir}/page_captures.parquet"])
        == 0
    )
    initial_outputs = {
        name: read_published_rows(tmp_path / name)
        for name in (*REPORTS, "raw_listings_csv")
    }

    assert (
        main(["study", *common_args, "--replay", str(tmp_path / "raw_listings_csv")])
        == 0
    )
    assert {
        name: read_published_rows(tmp_path / name) for name in initial_outputs
    } == initial_outputs
    for clean_output in ("clean_listings_csv", "clean_listings"):
        assert (
            main(["charts", *common_args, "--clean", str(tmp_path / clean_output)]) == 0
        )
        assert {
            name: read_published_rows(tmp_path / name) for name in initial_outputs
        } == initial_outputs
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_study_accepts_yaml_catalog_and_single_csv_file(spark, tmp_path):
    catalog_path, raw_path, out_dir = (
        str(tmp_path / name) for name in ("shops.yaml", "raw.csv", "out")
    )
    Path(catalog_path).write_text(CATALOG_YAML, encoding="utf-8")
    Path(raw_path).write_text(
        HEADER + "Tienda Ñ,tinto,Vino Uno,2330.0,,1000\n", encoding="utf-8-sig"
    )
    assert (
        read_catalog(spark, catalog_path).first().categories[0].url
        == "https://n.example/tinto"
    )
    assert (
        main(
            ["study", "--catalog", catalog_path, "--replay", raw_path, "--out", out_dir]
        )
        == 0
    )
    bars = [
        list(bar.values())
        for bar in read_published_rows(Path(out_dir) / "chart_retailer_means")
    ]
    assert bars == [
        ["1", "Tienda Ñ", "1747.5", "1747.5", ""],
        ["2", "Sin páginas", "", "0.0", "Sin datos"],
    ]
    assert main(["charts", "--clean", raw_path, "--out", out_dir]) == 1


def test_late_arriving_capture_marks_day_for_reprocessing(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    outputs = Outputs(spark, tmp_path)
    late_capture = read_table_rows(tiny_dir, "page_captures")[0]
    on_time_df = inputs.captures().filter(f"capture_id != {late_capture['capture_id']}")
    daily_runs.DailyRuns(inputs.catalog(), on_time_df, outputs).resume()
    runs = daily_runs.DailyRuns(inputs.catalog(), inputs.captures(), outputs)
    assert runs.outstanding_days() == [late_capture["captured_on"]]


def test_rerun_with_empty_result_clears_only_that_day(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    outputs = Outputs(spark, tmp_path)
    day = date(2026, 5, 23)
    rows_before = collect_rows(
        daily_runs.resume_daily_runs(spark, tiny_dir, tmp_path, instalments=1)
    )
    runs = daily_runs.DailyRuns(inputs.catalog().limit(0), inputs.captures(), outputs)
    runs.run([day])
    expected = [
        (day, 0, 0, 0, None) if row["captured_on"] == day else row
        for row in rows_before
    ]
    assert expected != rows_before
    assert_rows(runs.report(), expected)
