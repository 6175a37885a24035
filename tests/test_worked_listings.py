"""Tests for catalog, cleaning and quality jobs, using synthetic rows and hand-computed results."""

import json
from datetime import date, timedelta

from shelfprice.plans import dataset, extraction, listings, market, streams
from tests.support.compare import assert_rows
from tests.support.tables import (
    DATED_HEADER,
    USD_INDICATOR,
    NOON,
    make_capture,
    make_delivery,
    make_catalog_entry,
    make_listing,
    make_rate_response,
    write_tables,
)

DAY = date(2026, 5, 21)
DISABLED_FIELDS = {"has_enabled": True, "enabled": False}


def test_source_catalog(run):
    catalog = [
        make_catalog_entry(30, "A", ("Tinto", "u1"), has_enabled=True, enabled=True),
        make_catalog_entry(10, "A", ("Tinto", "u1"), (None, None)),
        make_catalog_entry(15, "Null flag", ("Tinto", "u2"), has_enabled=True),
        make_catalog_entry(16, "Off", ("Tinto", "u3"), **DISABLED_FIELDS),
        make_catalog_entry(20, "No pages"),
        make_catalog_entry(21, "Null pages", categories=None),
    ]
    expected = [
        (10, 1, 1, "A", "Tinto", "u1"),
        (10, 2, 2, "A", None, None),
        (30, 1, 3, "A", "Tinto", "u1"),
    ]
    assert_rows(run(extraction.source_catalog, retailer_catalog=catalog), expected)


def test_enabled_retailers(run):
    catalog = [
        make_catalog_entry(30, "Uno", ("tinto", "https://uno.example")),
        make_catalog_entry(10, "Zeta"),
        make_catalog_entry(20, "Dudosa", has_enabled=True, enabled=None),
        make_catalog_entry(25, "Apagada", **DISABLED_FIELDS),
        make_catalog_entry(5, "Uno", has_enabled=True, enabled=True),
    ]
    result_df = run(extraction.enabled_retailers, retailer_catalog=catalog)
    assert_rows(result_df, [(5, "Uno", 1), (10, "Zeta", 2), (30, "Uno", 3)])


def test_parse_volumes_flags_mismatch_with_product_name(run):
    names_and_volumes = [
        ("Vino 1,5 L", "1500"),
        ("Vino 1,5 L", "750"),
        ("Vino", "750.0005"),
        ("Vino", "N/D"),
    ]
    rows = [
        make_listing(n, name, presentacion_ml=ml)
        for n, (name, ml) in enumerate(names_and_volumes)
    ]
    result_df = run(listings.parse_volumes, raw_listings=rows).select(
        "row_seq", "ml", "disagrees"
    )
    assert_rows(
        result_df, [(0, 1500, False), (1, 1500, True), (2, 750, False), (3, 750, None)]
    )


def test_page_scan(run):
    club_url = "https://ClubMayor.example/x"
    catalog = [
        make_catalog_entry(1, "A", ("a", "u"), ("b", club_url), ("c", None)),
        make_catalog_entry(2, "B", ("a", "v"), **DISABLED_FIELDS),
    ]
    captures = [
        *[make_capture(1, "u", "<p>", status=399)] * 2,
        make_capture(2, "u", "<p>", status=400),
        make_capture(3, "u", "<p>", status=None),
        make_capture(4, "u", "", rendered_text="Vino"),
        make_capture(5, club_url, "<p>"),
        make_capture(6, club_url, rendered_text="Vino"),
        make_capture(7, "U", "<p>"),
        make_capture(8, "v", "<p>"),
    ]
    expected = [
        (1, 1, 1, DAY, "static", "ok"),
        (1, 1, 2, DAY, "static", "http_error"),
        (1, 1, 3, DAY, "static", "no_response"),
        (1, 1, 4, DAY, "static", "no_body"),
        (1, 2, 5, DAY, "rendered", "no_body"),
        (1, 2, 6, DAY, "rendered", "ok"),
    ]
    result_df = run(
        extraction.page_scan, retailer_catalog=catalog, page_captures=captures
    )
    assert_rows(result_df, expected)


def test_catalog_audit(run):
    catalog = [
        make_catalog_entry(
            1, "A", *(("x", url) for url in ("fine", *("twice", "missed") * 2, None))
        ),
        make_catalog_entry(
            2, "B", *(("x", url) for url in ("fine", "off", "leak")), **DISABLED_FIELDS
        ),
    ]
    captures = [
        make_capture(1, "fine"),
        make_capture(1, "fine"),
        make_capture(2, "twice", status=500),
    ]
    captures += [make_capture(3, "leak"), make_capture(4, "FINE")]
    expected = [
        ("fine", 1, 1, 1, "ok"),
        ("twice", 2, 0, 1, "listed_twice"),
        ("missed", 2, 0, 0, "never_captured"),
        ("off", 0, 1, 0, "disabled"),
        ("leak", 0, 1, 1, "disabled_but_captured"),
        ("FINE", 0, 0, 1, "unknown"),
    ]
    audit_df = run(
        extraction.catalog_audit, retailer_catalog=catalog, page_captures=captures
    )
    assert_rows(audit_df, expected)


def test_stream_source_health(run):
    def make_fetch_attempt(capture_id, url, day, status):
        time_fields = {
            "captured_on": DAY + timedelta(day),
            "fetched_at": NOON + timedelta(day),
        }
        return make_capture(capture_id, url, status=status, **time_fields)

    statuses = [500, None, 400, 399, 404]
    captures = [
        make_fetch_attempt(10 - day, "a", day, status)
        for day, status in enumerate(statuses)
    ]
    # Both attempts for "b" have the same timestamp, so the capture ID is the tiebreaker.
    captures += [
        make_fetch_attempt(21, "b", 0, 200),
        make_fetch_attempt(20, "b", 0, 500),
    ]
    captures += [make_fetch_attempt(30, "c", 1, 503)] * 2
    expected = [
        ("a", 5, 4, 1, 3, date(2026, 5, 24)),
        ("b", 2, 1, 0, 1, DAY),
        ("c", 1, 1, 1, 1, None),
    ]
    assert_rows(run(streams.stream_source_health, page_captures=captures), expected)


INVALID_LISTINGS = [
    make_listing(1, None, price=None),
    make_listing(2, price="N/D", presentacion_ml=None),
    make_listing(3, price=0, presentacion_ml="x"),
    make_listing(4, precio_oferta_crc="0"),
    make_listing(5, "", retailer=None),
    make_listing(6, " ", retailer=None),
    make_listing(7, presentacion_ml="375", loaded_at=NOON + timedelta(9)),
    make_listing(
        8, "VINO  uno", price=9000, precio_oferta_crc="5000.0", retailer="tienda a "
    ),
    make_listing(9, price=5001, presentacion_ml="0"),
]


def test_rejected_listings(run):
    expected = [
        (1, "no_product", None),
        (2, "no_price", None),
        (3, "no_volume", None),
        (4, "price_not_positive", None),
        (6, "duplicate", 5),
        (8, "duplicate", 7),
    ]
    assert_rows(
        run(listings.rejected_listings, raw_listings=INVALID_LISTINGS), expected
    )


def test_stream_clean_listings(run):
    expected = [
        (5, None, "", 5000, 5000, "económico", 2),
        (7, "tienda a", "vino uno", 5000, 10000, "medio", 2),
        (9, "tienda a", "vino uno", 5001, None, None, 1),
    ]
    assert_rows(
        run(streams.stream_clean_listings, raw_listings=INVALID_LISTINGS), expected
    )


def test_recoverable_listings(run):
    rows = [
        make_listing(1, price="₡5.990"),
        make_listing(2, "Vino 1,5 L", price=9000, presentacion_ml=None),
        make_listing(
            3, price="₡30.000", precio_oferta_crc="CRC 12.000", presentacion_ml="grande"
        ),
        make_listing(4, price="N/D"),
        make_listing(5, None, price="₡5.990"),
        make_listing(6),
    ]
    expected = [
        (1, "Tienda A", "Vino Uno", "price", 5990, 750, 5990, "medio"),
        (2, "Tienda A", "Vino 1,5 L", "ml", 9000, 1500, 4500, "económico"),
        (3, "Tienda A", "Vino Uno", "price,ml", 12000, 750, 12000, "premium"),
    ]
    assert_rows(run(listings.recoverable_listings, raw_listings=rows), expected)


def test_listing_preview(run):
    rows = [make_listing(n, f"V{n}", price=100 * n) for n in (9, 8, 7, 6, 5, 2)]
    rows += [make_listing(1, None, retailer=None), make_listing(3, "v2", price=200)]
    expected = [
        ("raw", 1, None, "tinto", None, None),
        ("raw", 3, "Tienda A", "tinto", "v2", None),
        *(("raw", n, "Tienda A", "tinto", f"V{n}", None) for n in (2, 5, 6)),
        *(("clean", n, "Tienda A", "tinto", f"V{n}", 100 * n) for n in (2, 5, 6, 7, 8)),
    ]
    assert_rows(run(listings.listing_preview, raw_listings=rows), expected)


def test_segment_mix(run):
    prices = [5000, 5000, 5000.01, 10000, 15000, 999_999, 1_000_000]
    rows = [make_listing(n, price=price) for n, price in enumerate(prices)]
    rows += [make_listing(10, retailer=" B", presentacion_ml="0")]
    rows += [make_listing(11, retailer=None), make_listing(12, retailer=" ")]
    expected = [("tienda a", 6, 1, 2, 1, 1, 1, 0.4), ("b", 1, 0, 0, 0, 0, 1, None)]
    assert_rows(run(listings.segment_mix, raw_listings=rows), expected)


def test_daily_quality_report(run):
    rows = [
        make_listing(n, price=price)
        for n, price in enumerate([100, 100, 200, 400, None])
    ]
    rows += [
        make_listing(5, price=901, retailer="TIENDA A", categoria=None),
        make_listing(6, price=100, fecha_extraccion="2026-05-22"),
        make_listing(7, price=-1, fecha_extraccion="2026-05-23"),
        make_listing(8, fecha_extraccion="2026-02-30"),
    ]
    expected = [
        (DAY, 6, 4, 1, 2, 1, 100, 400.25, 300, 901),
        (date(2026, 5, 22), 1, 1, 0, 1, 1, 100, 100, 100, 100),
        (date(2026, 5, 23), 1, 0, 0, 0, 0, None, None, None, None),
    ]
    assert_rows(run(listings.daily_quality_report, raw_listings=rows), expected)


def test_raw_column_profile(run):
    values = [
        ("b", "5"),
        ("B", "5"),
        ("🍷🍷🍷", "NaN"),
        ("\N{NO-BREAK SPACE}", ""),
        (None, "1e3"),
    ]
    rows = [
        make_listing(n, product, price) for n, (product, price) in enumerate(values)
    ]
    null_columns = (
        "precio_oferta_crc",
        "descuento_pct",
        "url_fuente",
        "tipo_extraccion",
    )
    expected = [
        ("producto", 1, 1, 0, 4, 3, "B", 1),
        ("precio_lista_crc", 0, 1, 3, 4, 3, "5", 2),
        ("fecha_extraccion", 0, 0, 0, 1, 10, "2026-05-21", 5),
        ("retailer", 0, 0, 0, 1, 8, "Tienda A", 5),
        ("categoria", 0, 0, 0, 1, 5, "tinto", 5),
        ("presentacion_ml", 0, 0, 5, 1, 3, "750", 5),
        *((name, 5, 0, 0, 0, None, None, None) for name in null_columns),
    ]
    assert_rows(run(listings.raw_column_profile, raw_listings=rows), expected)


def test_price_outliers(run):
    # Prices at exactly one third of the median or three times the median are not outliers.
    rows = [
        make_listing(n, price=price)
        for n, price in enumerate([99, 100, 290, 310, 900, 901])
    ]
    rows += [
        make_listing(n, "Four only", price)
        for n, price in enumerate([1, 300, 301, 9000], 10)
    ]
    expected = [
        (0, "vino uno", 99, 300, 6, "low"),
        (5, "vino uno", 901, 300, 6, "high"),
    ]
    assert_rows(run(listings.price_outliers, raw_listings=rows), expected)


def test_rendered_site_audit(run):
    shop_url, club_url = "https://Shop.example/a?b", "https://clubmayor.example#x"
    catalog = [
        make_catalog_entry(
            1, "A", ("x", shop_url), ("y", shop_url), ("z", club_url), ("w", "nowhere")
        )
    ]
    html = "<p>Vino Uno ₡2.330</p>"
    rendered_text = "Vino Uno\n₡1.000\nVino Dos\n₡2.000\nVino Uno\n₡1.000"
    captures = [
        *[make_capture(1, shop_url, html, rendered_text=rendered_text)] * 2,
        make_capture(2, shop_url, rendered_text=rendered_text),
        make_capture(3, shop_url, html, status=400),
        make_capture(4, club_url, html),
        make_capture(5, "nowhere", ""),
        make_capture(6, "https://unlisted.example", html),
    ]
    expected = [
        ("shop.example", 2, 1, 4, 1, 1, "rendered"),
        ("clubmayor.example", 1, 1, 0, 0, 1, "static"),
        ("", 1, 0, 0, 0, 0, "static"),
    ]
    audit_df = run(
        extraction.rendered_site_audit, retailer_catalog=catalog, page_captures=captures
    )
    assert_rows(audit_df, expected)


def test_tag_declared_brands(run):
    def make_brand_capture(capture_id, *brands, **fields):
        json_ld = json.dumps([{"@type": "Product", "brand": brand} for brand in brands])
        html = f'<script type="application/ld+json">{json_ld}</script>'
        return make_capture(capture_id, "u", html, **fields)

    captures = [
        make_brand_capture(
            1,
            "Viña  SOL",
            {"name": "Sol"},
            {"name": "Mar"},
            ["Listed"],
            {"name": 7},
            "!!",
        ),
        make_brand_capture(2, "vina-sol"),
        make_brand_capture(3, "Tinto", status=500),
    ]
    expected = [
        ("mar viña sol", "vina sol", 3),
        ("sol y mar y sol", "sol", 2),
        ("viña del sol", "sol", 1),
        ("solar tinto listed 7", None, 0),
    ]
    rows = [make_listing(n, product) for n, (product, *_) in enumerate(expected)]
    tagged_df = run(
        market.tag_declared_brands, raw_listings=rows, page_captures=captures
    )
    assert_rows(tagged_df, expected)


def test_build_study_dataset(spark, tmp_path):
    def make_listing_file(file_id, *prices):
        records = (
            f"2026-05-21,Tienda A,x,Vino Uno,1000,{price},750" for price in prices
        )
        return make_delivery(file_id, DATED_HEADER, *records)

    def make_product_capture(capture_id, day, name, price):
        return make_capture(capture_id, "u", f"<p>{name} ₡{price}</p>", captured_on=day)

    june_date = date(2026, 6, 9)
    data_dir = write_tables(
        tmp_path,
        listing_files=[
            make_listing_file(1, 700),
            make_listing_file(2, 800, 900),
            make_delivery(3, "producto"),
        ],
        raw_listings=[
            make_listing(1),
            make_listing(3, "Vino Dos", 300),
            make_listing(2, "Vino Dos", 200),
        ],
        retailer_catalog=[make_catalog_entry(1, "Tienda A", ("Rosado", "u"))],
        page_captures=[
            make_product_capture(1, DAY, "Vino Dos", 111),
            make_product_capture(3, june_date, "Vino Dos", 333),
            make_product_capture(2, june_date, "Vino Dos", 222),
            make_capture(4, "u", status=503),
        ],
        indicator_catalog=[
            USD_INDICATOR,
            {"codigo_indicador": 9001, "indicador": "IPC"},
        ],
        indicator_responses=[
            make_rate_response(
                1, {"2025-01-02": 500, "2026-05-21": 0, "2026-06-09": 600}
            ),
            make_rate_response(
                2, {"2024-12-01": 99, "2026-06-01": 110}, codigo_indicador=9001
            ),
            make_rate_response(3, {}, status=None),
        ],
    )
    expected = [
        ("vino uno", DAY, "file", "x", 800, 750, 800, "económico", 20, None, 500, None),
        (
            "vino dos",
            DAY,
            "archive",
            "tinto",
            200,
            750,
            200,
            "económico",
            0,
            None,
            500,
            None,
        ),
        (
            "vino dos",
            june_date,
            "page",
            "rosado",
            222,
            750,
            222,
            "económico",
            0,
            None,
            600,
            110,
        ),
    ]
    result_df = dataset.build_study_dataset(spark, data_dir, tmp_path)
    assert_rows(result_df, [("tienda a", *row) for row in expected])
    for quarantine_table in ("refused_files", "failed_pages", "failed_responses"):
        assert spark.read.parquet(f"{tmp_path}/{quarantine_table}").count() == 1
