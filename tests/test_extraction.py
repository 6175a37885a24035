"""Test extraction and monitoring jobs against a page-by-page reference implementation."""

from collections import Counter
from datetime import timedelta
from functools import partial
from statistics import median

import pytest

from shelfprice.errors import NoDataError
from shelfprice.plans import extraction
from shelfprice.plans.registry import discover_jobs
from shelfprice.schemas import LIST_PRICE, VOLUME
from tests.support import slow_pages
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.slow_pages import answered_captures, scanned_pages
from tests.support.tables import (
    make_capture,
    make_catalog_entry,
    sql_rows,
    write_tables,
)

URL = "https://shop.example/vinos"


def expected_numbered_rows(data_dir, extract_items):
    return [
        (capture_id, position, *item)
        for capture_id, page in answered_captures(data_dir).items()
        for position, item in enumerate(extract_items(page), 1)
    ]


def test_visible_text(spark, data_dir):
    pages = answered_captures(data_dir).items()
    expected = [
        (capture_id, page["text"])
        for capture_id, page in pages
        if page["html"] is not None
    ]
    assert_rows(extraction.visible_text(spark, data_dir), expected)


def test_jsonld_blocks(spark, data_dir):
    def extract_blocks(page):
        return [(body, bool(slow_pages.parse_json(body))) for body in page["blocks"]]

    assert_rows(
        extraction.jsonld_blocks(spark, data_dir),
        expected_numbered_rows(data_dir, extract_blocks),
    )


def test_jsonld_products(spark, data_dir):
    expected = [
        (capture_id, block_pos, product_pos, *product)
        for capture_id, block_pos, body in expected_numbered_rows(
            data_dir, lambda page: zip(page["blocks"])
        )
        for product_pos, product in enumerate(slow_pages.extract_products(body), 1)
    ]
    assert_rows(extraction.jsonld_products(spark, data_dir), expected)


def test_text_listings(spark, data_dir):
    expected = expected_numbered_rows(
        data_dir, lambda page: slow_pages.keyword_pairs(page["text"])
    )
    assert_rows(extraction.text_listings(spark, data_dir), expected)


def test_fallback_listings(spark, data_dir):
    expected = expected_numbered_rows(
        data_dir, lambda page: slow_pages.fallback_pairs(page["text"])
    )
    assert expected
    assert_rows(extraction.fallback_listings(spark, data_dir), expected)


def test_rendered_listings(spark, data_dir):
    pages = answered_captures(data_dir).items()
    expected = [
        (capture_id, *pair) for capture_id, page in pages for pair in page["lines"]
    ]
    assert_rows(extraction.rendered_listings(spark, data_dir), expected)


def test_extract_listings(spark, data_dir):
    expected = [
        page
        | {
            "item_pos": position,
            "fecha_extraccion": page["captured_on"],
            "producto": name,
            "precio_lista_crc": price,
            "precio_oferta_crc": None,
            "descuento_pct": 0,
            "url_fuente": page["url"],
            "tipo_extraccion": "web_scraping_live",
        }
        for page in scanned_pages(data_dir)
        for position, (name, price) in enumerate(page["items"], 1)
    ]
    assert_rows(
        extraction.extract_listings(spark, data_dir).drop("presentacion_ml"), expected
    )


def test_source_yield(spark, data_dir):
    pages_by_source = group_rows(scanned_pages(data_dir), "source_seq")
    expected = []
    for source in sql_rows(data_dir, "source_catalog"):
        pages = pages_by_source[source["source_seq"]]
        counts = {
            "captures": len(pages),
            "ok_captures": sum(page["outcome"] == "ok" for page in pages),
            "listings": sum(len(page["items"]) for page in pages),
        }
        state = ["never_captured", "failed", "empty", "ok"][
            sum(map(bool, counts.values()))
        ]
        expected.append(source | counts | {"yield_state": state})
    assert_rows(extraction.source_yield(spark, data_dir), expected)


def test_source_yield_drops(spark, data_dir):
    ok_pages = (page for page in scanned_pages(data_dir) if page["outcome"] == "ok")
    pages_by_source_day = group_rows(
        ok_pages, "catalog_pos", "category_pos", "captured_on"
    )
    yields = {
        key: max(len(page["items"]) for page in pages)
        for key, pages in pages_by_source_day.items()
    }
    expected = []
    for (*source, day), count in yields.items():
        prior_week_keys = [(*source, day - timedelta(lag)) for lag in range(1, 8)]
        prior_yields = [yields[key] for key in prior_week_keys if key in yields]
        baseline = median(prior_yields) if prior_yields else None
        expected.append((*source, day, count, baseline, count < (baseline or 0) / 2))
    assert any(row[-1] for row in expected)
    assert_rows(extraction.source_yield_drops(spark, data_dir), expected)


def test_page_changes(spark, data_dir):
    html_pages = (page for page in answered_captures(data_dir).values() if page["html"])
    expected = []
    for url, pages in group_rows(html_pages, "url").items():
        pages.sort(key=lambda page: (page["fetched_at"], page["capture_id"]))
        expected.append((pages[0]["capture_id"], url, None, "first"))
        for previous, current in zip(pages, pages[1:]):
            change_type = (
                "identical" if previous["html"] == current["html"] else "markup_only"
            )
            if any(
                previous[field] != current[field] for field in ("text", "rendered_text")
            ):
                change_type = "text_changed"
            expected.append(
                (current["capture_id"], url, previous["capture_id"], change_type)
            )
    assert_rows(extraction.page_changes(spark, data_dir), expected)


def test_extraction_agreement(spark, data_dir):
    static_pages = (
        p
        for p in scanned_pages(data_dir)
        if (p["route"], p["outcome"]) == ("static", "ok")
    )
    expected = []
    for retailer, scans in group_rows(static_pages, "retailer").items():
        totals = Counter()
        for capture_id in group_rows(scans, "capture_id"):
            page = answered_captures(data_dir)[capture_id]
            structured_pairs, text_pairs = (
                {
                    (pair[0].lower(), pair[1])
                    for pair in page[method]
                    if None not in pair
                }
                for method in ("structured", "textual")
            )
            structured_names = dict(structured_pairs).keys()
            text_names = dict(text_pairs).keys()
            matches = dict(structured_pairs & text_pairs)
            totals.update(
                captures=1,
                same_price=len(matches),
                other_price=len(structured_names & text_names) - len(matches),
                structured_only=len(structured_names - text_names),
                text_only=len(text_names - structured_names),
            )
        expected.append({"retailer": retailer, **totals})
    assert_rows(extraction.extraction_agreement(spark, data_dir), expected)


def test_extracts_expected_listings_from_sample_pages(spark, tmp_path):
    jsonld = (
        '{"@graph": [{"@type": ["Thing", "Product"], "name": " Vino  Uno 1 L - ",'
        ' "offers": [{"price": 0}, {"lowPrice": 2330}]}]}'
    )
    html = (
        f'<script type="application/ld+json">{jsonld}</script>'
        '<script type="application/ld+json">{bad</script>'
        "<p>VINO UNO 1 L</p><b>₡2.330</b><a>Vinos</a><p>Vino A &amp; B</p>&#8353;3.000"
    )
    club_url = "https://CLUB.example/vinos"
    data_dir = write_tables(
        tmp_path,
        retailer_catalog=[
            make_catalog_entry(1, "Tienda", ("Tinto", URL), ("Club", club_url))
        ],
        page_captures=[
            make_capture(1, URL, html, rendered_text="Vino Ignorado\n₡1.000"),
            make_capture(
                2,
                club_url,
                html,
                rendered_text="Vino Uno 6 Unidades / 750 mL\n\n\n\n₡29.995",
            ),
            make_capture(3, URL, html, status=404),
        ],
    )
    listings_df = extraction.extract_listings(
        spark, data_dir, rendered_sites=["Club.Example"]
    )
    assert_rows(
        listings_df.select("capture_id", "item_pos", "producto", LIST_PRICE, VOLUME),
        [
            (1, 1, "Vino Uno 1 L", 2330, 1000),
            (1, 2, "Vinos Vino A & B", 3000, 750),
            (2, 1, "Vino Uno 6 Unidades / 750 mL", 29995, 4500),
        ],
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        (
            {
                "retailer_catalog": [
                    make_catalog_entry(1, "Tienda", ("Tinto", URL), has_enabled=True)
                ]
            },
            "source",
        ),
        ({"page_captures": [make_capture(1, URL, "<p>Agotado</p>")]}, "No listing"),
    ],
)
def test_failed_extraction_preserves_previous_output(spark, tmp_path, changes, message):
    tables = {
        "retailer_catalog": [make_catalog_entry(1, "Tienda", ("Tinto", URL))],
        "page_captures": [make_capture(1, URL, "<p>Vino Uno ₡2.330</p>")],
    }
    out_dir = str(tmp_path / "out")
    previous_df = extraction.extract_listings(
        spark, write_tables(tmp_path / "a", **tables), out_dir
    )
    invalid_dir = write_tables(tmp_path / "b", **tables | changes)
    with pytest.raises(NoDataError, match=message):
        extraction.extract_listings(spark, invalid_dir, out_dir)
    assert len(collect_rows(previous_df)) == 1


@pytest.mark.parametrize("depth", [9, 1000])
def test_ignores_listings_inside_nested_templates(run, depth):
    hidden_html = (
        "<template>" * depth + "</template>" * (depth - 1) + "Vino Oculto 750 ml ₡9.999"
    )
    page = make_capture(1, URL, f"{hidden_html}</template><p>Vino Uno ₡2.330</p>")
    catalog = [make_catalog_entry(1, "Tienda", ("Tinto", URL))]
    listings_df = run(
        extraction.extract_listings, retailer_catalog=catalog, page_captures=[page]
    )
    assert_rows(listings_df.select("producto"), [("Vino Uno",)])


@pytest.mark.parametrize(
    ("name", "figure", "expected"),
    [
        ("source_yield", "listings", [(1,)]),
        ("source_yield_drops", "listings", [(1,)]),
        ("extraction_agreement", "captures", []),
        ("resume_daily_runs", "raw_rows", [(1,)]),
        ("stream_extract_listings", "producto", [("Vino Uno",)]),
    ],
)
def test_jobs_respect_rendered_sites_option(run, name, figure, expected):
    page = make_capture(1, URL, "<p>Cargando</p>", rendered_text="Vino Uno\n₡2.330")
    job = partial(discover_jobs()[name], rendered_sites=[URL.upper()])
    result_df = run(
        job,
        retailer_catalog=[make_catalog_entry(1, "Tienda", ("Tinto", URL))],
        page_captures=[page],
    )
    assert_rows(result_df.select(figure), expected)
