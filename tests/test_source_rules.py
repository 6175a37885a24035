"""Test per-source extraction rules and the extraction of discounts from pages."""

import pytest

from shelfprice.cli import main
from shelfprice.errors import InputError
from shelfprice.operators.source_rules import (
    RULES_SCHEMA,
    extract_by_rules,
    get_sources_with_rules,
)
from shelfprice.plans import extraction
from shelfprice.plans.inputs import Inputs
from tests.support.compare import assert_rows
from tests.support.slow_pages import (
    ReferenceRule,
    answered_captures,
    extract_discounts,
    extract_listings_by_rule,
)
from tests.support.tables import (
    make_capture,
    make_catalog_entry,
    sql_rows,
    write_tables,
)

RULES = [
    ReferenceRule(),
    ReferenceRule("Tinto", lines_ahead=6),
    ReferenceRule("vino", "c", "₡", 1),
]


def test_each_source_uses_its_own_rule(spark, data_dir):
    def get_rule(source):
        return RULES[(source["catalog_pos"] + source["category_pos"]) % len(RULES)]

    rule_overrides = [
        (source["catalog_pos"], source["category_pos"], *get_rule(source))
        for source in sql_rows(data_dir, "source_catalog")
        if get_rule(source) != ReferenceRule()
    ]
    inputs = Inputs(spark, data_dir)
    rules_df = spark.createDataFrame(rule_overrides, RULES_SCHEMA)
    listings_df = extract_by_rules(inputs.catalog(), inputs.captures(), rules_df)
    expected = extract_listings_by_rule(data_dir, get_rule)
    assert {get_rule(row) for row in expected} == set(RULES)
    assert_rows(listings_df.drop("fecha_extraccion", "presentacion_ml"), expected)


def test_single_run_supports_different_keywords_and_currencies(spark, tmp_path):
    html = (
        "<p>Vino Uno ₡5.000 | Wine (red) Two 1 L $ 12.50 | Winexred Three US. 19.99</p>"
    )
    rendered_text = "Wein Vier\na\nb\nc\nd\ne\n€ 7,90"
    pages = [("t", "https://a.example"), ("t", "https://clubmayor.example")]
    data_dir = write_tables(
        tmp_path,
        retailer_catalog=[
            make_catalog_entry(n, f"Shop {n}", *pages) for n in (1, 2, 3)
        ],
        page_captures=[
            make_capture(1, pages[0][1], html),
            make_capture(2, pages[1][1], rendered_text=rendered_text),
        ],
    )
    rules = [
        "2,1,Wine (red),$,US.,",
        "2,2,Wein,€,EUR,5",
        "3,1,,^,[,",
        "3,2,Wein,€,EUR,2000000000",
    ]
    header = "catalog_pos,category_pos,keyword,sign,currency,lines_ahead"
    (tmp_path / "rules.csv").write_text("\n".join([header, *rules]), encoding="utf-8")
    command = ["extract", "--rules", f"{tmp_path}/rules.csv", "--out", str(tmp_path)]
    command += ["--pages", f"{data_dir}/page_captures.parquet"]
    assert main([*command, "--catalog", f"{data_dir}/retailer_catalog.parquet"]) == 0
    listings_df = spark.read.parquet(f"{tmp_path}/listings_by_currency")
    assert_rows(
        listings_df.select(
            "retailer", "producto", "price", "currency", "presentacion_ml"
        ),
        [
            ("Shop 1", "Vino Uno", 5000, "CRC", 750),
            ("Shop 2", "Wine (red) Two 1 L", 12.5, "US.", 1000),
            ("Shop 3", "Wein Vier", 7.9, "EUR", 750),
        ],
    )


@pytest.mark.parametrize(
    ("rules", "problem"),
    [
        ([ReferenceRule(), ReferenceRule("Tinto")], "more than one rule"),
        ([ReferenceRule("")], "empty keyword"),
        ([ReferenceRule(sign="US$")], "not one character"),
        ([ReferenceRule(lines_ahead=0)], "no line"),
    ],
)
def test_rejects_invalid_rules(spark, tiny_dir, rules, problem):
    rules_df = spark.createDataFrame([(4, 2, *rule) for rule in rules], RULES_SCHEMA)
    with pytest.raises(InputError, match=f"Page 2 of catalog entry 4 has .*{problem}"):
        get_sources_with_rules(Inputs(spark, tiny_dir).catalog(), rules_df)


def test_extracts_discounts_from_known_pages(run):
    cards = [
        "Vino Uno ₡4.000 ANTES\xa0₡5.000",
        "Vino Dos ₡4.000 antes antes ₡5.000",
        "Vino Tres ₡6.000 ₡5.000",
        "Vino Cuatro ₡000 ₡5.000",
        "Vino Cinco ₡7.500₡10.000 ₡20.000",
    ]
    pages = [
        *[make_capture(1, "a", "".join(f"<p>{card}</p>" for card in cards))] * 2,
        make_capture(2, "b", "<p>₡100 vino caro  (₡900 antes ₡1.000) vino Seis</p>"),
        make_capture(3, "c", rendered_text="\nVino Siete\nCRC 3.000 Antes CRC 4.000"),
        make_capture(4, "d", f"<p>{cards[0]}</p>", status=500),
    ]
    assert_rows(
        run(extraction.extract_page_discounts, page_captures=pages),
        [
            (1, "text", 1, "Vino Uno", 5000, 4000, 20),
            (1, "text", 5, "Vino Cinco", 10000, 7500, 25),
            (2, "fallback", 2, "( antes ) vino Seis", 1000, 900, 10),
            (3, "rendered", 2, "Vino Siete", 4000, 3000, 25),
        ],
    )


def test_sample_discounts_match_reference(spark, sample_dir):
    expected = [
        row
        for page in answered_captures(sample_dir).values()
        for row in extract_discounts(page)
    ]
    assert expected
    assert_rows(extraction.extract_page_discounts(spark, sample_dir), expected)
