"""Tests for the price history jobs, using small synthetic datasets and hand-computed results."""

from datetime import date, timedelta

import pytest

from shelfprice.plans import history, market
from tests.support.compare import assert_rows
from tests.support.tables import NOON, make_listing

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


def may_date(day: int) -> date:
    """Return the given day of May 2026, rolling over so that day 32 is June 1."""
    return MAY + timedelta(day - 1)


def make_observation(
    retailer: str,
    product: str,
    day: int,
    price: float,
    was: float | None = None,
    **fields,
) -> dict:
    """Build a price observation; if set, ``was`` is the list price and ``price`` the offer."""
    offer_fields = {"precio_oferta_crc": str(price)} if was else {}
    base_fields = {"retailer": retailer, "fecha_extraccion": str(may_date(day))}
    return make_listing(
        0, product, was or price, **base_fields, **offer_fields, **fields
    )


@pytest.fixture
def on(run):
    """Run a job on observations, assigning ``row_seq`` and ``loaded_at`` in input order."""

    def run_job(job, observations):
        sequenced_rows = (
            row | {"row_seq": n, "loaded_at": NOON + timedelta(hours=n)}
            for n, row in enumerate(observations, 1)
        )
        return run(job, raw_listings=list(sequenced_rows))

    return run_job


def test_price_history_intervals(on):
    prices = [(1, 100), (5, 100), (20, 100), (21, 100), (9, 80), (9, 70)]
    expected = [
        ("a", "x", may_date(1), may_date(9), 100, None, 2),
        ("a", "x", may_date(9), may_date(20), 80, 100, 1),
        ("a", "x", may_date(20), None, 100, 80, 2),
    ]
    assert_rows(
        on(
            history.price_history_intervals,
            [make_observation("a", "x", *p) for p in prices],
        ),
        expected,
    )


def test_upsert_current_prices(on):
    rows = [
        make_observation("a", "x", 5, 100),
        make_observation("a", "x", 9, 120, presentacion_ml="375"),
    ]
    rows += [
        make_observation("b", "x", 3, 50),
        make_observation("A", "X", 9, 999),
        make_observation("a", "x", 1, 10),
    ]
    expected = [
        ("a", "x", may_date(1), may_date(9), 2, 120, 240),
        ("b", "x", may_date(3), may_date(3), 3, 50, 50),
    ]
    assert_rows(on(history.upsert_current_prices, rows), expected)


def test_price_cube(on):
    rows = [
        make_observation("a", "x", 30, 100),
        make_observation("a", "y", 31, 200),
        make_observation("a", "x", 32, 600),
    ]
    monthly_stats = [
        (MAY, 2, 2, 150, 100, 200),
        (JUNE, 1, 1, 600, 600, 600),
        (None, 3, 2, 300, 100, 600),
    ]
    expected = [
        (retailer, category, *stats)
        for retailer in ("a", None)
        for category in ("tinto", None)
        for stats in monthly_stats
    ]
    assert_rows(on(market.price_cube, rows), expected)


def test_cheapest_per_category(on):
    rows = [make_observation("a", name, 1, 500) for name in "kjihgfedcb"]
    rows += [
        make_observation("a", "big", 1, 900, presentacion_ml="1500"),
        make_observation("a", "z", 1, 7, categoria=None),
    ]
    expected = [
        ("tinto", MAY, 1, "a", "big", 900, 450),
        *(
            ("tinto", MAY, rank, "a", name, 500, 500)
            for rank, name in enumerate("kjihgfedc", 2)
        ),
        ("sin categoria", MAY, 1, "a", "z", 7, 7),
    ]
    assert_rows(on(market.cheapest_per_category, rows), expected)


COMPETING_LISTINGS = [
    *(
        make_observation(retailer, "x", 1, price)
        for retailer, price in zip("bacd", (100, 100, 300, 800))
    ),
    *(
        make_observation(retailer, "y", 2, price)
        for retailer, price in zip("abc", (400, 100, 50))
    ),
    make_observation("a", "x", 2, 1),
    make_observation("e", "z", 1, 5),
]


def test_product_price_spread(on):
    expected = [
        ("x", may_date(1), 4, 100, 200, 800, "a", 8),
        ("y", may_date(2), 3, 50, 100, 400, "c", 8),
    ]
    assert_rows(on(market.product_price_spread, COMPETING_LISTINGS), expected)


def test_retailer_price_position(on):
    expected = [
        ("a", MAY, 2, 100 * (0.5 * 4) ** 0.5, 1),
        ("b", MAY, 2, 100 * (0.5 * 1) ** 0.5, 1),
        ("c", MAY, 2, 100 * (1.5 * 0.5) ** 0.5, 1),
        ("d", MAY, 1, 400, 0),
    ]
    assert_rows(on(market.retailer_price_position, COMPETING_LISTINGS), expected)


def test_basket_costs(on):
    # The basket is "z" (sold by two retailers) plus the first 19 others by name, excluding "p29".
    rows = [
        make_observation("a", "z", 1, 999),
        make_observation("a", "z", 2, 100),
        make_observation("b", "z", 1, 300),
    ]
    rows += [
        *(make_observation("a", f"p{n}", 1, 10) for n in range(10, 29)),
        make_observation("c", "p29", 1, 10),
    ]
    expected = [("a", 20, 290, 390, 100 * 290 / 390), ("b", 1, 300, 200, 150)]
    assert_rows(on(market.basket_costs, rows), expected)


def test_pack_size_savings(on):
    def make_1500ml_observation(retailer, name, day, price):
        return make_observation(retailer, name, day, price, presentacion_ml="1500")

    standard_bottle_prices = {"sol 750 ml": 100, "sol": 150, "mar 750ml": 50}
    rows = [
        make_observation("a", name, 1, price)
        for name, price in standard_bottle_prices.items()
    ]
    rows += [
        make_1500ml_observation("a", "sol - 1.5 l", 1, 160),
        make_1500ml_observation("a", "mar 1500 ml", 1, 100),
    ]
    rows += [
        make_1500ml_observation("a", "sol 1.5 l", 2, 1),
        make_1500ml_observation("b", "sol 1.5 l", 1, 1),
    ]
    rows += [
        make_observation("a", "750 ml", 1, 9),
        make_1500ml_observation("a", "1.5 l", 1, 1),
    ]
    assert_rows(on(market.pack_size_savings, rows), [("a", 1500, 2, 1, 0.9)])


def test_price_change_stats(on):
    prices = [(-60, 100), (1, 150), (2, 150), (31, 120), (32, 120)]
    rows = [
        *(make_observation("a", "x", *price) for price in prices),
        make_observation("b", "x", 1, 5),
    ]
    expected = [("a", MAY, 3, 1, 1, 0.35), ("a", JUNE, 1, 0, 0, None)]
    assert_rows(on(market.price_change_stats, rows), expected)


def test_price_trends(on):
    rows = [
        make_observation("a", "doubling", 1 + 10 * n, 100 * 2**n)
        for n in (0, 1, 2, 3, 5)
    ]
    rows += [make_observation("a", "flat", day, 70) for day in range(1, 6)]
    rows += [make_observation("a", "four only", day, 70) for day in range(1, 5)]
    expected = [
        ("a", "doubling", 5, may_date(51), 8, 3200),
        ("a", "flat", 5, may_date(5), 1, 70),
    ]
    assert_rows(on(market.price_trends, rows), expected)


def test_chained_price_index(on):
    # May 4 is a Monday. The week of May 18 has no data, so the next week has no matched products.
    rows = [
        make_observation("a", "x", *price)
        for price in [(4, 100), (10, 400), (11, 1600), (25, 7)]
    ]
    rows += [
        make_observation("a", "y", 5, 100),
        make_observation("a", "y", 17, 50),
        make_observation("a", "new", 12, 9999),
    ]
    expected = [
        ("tinto", may_date(4), 0, 1, 100),
        ("tinto", may_date(11), 2, 2, 200),
        ("tinto", may_date(25), 0, 1, 200),
    ]
    assert_rows(on(market.chained_price_index, rows), expected)


def test_segment_transitions(on):
    rows = [
        make_observation("a", "x", 1, 20000),
        make_observation("a", "x", 31, 5000),
        make_observation("a", "x", 32, 5001),
    ]
    rows += [make_observation("a", name, day, 100) for name in "yzw" for day in (5, 40)]
    rows += [
        make_observation("a", "skips june", 31, 100),
        make_observation("a", "skips june", 62, 9000),
    ]
    expected = [
        (JUNE, "económico", "medio", 1, 0.25),
        (JUNE, "económico", "económico", 3, 0.75),
    ]
    assert_rows(on(market.segment_transitions, rows), expected)


def test_promotion_summary(on):
    offers = [(80, "21"), (80, "21.5"), (50, None)]
    rows = [
        make_observation("a", "x", n, p, 100, descuento_pct=pct)
        for n, (p, pct) in enumerate(offers, 1)
    ]
    rows += [
        make_observation("a", "x", 4, 100, was=100),
        make_observation("a", "x", 32, 100, descuento_pct="30"),
    ]
    expected = [
        ("a", "tinto", MAY, 4, 3, 30, 50, 2),
        ("a", "tinto", JUNE, 1, 0, None, None, 0),
    ]
    assert_rows(on(market.promotion_summary, rows), expected)


def test_promotion_spells(on):
    prices = [
        (1, 90, 100),
        (2, 100),
        (3, 80, 100),
        (20, 70, 100),
        (21, 110),
        (22, 60, 110),
    ]
    expected = [
        ("a", "x", may_date(1), may_date(1), 1, 90, None, 100),
        ("a", "x", may_date(3), may_date(20), 2, 70, 100, 110),
        ("a", "x", may_date(22), may_date(22), 1, 60, 110, None),
    ]
    assert_rows(
        on(
            market.promotion_spells,
            [make_observation("a", "x", *price) for price in prices],
        ),
        expected,
    )


def test_inflated_discounts(on):
    rows = [
        make_observation("a", "30 days", 1, 100),
        make_observation("a", "30 days", 31, 99, was=100),
    ]
    rows += [
        make_observation("a", "31 days", 1, 100),
        make_observation("a", "31 days", 32, 99, was=100),
    ]
    rows += [
        make_observation("a", "same", *price)
        for price in [(1, 100), (2, 120), (3, 100, 121)]
    ]
    expected = [
        ("a", "30 days", may_date(31), 99, 100, 100, 100, "genuine", False),
        ("a", "31 days", may_date(32), 99, 100, None, None, "unknown", None),
        ("a", "same", may_date(3), 100, 121, 100, 120, "no_saving", True),
    ]
    assert_rows(on(market.inflated_discounts, rows), expected)


VISIT_LISTINGS = [
    *(
        make_observation("a", product, day, 10 * day)
        for day, products in {1: "xyz", 3: "xw", 4: "w", 9: "xyv"}.items()
        for product in products
    ),
    make_observation("b", "y", 2, 5),
    make_observation("b", "y", 8, 5),
]


def test_assortment_changes(on):
    expected = [
        ("a", may_date(1), None, 3, 3, 0, 0),
        ("a", may_date(3), may_date(1), 2, 1, 0, 2),
        ("a", may_date(4), may_date(3), 1, 0, 0, 1),
        ("a", may_date(9), may_date(4), 3, 1, 2, 1),
        ("b", may_date(2), None, 1, 1, 0, 0),
        ("b", may_date(8), may_date(2), 1, 0, 0, 0),
    ]
    assert_rows(on(market.assortment_changes, VISIT_LISTINGS), expected)


def test_availability_gaps(on):
    expected = [
        ("a", "x", may_date(3), may_date(9), 1, 30, 90),
        ("a", "y", may_date(1), may_date(9), 2, 10, 90),
    ]
    assert_rows(on(market.availability_gaps, VISIT_LISTINGS), expected)


def test_similar_assortments(on):
    # Jaccard similarity is exactly 1/2 for "a" and "b", but only 2/5 for "a" and "c".
    rows = [
        make_observation("a", "x", 1, 7),
        make_observation("a", "x", 2, 800),
        make_observation("a", "y", 1, 50),
    ]
    rows += [
        make_observation("a", "z", 1, 100),
        *(make_observation("b", name, 1, 100) for name in "xyw"),
    ]
    rows += [make_observation("c", name, 1, 100) for name in "xzuv"]
    assert_rows(on(market.similar_assortments, rows), [("a", "b", 2, 0.5, 2)])


def test_wine_style_summary(on):
    rows = [
        make_observation("a", "Espumóso Blanco", day, price)
        for day, price in [(1, 100), (2, 201)]
    ]
    rows += [
        make_observation("a", "blancos", 1, 10),
        make_observation("a", "tinto joven", 1, 30, categoria="ofertas"),
    ]
    rows += [make_observation("a", "sangría", 1, 7, categoria=None)]
    expected = [
        ("a", "espumoso", 2, 1, 150.5, 2),
        ("a", "tinto", 2, 2, 20, 0),
        ("a", "otro", 1, 1, 7, 0),
    ]
    assert_rows(on(market.wine_style_summary, rows), expected)


def test_name_term_prices(on):
    # "viña sol" occurs in five names; "sol mar" in only four, as a number splits it in the fifth.
    rows = [make_observation("a", f"Viña Sol mar {n}", 1, 100) for n in range(4)]
    rows += [make_observation("b", "vina sol 2 mar sol", day, 400) for day in (1, 2)]
    expected = [(term, 5, 2, 200) for term in ("vina", "sol", "mar", "vina sol")]
    assert_rows(on(market.name_term_prices, rows), expected)


def test_matched_price_spread(on):
    rows = [
        make_observation("b", "viña sol malbec", 1, 300),
        make_observation("b", "malbec vina sol", 1, 100),
    ]
    rows += [
        make_observation("a", "viña sol malbec", 1, 100),
        make_observation("c", "Sol, Viña Malbec", 1, 800),
    ]
    rows += [
        make_observation("d", "viña sol malbec", 1, 5, presentacion_ml="375"),
        make_observation("d", "otro", 1, 1),
    ]
    rows += [
        make_observation("a", name, 2, 100)
        for name in ("viña sol malbec", "malbec vina sol")
    ]
    expected = [("viña sol malbec", 750, may_date(1), 3, 3, 100, 100, 800, "a", 8)]
    assert_rows(on(market.matched_price_spread, rows), expected)
