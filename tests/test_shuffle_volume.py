"""Test that product names are shuffled a few times at most, not once per word, band or step."""

from datetime import date, timedelta
from random import Random
from string import ascii_lowercase

import pytest

from shelfprice.learning.brands import compute_brand_shares
from shelfprice.operators import brands, market, names
from shelfprice.scaling.joins import ROWS_PER_TASK_SETTING
from tests.conftest import changed_settings
from tests.support.compare import assert_rows
from tests.support.costs import shuffling_at_most

pytestmark = pytest.mark.usefixtures("as_if_large")

# Synthetic data simulating a whole page of text misparsed as a product name.
WORDS = ["".join(Random(seed).choices(ascii_lowercase, k=19)) for seed in range(1000)]
LONG_NAME = " ".join(WORDS)


def make_listings_df(spark, retailers, products):
    rows = [
        (retailer, product, 5000.0) for retailer in retailers for product in products
    ]
    return spark.createDataFrame(
        rows, "retailer string, product string, unit_price double"
    )


def test_brand_tagging_does_not_shuffle_name_per_word_or_brand(spark):
    two_word_brand = " ".join(WORDS[7:9])
    brand_rows = [
        (brand,) for brand in (*WORDS[:500], two_word_brand, f"{two_word_brand} otro")
    ]
    brands_df = spark.createDataFrame(brand_rows, "brand string")
    with shuffling_at_most(spark, 30 * len(LONG_NAME)):
        tagged_df = brands.tag_brands(
            make_listings_df(spark, "a", [LONG_NAME, "vino"]), brands_df
        )
        assert_rows(tagged_df, [(LONG_NAME, two_word_brand, 501), ("vino", None, 0)])


def test_term_prices_do_not_shuffle_name_per_term(spark):
    daily_df = make_listings_df(
        spark, "ab", [f"{LONG_NAME} {year}" for year in range(2020, 2025)]
    )
    terms = [*WORDS, *map(" ".join, zip(WORDS, WORDS[1:]))]
    with shuffling_at_most(spark, 100 * len(LONG_NAME)):
        assert_rows(
            names.compute_name_term_prices(daily_df),
            [(term, 5, 2, 5000.0) for term in terms],
        )


def test_brand_discovery_does_not_shuffle_name_per_word(spark):
    with shuffling_at_most(spark, 100 * len(LONG_NAME)):
        shares_df = compute_brand_shares(make_listings_df(spark, "ab", [LONG_NAME]))
        assert_rows(shares_df, [(" ".join(WORDS[:-1]), 1, 2, 2, 5000.0, 1.0, 1.0)])


def test_minhash_does_not_shuffle_name_per_band(spark):
    base_names = [
        " ".join(WORDS[start : start + 10]) for start in range(0, len(WORDS), 10)
    ]
    daily_df = make_listings_df(
        spark, "a", [*base_names, *(f"{name}s" for name in base_names), LONG_NAME]
    )
    with shuffling_at_most(spark, 60 * len(LONG_NAME)):
        pairs_df = names.find_misspelt_names(daily_df).drop("similarity")
        assert_rows(pairs_df, [(name, f"{name}s") for name in base_names])


def test_matched_price_spread_bounds_shuffle_volume_for_skewed_and_regular_keys(spark):
    wines = [" ".join(WORDS[start : start + 10]) for start in range(0, len(WORDS), 10)]
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(5)]
    groups = [
        (wine, day)
        for wine in wines
        for day in (days if wine == wines[0] else days[:1])
    ]
    offers = [("a", "", 9000.0), ("a", "!", 4000.0), ("b", "", 6000.0)]
    rows = [
        (retailer, wine + suffix, day, ml, price)
        for wine, day in groups
        for ml, size_offers in ((750.0, offers), (375.0, offers[:2]))
        for retailer, suffix, price in size_offers
    ]
    schema = (
        "retailer string, product string, price_day date, ml double, unit_price double"
    )
    expected = [
        (wine, 750.0, day, 2, 2, 4000.0, 5000.0, 6000.0, "a", 1.5)
        for wine, day in groups
    ]
    only_first_wine_skewed = changed_settings(spark, {ROWS_PER_TASK_SETTING: "20"})
    with only_first_wine_skewed, shuffling_at_most(spark, 45 * len(LONG_NAME)):
        assert_rows(
            market.compute_matched_price_spread(spark.createDataFrame(rows, schema)),
            expected,
        )
