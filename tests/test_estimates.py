"""Test that estimates and samples stay within their documented error bounds."""

from collections import Counter
from statistics import median

import pytest

from shelfprice.operators import estimates
from shelfprice.plans import listings, market
from shelfprice.plans.inputs import Inputs
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.tables import sql_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_is_quantile(estimate, values, probability):
    assert sum(value <= estimate for value in values) >= (probability - 0.01) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (probability + 0.01) * len(
        values
    )


def test_approx_price_quantiles(spark, data_dir):
    rows_by_retailer = group_rows(sql_rows(data_dir, "daily_prices"), "retailer")
    quantile_rows = collect_rows(market.approx_price_quantiles(spark, data_dir))
    assert len(quantile_rows) == len(rows_by_retailer)
    for row in quantile_rows:
        prices = [record["unit_price"] for record in rows_by_retailer[row["retailer"]]]
        assert row["observations"] == len(prices)
        for name, probability in estimates.APPROX_PRICE_QUANTILES.items():
            assert_is_quantile(row[name], prices, probability)


def test_approx_distinct_products(spark, data_dir):
    daily_rows = sql_rows(data_dir, "daily_prices")
    daily_rows = [
        row | {"month": row["price_day"].replace(day=1)} for row in daily_rows
    ]
    rows_by_category = group_rows(daily_rows, "category")
    monthly_rows = collect_rows(market.approx_distinct_products(spark, data_dir))
    assert len(monthly_rows) == len(group_rows(daily_rows, "category", "month"))
    for row in monthly_rows:
        rows_to_date = [
            r
            for r in rows_by_category[row["category"]]
            if r["month"] <= row["month_start"]
        ]
        rows_in_month = group_rows(rows_to_date, "month")[row["month_start"]]
        assert row["observations"] == len(rows_in_month)
        assert row["products"] == approx_count(
            len(group_rows(rows_in_month, "product"))
        )
        assert row["products_to_date"] == approx_count(
            len(group_rows(rows_to_date, "product"))
        )


@pytest.mark.parametrize("one_in", [10, 250, 1000])
def test_frequent_products(spark, data_dir, one_in):
    names = (
        row["producto_normalizado"] for row in sql_rows(data_dir, "typed_listings")
    )
    counts = Counter(filter(None, names))
    expected = [
        (name, count)
        for name, count in counts.items()
        if count * one_in >= counts.total()
    ]
    assert_rows(
        estimates.find_frequent_products(Inputs(spark, data_dir).raw(), one_in),
        expected,
    )
