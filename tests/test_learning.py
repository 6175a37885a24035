"""Evaluate the ML models on held-out data."""

import json
import re
import unicodedata
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfprice.learning import (
    fair_price,
    forecast,
    matching,
    next_promotion,
    wine_category,
)
from shelfprice.learning.retailer_types import SHARE_COLUMNS
from shelfprice.plans import extraction, models
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.csv_files import read_csv
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.tables import make_listing, sql_rows, read_table_rows, write_tables

START_DATE = date(2026, 1, 1)


def names(spark, *products):
    return spark.createDataFrame([(product,) for product in products], "product string")


def period_start(data_dir):
    return max(
        row["price_day"] for row in sql_rows(data_dir, "daily_prices")
    ) - timedelta(27)


def mean_abs_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def test_wine_category(spark, sample_dir, tmp_path):
    scored_pdf = models.learn_wine_category(spark, sample_dir, tmp_path).toPandas()
    expected = {}
    for product, rows in group_rows(
        sql_rows(sample_dir, "daily_prices"), "product"
    ).items():
        category_counts = Counter(
            r["category"] for r in rows if r["category"] in wine_category.CATEGORIES
        )
        expected[product] = min(
            category_counts,
            key=lambda name: (-category_counts[name], name),
            default=None,
        )
    assert dict(zip(scored_pdf["product"], scored_pdf.known_category)) == expected
    labelled_pdf = scored_pdf.dropna()
    assert (
        labelled_pdf.known_category == labelled_pdf.predicted_category
    ).mean() >= 0.9

    model = PipelineModel.load(str(tmp_path / "wine_category_model"))
    predictions_df = wine_category.categorize(
        model, names(spark, "vino blanco nuevo chardonnay")
    )
    assert predictions_df.first().predicted_category == "vino blanco"


def test_fair_price(spark, sample_dir, tmp_path):
    scored_pdf = models.learn_fair_price(spark, sample_dir, tmp_path).toPandas()
    actual = scored_pdf.median_unit_price
    assert len(scored_pdf) == len(
        group_rows(sql_rows(sample_dir, "daily_prices"), "product")
    )
    baseline_error = mean_abs_log_error(actual.median(), actual)
    assert (
        mean_abs_log_error(scored_pdf.predicted_unit_price, actual)
        <= 0.5 * baseline_error
    )

    model = PipelineModel.load(str(tmp_path / "fair_price_model"))
    tiers = ("de mesa", "gran reserva")
    unseen_df = names(spark, *(f"vino tinto nuevo {tier} 750 ml" for tier in tiers))
    budget_price, premium_price = (
        row.predicted_unit_price for row in fair_price.price(model, unseen_df).collect()
    )
    assert 0 < budget_price < premium_price


def test_fair_price_has_no_target_leakage(spark):
    def predict_price(target_price):
        rows = [(f"vino {n} {'abc'[n % 3]}", 1000.0 * (n % 3 + 1)) for n in range(30)]
        daily_df = spark.createDataFrame(
            [*rows, ("único a", target_price)], ["product", "unit_price"]
        )
        scored_df = fair_price.train(daily_df).scored
        return scored_df.where("product = 'único a'").first().predicted_unit_price

    assert predict_price(10.0) == pytest.approx(predict_price(900_000.0), rel=1e-6)


def test_model_runs_after_extraction_in_same_session(spark, awkward_dir):
    extraction.extract_listings(spark, awkward_dir)
    assert collect_rows(models.learn_product_match(spark, awkward_dir))


def test_product_match(spark, sample_dir, tmp_path):
    scored_df = models.learn_product_match(spark, sample_dir, tmp_path)
    assert_rows(
        scored_df.select("pair_id", "same_product"),
        read_table_rows(sample_dir, "match_labels"),
    )
    labelled_pdf = scored_df.dropna().toPandas()
    assert (labelled_pdf.same_product == labelled_pdf.predicted_same).mean() >= 0.93

    wine = "Vino Tinto Viña Alborada Cumbresol Malbec Reserva 750 ml"
    candidates = [
        "VINA ALBORADA Cumbbresol Malbec Rva. 75 cl",
        wine.replace("750", "375"),
    ]
    pairs_df = spark.createDataFrame(
        [(wine, candidate) for candidate in candidates], ["producto_a", "producto_b"]
    )
    predictions_df = matching.predict_matches(
        PipelineModel.load(str(tmp_path / "product_match_model")), pairs_df
    )
    assert [row.predicted_same for row in predictions_df.collect()] == [True, False]


def test_next_promotion(spark, sample_dir):
    scored_df = models.learn_next_promotion(spark, sample_dir)
    holdout_start = period_start(sample_dir)
    steps = sql_rows(sample_dir, "price_steps")
    expected = [
        row
        for row in steps
        if row["previous_day"] and row["price_day"] >= holdout_start
    ]
    assert_rows(scored_df.drop("offer_probability"), expected)

    scored_pdf = scored_df.toPandas()
    probabilities = scored_pdf.offer_probability.to_numpy()
    positive_scores = probabilities[scored_pdf.on_offer]
    negative_scores = probabilities[~scored_pdf.on_offer]
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8


def test_offer_prediction_has_no_target_leakage(spark, tiny_dir):
    daily_df = Inputs(spark, tiny_dir).daily()
    last_day = period_start(tiny_dir) + timedelta(27)
    flipped_df = daily_df.withColumn(
        "on_offer", F.col("on_offer") != (F.col("price_day") == last_day)
    )
    before_df, after_df = (
        next_promotion.predict_offers(df).drop("on_offer")
        for df in (daily_df, flipped_df)
    )
    assert_rows(after_df, collect_rows(before_df))


def test_forecast_beats_last_price_baseline(spark, sample_dir, tmp_path):
    forecasts_df = models.forecast_prices(spark, sample_dir, tmp_path)
    holdout_start = period_start(sample_dir)
    latest_by_item, expected = {}, []
    for row in sorted(
        sql_rows(sample_dir, "daily_prices"), key=lambda row: row["price_day"]
    ):
        if row["price_day"] < holdout_start:
            latest_by_item[row["retailer"], row["product"]] = row
        elif latest_row := latest_by_item.get((row["retailer"], row["product"])):
            expected.append(row | {"last_unit_price": latest_row["unit_price"]})
    assert_rows(forecasts_df.drop("forecast_unit_price"), expected)

    forecasts_pdf = forecasts_df.toPandas()
    post_offer_pdf = forecasts_pdf[
        [
            latest_by_item[item]["on_offer"]
            for item in zip(forecasts_pdf.retailer, forecasts_pdf["product"])
        ]
    ]
    reported_errors = group_rows(
        collect_rows(read_csv(spark, str(tmp_path / "forecast_errors"))), "situation"
    )
    for segment, segment_pdf, max_error_ratio in [
        ("all", forecasts_pdf, 1.0),
        ("offer", post_offer_pdf, 0.9),
    ]:
        error = mean_abs_log_error(
            segment_pdf.forecast_unit_price, segment_pdf.unit_price
        )
        assert error <= max_error_ratio * mean_abs_log_error(
            segment_pdf.last_unit_price, segment_pdf.unit_price
        )
        assert float(reported_errors[segment][0]["forecast_error"]) == pytest.approx(
            error
        )


def test_forecast_has_no_target_leakage(spark, tiny_dir):
    daily_df = Inputs(spark, tiny_dir).daily()
    is_holdout = F.col("price_day") >= period_start(tiny_dir)
    modified_df = daily_df.withColumn(
        "unit_price", F.when(is_holdout, 1.0).otherwise(F.col("unit_price"))
    )
    before_df, after_df = (
        forecast.forecast_prices(df).drop("unit_price")
        for df in (daily_df, modified_df)
    )
    assert_rows(after_df, collect_rows(before_df))


def test_retailer_clusters_are_compact(spark, sample_dir):
    clusters_pdf = models.cluster_retailer_profiles(spark, sample_dir).toPandas()
    profiles = clusters_pdf[list(SHARE_COLUMNS)]
    centroids = profiles.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(profiles[list(SHARE_COLUMNS[:4])].sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) + 1 == clusters_pdf.cluster_no).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


def test_small_input_gets_one_cluster_per_distinct_profile(spark, tmp_path):
    rows = [
        make_listing(n, price=price, retailer=f"t{n}")
        for n, price in enumerate([9000, 100, 200])
    ]
    clusters_df = models.cluster_retailer_profiles(
        spark, write_tables(tmp_path, raw_listings=rows)
    )
    assert_rows(
        clusters_df.select("retailer", "cluster_no"), [("t0", 2), ("t1", 1), ("t2", 1)]
    )


def test_discovered_brands_match_jsonld_brands(spark, sample_dir):
    declared_brands = {
        unicodedata.normalize("NFD", json.loads(name))
        .encode("ascii", "ignore")
        .decode()
        for page in read_table_rows(sample_dir, "page_captures")
        for name in re.findall(r'"Brand",\s*"name":\s*("[^"]*")', page["html"] or "")
    }
    declared_brands = {name.lower().replace("'", "") for name in declared_brands}
    brands = collect_rows(models.discover_brands(spark, sample_dir))
    shares = {row["brand"]: row["shelf_share"] for row in brands}
    assert len(declared_brands & shares.keys()) >= 0.85 * max(
        len(declared_brands), len(shares)
    )
    assert 0.9 <= sum(shares[brand] for brand in declared_brands & shares.keys()) <= 1


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (models.learn_wine_category, "confidence", 0, 1),
        (models.learn_fair_price, "predicted_unit_price", 0.001, 1e9),
        (models.learn_product_match, "match_probability", 0, 1),
        (models.learn_next_promotion, "offer_probability", 0, 1),
        (models.forecast_prices, "forecast_unit_price", 0.001, 1e9),
        (models.cluster_retailer_profiles, "cluster_no", 1, 5),
        (models.discover_brands, "shelf_share", 0, 1),
    ],
)
def test_model_outputs_are_in_range_for_edge_cases(
    spark, awkward_dir, job, column, low, high
):
    values = [row[column] for row in collect_rows(job(spark, awkward_dir))]
    assert values and all(low <= value <= high for value in values)


def test_forecast_uses_regular_price_after_long_offer(run):
    def make_listing_on(day, price, **fields):
        return make_listing(
            day,
            price=price,
            fecha_extraccion=str(START_DATE + timedelta(day)),
            **fields,
        )

    # The list price was raised for the offer, so only the first two rows have the regular price.
    offers = [
        make_listing_on(day, 9000, precio_oferta_crc="4000") for day in range(2, 30)
    ]
    rows = [
        make_listing_on(0, 5000),
        make_listing_on(1, 5000),
        *offers,
        make_listing_on(70, 1),
    ]
    forecasts_df = run(models.forecast_prices, raw_listings=rows)
    assert_rows(forecasts_df.select("forecast_unit_price"), [(5000,)])


def test_fuzzy_match_allows_one_typo_per_four_letters_in_long_words(spark):
    word = "trockenbeerenauslese"
    pairs = [(word, "x" * num_typos + word[num_typos:]) for num_typos in (5, 6)]
    features_df = matching._with_diff_features(
        spark.createDataFrame(pairs, ["producto_a", "producto_b"])
    )
    assert [word in row.evidence for row in features_df.collect()] == [False, True]


def test_brands_with_one_product_or_reordered_names_are_reported(run):
    grapes = ("Malbec", "Merlot", "Syrah")
    lines_by_brand = {
        "Alba": ("Cumbre", "Ribera", "Paraje"),
        "Torres": ("Lucero", "Espiga", "Molino"),
    }
    products = [
        f"Vino Tinto {brand} {line} {grape}"
        for brand, lines in lines_by_brand.items()
        for line in lines
        for grape in grapes
    ]
    products += [
        "Alba Cumbre Syrah Vino Tinto",
        "Malbec Alba Ribera",
        "Solitario Unico Merlot",
    ]
    rows = [make_listing(*row) for row in enumerate(products)]
    brands_df = run(models.discover_brands, raw_listings=rows)
    assert_rows(
        brands_df.select("brand", "products"),
        [("alba", 11), ("torres", 9), ("solitario", 1)],
    )
