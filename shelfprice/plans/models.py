"""Jobs that train models on the listings. Load saved models with ``PipelineModel.load``."""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.learning import (
    brands,
    fair_price,
    forecast,
    matching,
    next_promotion,
    retailer_types,
    wine_category,
)
from shelfprice.learning.validation import TrainingResult
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.tables import repartition_if_needed


def _save_model(result: TrainingResult, outputs: Outputs, name: str) -> DataFrame:
    result.model.write().overwrite().save(outputs.path(name))
    return result.scored


def learn_wine_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a name-based wine style classifier and return held-out predictions."""
    result = wine_category.train(Inputs(spark, data_dir).daily())
    return _save_model(result, Outputs(spark, out_dir), "wine_category_model")


def learn_fair_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a name-based price model and return each product's held-out prediction."""
    result = fair_price.train(Inputs(spark, data_dir).daily())
    return _save_model(result, Outputs(spark, out_dir), "fair_price_model")


def learn_product_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a name-matching model and return a held-out score for each pair."""
    result = matching.train(
        repartition_if_needed(Inputs(spark, data_dir).table("match_labels"))
    )
    return _save_model(result, Outputs(spark, out_dir), "product_match_model")


def learn_next_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for the last four weeks, which products will be on offer at the next crawl."""
    return next_promotion.predict_offers(Inputs(spark, data_dir).daily())


def forecast_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the last four weeks' prices and publish errors alongside a last-price baseline."""
    outputs = Outputs(spark, out_dir)
    forecasts = forecast.forecast_prices(Inputs(spark, data_dir).daily())
    stored = outputs.write("price_forecasts", forecasts)
    outputs.publish("forecast_errors", forecast.forecast_errors(stored), ["situation"])
    return stored.drop("situation")


def cluster_retailer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retailers into five clusters by price mix and promotion activity."""
    return retailer_types.cluster_retailers(Inputs(spark, data_dir).daily())


def discover_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brands from product names and report each brand's shelf share and price level."""
    return brands.compute_brand_shares(Inputs(spark, data_dir).daily())
