"""Estimate a wine's fair price per 750 ml using ridge regression on its name and size tokens."""

import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import SEGMENT_UPPER_BOUNDS
from shelfprice.functions.text import tokenize_name
from shelfprice.learning.validation import TrainingResult, cross_fit, with_prior
from shelfprice.scaling.quantiles import compute_exact_median

# Number of hashed word features. Every task receives the model and returns a gradient of the same
# size, about 0.5 MB at this setting. Increase it if the vocabulary is much larger than this.
WORD_HASH_BUCKETS = 2**16


def _fit(examples: DataFrame, buckets: int) -> PipelineModel:
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=buckets, binary=True
        ),
        LinearRegression(
            weightCol="weight", regParam=0.05, solver="l-bfgs", maxIter=15
        ),
    ]
    prior_labels = [
        math.log(SEGMENT_UPPER_BOUNDS[segment]) for segment in ("económico", "medio")
    ]
    return Pipeline(stages=stages).fit(
        with_prior(examples, prior_labels, words=F.array())
    )


def _predicted_price_column() -> Column:
    return F.exp("prediction").alias("predicted_unit_price")


def train(
    daily_prices: DataFrame, folds: int = 4, word_buckets: int = WORD_HASH_BUCKETS
) -> TrainingResult:
    """Train on each product's median unit price, which is robust to offers and parsing errors."""
    medians = compute_exact_median(
        daily_prices, ["product"], "unit_price", "median_unit_price"
    )
    examples = medians.withColumns(
        {"words": tokenize_name(F.col("product")), "label": F.log("median_unit_price")}
    )
    fit = partial(_fit, buckets=word_buckets)
    model, scored = cross_fit(examples, F.col("product"), fit, folds)
    return TrainingResult(
        model, scored.select("product", "median_unit_price", _predicted_price_column())
    )


def price(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add the predicted fair unit price for each normalised ``product`` name."""
    scored = model.transform(
        products.withColumn("words", tokenize_name(F.col("product")))
    )
    return scored.select(*products.columns, _predicted_price_column())
