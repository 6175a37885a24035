"""Classify wines as red, white, rosé or sparkling by name, using shelf categories as labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import tokenize_name
from shelfprice.learning.validation import TrainingResult, cross_fit, with_prior
from shelfprice.operators.names import WINE_STYLES

CATEGORIES = sorted(f"vino {style}" for style in WINE_STYLES)


def _fit(examples: DataFrame) -> PipelineModel:
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**14, binary=True
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.003, standardization=False, maxIter=15
        ),
    ]
    labels = [float(label) for label in range(len(CATEGORIES))]
    return Pipeline(stages=stages).fit(with_prior(examples, labels, words=F.array()))


def _prediction_columns() -> list[Column]:
    return [
        F.get(F.lit(CATEGORIES), F.col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    ]


def train(daily: DataFrame, num_folds: int = 3) -> TrainingResult:
    """Train a classifier using each product's most frequent category as its label."""
    counts = F.array(*(F.count_if(F.col("category") == name) for name in CATEGORIES))
    max_count = F.array_max("counts")
    label = F.when(max_count > 0, F.array_position("counts", max_count) - 1).cast("int")
    products = daily.groupBy("product").agg(counts.alias("counts"))
    examples = products.select(
        "product",
        F.get(F.lit(CATEGORIES), label).alias("known_category"),
        tokenize_name(F.col("product")).alias("words"),
        label.cast("double").alias("label"),
    )
    model, scored = cross_fit(examples, F.col("product"), _fit, num_folds)
    return TrainingResult(
        model, scored.select("product", "known_category", *_prediction_columns())
    )


def categorize(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add the predicted category and its confidence for each normalised ``product`` name."""
    scored = model.transform(
        products.withColumn("words", tokenize_name(F.col("product")))
    )
    return scored.select(*products.columns, *_prediction_columns())
