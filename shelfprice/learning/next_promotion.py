"""Predict which items will be on offer at the next visit, by logistic regression on past offers."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.learning.validation import start_of_test_period, with_prior
from shelfprice.operators.history import ITEM_DAY_KEY, item_history_window
from shelfprice.scaling.joins import salted_join
from shelfprice.sources.storage import materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def _log_odds(offer_count: Column, row_count: Column) -> Column:
    """Return an offer's log-odds, smoothed so a short history with none does not rule one out."""
    return F.log((offer_count + 0.5) / (row_count - offer_count + 5))


def _build_features() -> dict[str, Column]:
    """Build features from prior history, excluding the current row's label to avoid leakage."""
    item_window = item_history_window()
    preceding_window = item_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    label = F.col("label")
    was_on_offer = F.lag(label).over(item_window)
    log_gap_days = F.log(F.datediff("price_day", F.lag("price_day").over(item_window)))
    return {
        "was_on_offer": was_on_offer,
        "was_on_offer_twice": was_on_offer * F.lag(label, 2, 0.0).over(item_window),
        "days_away": log_gap_days,
        "days_away_from_offer": was_on_offer * log_gap_days,
        "item_odds": _log_odds(
            F.sum(label).over(preceding_window), F.count(label).over(preceding_window)
        ),
        "retailer_odds": F.col("retailer_odds"),
    }


def predict_offers(daily: DataFrame) -> DataFrame:
    """Predict test-period offer probabilities of previously seen items, trained on earlier data."""
    label = F.col("on_offer").cast("double").alias("label")
    item_days = materialize(daily.select(*ITEM_DAY_KEY, "on_offer", label))
    retailer_window = (
        Window.partitionBy("retailer")
        .orderBy("price_day")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    log_odds = _log_odds(
        F.sum("offers").over(retailer_window), F.sum("rows").over(retailer_window)
    )
    retailer_odds = (
        item_days.groupBy("retailer", "price_day")
        .agg(F.sum("label").alias("offers"), F.count("*").alias("rows"))
        .select("retailer", "price_day", log_odds.alias("retailer_odds"))
    )
    features = _build_features()
    examples = salted_join(
        item_days, retailer_odds, ["retailer", "price_day"]
    ).withColumns(features)
    examples = materialize(examples.filter(F.col("was_on_offer").isNotNull()))

    is_training = F.col("price_day") < start_of_test_period(item_days)
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.001, maxIter=15),
    ]
    default_features = dict.fromkeys(features, F.lit(0.0))
    training_set = with_prior(
        examples.filter(is_training), [0.0, 1.0], **default_features
    )
    scored = (
        Pipeline(stages=stages)
        .fit(training_set)
        .transform(examples.filter(~is_training))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("offer_probability")
    return scored.select(*ITEM_DAY_KEY, "on_offer", probability)
