"""Cross-validation and holdout utilities that keep evaluation rows out of the training data."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.sources.storage import materialize

TEST_PERIOD_DAYS = 28


class TrainingResult(NamedTuple):
    """A model trained on all labelled examples, plus out-of-fold predictions for every example."""

    model: PipelineModel
    scored: DataFrame


def cross_fit(
    examples: DataFrame,
    group_key: Column,
    fit: Callable[[DataFrame], PipelineModel],
    num_folds: int,
) -> TrainingResult:
    """Compute out-of-fold predictions and fit a final model on all folds.

    Rows with the same ``group_key`` share a fold. Rows with a null ``label`` are scored but
    excluded from training.
    """
    spark = examples.sparkSession
    df = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64(group_key), F.lit(num_folds)))
    )
    labelled = df.filter(F.col("label").isNotNull())
    training_sets = [
        labelled.filter(F.col("fold") != fold) for fold in range(num_folds)
    ] + [labelled]
    # Fit the models concurrently, since the optimiser leaves the cluster idle between iterations.
    with ThreadPool(len(training_sets)) as pool:
        *fold_models, final_model = pool.map(
            inheritable_thread_target(spark)(fit), training_sets
        )
    scored = (
        model.transform(df.filter(F.col("fold") == k))
        for k, model in enumerate(fold_models)
    )
    return TrainingResult(final_model, reduce(DataFrame.unionByName, scored))


def with_prior(
    examples: DataFrame, labels: list[float], **default_features: Column
) -> DataFrame:
    """Return the examples with a ``weight`` column, plus one low-weight synthetic row per label.

    This ensures fitting succeeds and covers every class, even with few or identical examples.
    """
    synthetic = examples.sparkSession.range(1, numPartitions=1).withColumns(
        default_features
    )
    synthetic = synthetic.select(
        *default_features, F.explode(F.lit(labels)).alias("label")
    )
    observed = examples.select(*default_features, "label").withColumn(
        "weight", F.lit(1.0)
    )
    return observed.unionByName(synthetic.withColumn("weight", F.lit(0.001)))


def start_of_test_period(daily: DataFrame, days: int = TEST_PERIOD_DAYS) -> date:
    """Return the start date of the test period, which covers the last ``days`` days of history."""
    last_day = daily.agg(F.max("price_day")).first()[0] or date.today()
    return last_day - timedelta(days - 1)
