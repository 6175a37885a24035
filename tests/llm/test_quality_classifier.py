"""Tests for the factorisation machine's scoring, training and held-out accuracy."""

import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from shelfprice.llm import jobs
from shelfprice.llm.quality_classifier import (
    FactorisationMachine,
    TrainingConfig,
    features,
    filter_by_score,
    fit_quality_model,
    quality_score,
)
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.tables import read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    shape = FactorisationMachine.untrained(4, 0).parameters.shape
    model = FactorisationMachine(np.random.default_rng(0).normal(0, 0.2, shape))
    indices, values = example = features(generate_prose(1).encode(), ["tag one"])
    terms = list(zip(model.parameters[1 + indices], values.tolist()))
    logit = model.parameters[0, 0] + sum(row[0] * value for row, value in terms)
    logit += sum(a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(terms, 2))
    assert model.score(example) == pytest.approx(1 / (1 + math.exp(-logit)))


def test_feature_interactions_learn_xor():
    cases = {b"red cat": 1, b"big dog": 1, b"red dog": 0, b"big cat": 0}
    examples = [(features(text, []), label) for text, label in cases.items()]
    model = FactorisationMachine.untrained(4, 0)
    for example, label in examples * 1500:
        model.learn(example, label, 0.05, 0)
    assert [round(model.score(example)) for example, _ in examples] == list(
        cases.values()
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_scores(spark, sample_dir))
    }
    assert len(scored) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labelled = read_table_rows(sample_dir, "labels")
    held_out = [row for row in labelled if scored[row["doc_id"]]["held_out"]]
    for quality, labels in group_rows(held_out, "quality").items():
        assert (
            np.mean([scored[row["doc_id"]]["predicted"] == quality for row in labels])
            >= 0.9
        )


def test_held_out_labels_are_excluded_from_training(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        jobs.quality_classifier, "fit_quality_model", lambda _, labels_df: labels_df
    )
    training_ids = [row.doc_id for row in jobs.quality_model(spark, tiny_dir).collect()]
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in training_ids
    )


def test_sharded_training_is_deterministic_and_learns_metadata_with_edge_case_rows(
    spark,
):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *((n, generate_prose(n % 3)) for n in range(100, 160)),
        ],
    )
    docs_df = docs_df.withColumn("source", (docs_df.doc_id % 2).cast("string"))
    edge_cases = [(None, 1), (4, None), (2, 0), (2, 1), (999, 1)]
    labels_df = spark.createDataFrame(
        [*edge_cases, *((n, n % 2) for n in range(100, 150))], LABELS_SCHEMA
    )
    config = TrainingConfig(
        max_examples=45, shard_examples=25, passes=2, steps=1500, learning_rate=0.1
    )
    model = fit_quality_model(docs_df, labels_df, ["source"], config)
    retrained_model = fit_quality_model(
        docs_df.repartition(3), labels_df, ["source"], config
    )
    assert (model.machine.parameters == retrained_model.machine.parameters).all()

    filtered_df = filter_by_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    unseen_df = filtered_df.filter("doc_id BETWEEN 150 AND 159").select(
        "doc_id", "score"
    )
    assert_rows(unseen_df, [(n, "extra") for n in range(151, 160, 2)])


def test_empty_training_set_gives_scores_near_half(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    scores = (
        documents(spark, make_edge_case_rows()).select(quality_score(model)).collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        [0.5] * len(make_edge_case_rows()), abs=0.01
    )
    assert filter_by_score(documents(spark, []), model).collect() == []
