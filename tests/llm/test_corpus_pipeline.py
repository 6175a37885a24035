"""Tests that the corpus pipeline applies its stages in sequence."""

import shutil

import pyarrow.parquet as pq

import corpus_pipeline
from shelfprice.sources.storage import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    write_documents,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_table_rows


def write_data_dir(output_dir, rows, labels_dir: str) -> str:
    data_dir = write_documents(output_dir, rows)
    shutil.copyfile(f"{labels_dir}/labels.parquet", output_dir / "labels.parquet")
    return data_dir


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tiny_dir, tmp_path):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(tiny_dir, "documents")
    }
    quality = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(tiny_dir, "labels")
    }
    good_text = max((texts[doc_id] for doc_id in quality if quality[doc_id]), key=len)
    duplicates = [
        (1000, good_text),
        (1000, good_text),
        (1001, good_text.replace(" ", "  ") + " End."),
    ]
    edge_cases = [
        (None if doc_id is None else -abs(doc_id), text)
        for doc_id, text in make_edge_case_rows()
    ]
    data_dir = write_data_dir(
        tmp_path, [*texts.items(), *duplicates, *edge_cases], tiny_dir
    )

    pieces = collect_rows(corpus_pipeline.run(spark, data_dir, tmp_path / "out"))
    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.names == DOCUMENTS_SCHEMA.names for table in tables)
    after_rules, after_classifier, after_dedup = (
        set(table["doc_id"].to_pylist()) for table in tables
    )
    assert (
        after_rules
        >= after_classifier
        > after_dedup
        == {piece["doc_id"] for piece in pieces}
    )
    assert {1000, 1001} <= after_classifier - after_dedup and not {
        -4,
        -5,
        -6,
    } & after_rules
    assert not [doc_id for doc_id in after_classifier if quality.get(doc_id) == 0]
    assert {doc_id for doc_id in after_rules if quality.get(doc_id)} <= after_classifier
    assert sum(piece["piece"] == 0 for piece in pieces) == len(
        set(tables[-1]["text"].to_pylist())
    )


def test_classifier_drops_low_quality_documents(spark, tiny_dir):
    unfiltered_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, unfiltered_df, tiny_dir
    )
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    positive_labels = collect_rows(labels_df.filter("quality = 1"))
    assert len(positive_labels) < labels_df.count()
    assert_rows(labels_df.join(filtered_df, "doc_id", "left_semi"), positive_labels)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, tiny_dir):
    docs_df = input_df = documents(spark, make_edge_case_rows())
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = store(stage(spark, docs_df, tiny_dir))
    assert_rows(
        docs_df.filter("piece = 0").select("doc_id"), [(1,), (2,), (2,), (-7,), (None,)]
    )


def test_empty_input_produces_no_sequences(spark, tiny_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(tmp_path, [], tiny_dir)).collect()
        == []
    )
