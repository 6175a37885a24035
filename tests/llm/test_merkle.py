"""Tests comparing the Merkle manifest with reference trees built one node at a time."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import merkle
from tests.llm.slow_models import build_expected_manifest, sha256_hex
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
)
from tests.support.compare import assert_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "source", "leaf", "subroot", "root", "proof")


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def make_corpus(source_sizes: dict) -> list[dict]:
    return [
        {
            "doc_id": 7 - index,
            "source": source,
            "text": f"{source}\n{index}",
            "lang": "en",
        }
        for source, size in source_sizes.items()
        for index in range(size)
    ]


def assert_manifest(manifest_df, expected):
    actual = collect_rows(merkle.with_verification_results(manifest_df, "leaf"))
    assert all(row["verified"] for row in actual)
    actual, expected = (
        sorted(([row[name] for name in RESULT_COLUMNS] for row in rows), key=repr)
        for rows in (actual, expected)
    )
    assert actual == expected


@pytest.mark.parametrize(("arity", "block_rows"), [(3, 9), (2, 16), (4, 4096)])
def test_manifest_matches_reference_across_tree_and_block_sizes(
    spark, as_if_large, arity, block_rows
):
    # The last two sources would sort in the opposite order in UTF-16.
    sizes = {
        None: 1,
        "": 2,
        "a": 3,
        "B": 4,
        "b": 9,
        "c": 10,
        "d": 27,
        "é": 28,
        "～": 82,
        "😀": 17,
    }
    leaves_df = table(spark, make_corpus(sizes)).withColumn("leaf", merkle.leaf_hash())
    manifest_df = merkle.with_proofs(leaves_df, arity, block_rows)
    assert_manifest(manifest_df, build_expected_manifest(make_corpus(sizes), arity))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    extra_columns = dict.fromkeys(
        ["node", "tree", "block", "position", "proof", "steps"], F.lit("extra")
    )
    leaves_df = documents(spark, make_edge_case_rows()).withColumns(
        {**extra_columns, "leaf": merkle.leaf_hash()}
    )
    manifest_df = merkle.with_proofs(leaves_df)
    rows = [
        {"doc_id": doc_id, "text": text, "source": None}
        for doc_id, text in make_edge_case_rows()
    ]
    assert_manifest(manifest_df, build_expected_manifest(rows))
    assert set(manifest_df.columns) >= {*CONFLICTING_COLUMNS, *extra_columns}


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (row,) = build_expected_manifest(make_corpus({"a": 1}))
    manifest_df = merkle.build_manifest(table(spark, make_corpus({"a": 1})))
    assert_rows(
        manifest_df.select("root", merkle.proof_digest()), [(row["leaf"], sha256_hex())]
    )
    assert collect_rows(merkle.build_manifest(documents(spark, []))) == []


def test_leaf_hash_encodes_field_boundaries_unambiguously(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("-", None), ("é", "1:")]
    hashes_df = spark.createDataFrame(pairs, "a string, b string").select(
        merkle.leaf_hash(["a", "b"])
    )
    length_prefixed = ["2:ab1:c", "1:a2:bc", "0:-", "-0:", "1:--", "2:é2:1:"]
    assert_rows(hashes_df, [(sha256_hex(text),) for text in length_prefixed])


def test_only_unchanged_documents_verify_even_with_forged_manifest(spark, tmp_path):
    rows = make_corpus({"a": 5, "b": 2})
    merkle.build_manifest(table(spark, rows)).write.parquet(f"{tmp_path}/manifest")
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    root = build_expected_manifest(rows)[0]["root"]
    tampered_rows = [
        rows[1] | {"text": "other"},
        rows[2] | {"lang": None},
        rows[3] | {"doc_id": 99},
    ]
    forged_df = table(spark, tampered_rows).select(
        "doc_id", "source", merkle.leaf_hash().alias("leaf")
    )
    forged_df = forged_df.join(
        manifest_df.drop("leaf"), ["doc_id", "source"]
    ).unionByName(manifest_df)
    result_df = merkle.verify_documents(
        table(spark, [rows[0], rows[0], *tampered_rows]), forged_df, root
    )
    assert_rows(result_df, [(7, True), (7, True), (6, False), (5, False), (99, False)])


def test_diff_manifests_reports_changed_documents(spark):
    def make_manifest(rows):
        records = [
            (row["doc_id"], row["leaf"], row["subroot"], "extra")
            for row in build_expected_manifest(rows)
        ]
        return spark.createDataFrame(
            records, "doc_id long, leaf string, subroot string, net string"
        )

    def doc(doc_id, source="a", text="same"):
        return {"doc_id": doc_id, "source": source, "text": text}

    unchanged = [
        doc(1),
        doc(2),
        *(doc(doc_id, "untouched") for doc_id in range(100, 130)),
    ]
    before_df = make_manifest(
        [*unchanged, doc(3), doc(4), doc(5), doc(6, None), doc(6, None), doc(None)]
    )
    after_df = make_manifest(
        [
            *unchanged,
            doc(2),
            doc(3, text=None),
            doc(4, "b"),
            doc(7, "c"),
            doc(None, "c"),
        ]
    )
    assert_rows(
        merkle.diff_manifests(before_df, after_df),
        [
            *((doc_id, "added", 1, 0) for doc_id in (2, 7)),
            *((doc_id, "altered", 1, 1) for doc_id in (3, 4, None)),
            (5, "removed", 0, 1),
            (6, "removed", 0, 2),
        ],
    )
    assert_rows(merkle.diff_manifests(before_df, before_df), [])
    initial_diff_df = merkle.diff_manifests(before_df.limit(0), after_df)
    assert_rows(
        initial_diff_df.groupBy("change").sum("rows_gained"),
        [("added", after_df.count())],
    )
