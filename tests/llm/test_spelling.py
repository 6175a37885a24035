"""Tests comparing spelling groups with an all-pairs reference, using synthetic words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import spelling
from tests.llm.slow_models import build_expected_spellings
from tests.llm.support import documents, make_edge_case_rows
from tests.support.compare import assert_rows, collect_rows


def generate_similar_words(count: int) -> list[str]:
    """Generate words from a small alphabet so most have many neighbours and repeated letters."""
    rng = random.Random(5)
    words = ("".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(count))
    return list(dict.fromkeys(words))


@pytest.mark.parametrize("bytes_at_once", [spelling._BYTES_AT_ONCE, 40])
def test_trie_node_ids_are_unique_and_consistent_across_slices(
    spark, as_if_large, monkeypatch, bytes_at_once
):
    monkeypatch.setattr(spelling, "_BYTES_AT_ONCE", bytes_at_once)
    words = [
        *generate_similar_words(60),
        *(f"a long stem {word} and end" for word in generate_similar_words(200)),
    ]
    nodes_df = spelling.build_trie_nodes(
        spark.createDataFrame(enumerate(words), "id long, word string")
    )
    path_ids = {
        ((side, path[:depth]), node_id)
        for row in collect_rows(nodes_df)
        for side, path in [
            ("prefixes", words[row["id"]]),
            ("suffixes", words[row["id"]][::-1]),
        ]
        for depth, node_id in zip(range(len(path) + 1), row[side], strict=True)
    }
    assert (
        len(path_ids)
        == len(dict(path_ids))
        == len(set(dict(path_ids).values()))
        > 2 * len(words)
    )


def test_groups_match_all_pairs_reference(spark, as_if_large):
    rng, stem = random.Random(2), "xyz" * 1500
    words = [
        *generate_similar_words(700),
        f"{stem}a{stem}",
        f"{stem}b{stem}",
        stem + stem,
        f"q{stem}q",
    ]
    counts = {word: rng.choice([1, 2, 3, 4, 8, 16, 40, 80]) for word in words}
    rows = [
        *counts.items(),
        (words[0], 5),
        (None, 9),
        ("", 9),
        ("zzz", None),
        ("zzzz", 0),
    ]
    counts[words[0]] += 5
    counts_df = spark.createDataFrame(rows, "word string, n long")
    counts_df = counts_df.withColumns(
        dict.fromkeys(["id", "form", "root"], F.lit("extra"))
    )
    expected = build_expected_spellings(counts)
    assert any(row["form"] and row["root"] != row["form"] for row in expected)
    assert_rows(spelling.group_spellings(counts_df), expected)


def test_finds_spelling_variants_in_example_corpus(spark):
    text = (
        "Colour " * 12
        + "color, " * 6
        + "colon " * 3
        + "CÉLON " * 3
        + "dolor " * 2
        + "colo " * 9
    )
    assert_rows(
        spelling.find_spelling_variants(documents(spark, [(1, text), (None, None)])),
        [
            ("colour", None, "colour", 12, 1, None),
            ("color", "colour", "colour", 6, 2, 12),
            ("colon", "color", "colour", 3, 2, 6),
            ("cÉlon", None, "cÉlon", 3, 1, None),
        ],
    )


def test_counts_all_words_in_edge_case_rows(spark):
    texts = [text.replace("東京 😀", "") for _, text in make_edge_case_rows() if text]
    expected = Counter(word.strip(".,") for text in texts for word in text.split())
    words_df = spelling.extract_word_occurrences(
        documents(spark, make_edge_case_rows())
    )
    assert_rows(spelling.count_words(words_df, 1, 1), expected.items())


def test_handles_empty_input_and_rejects_ratio_allowing_cycles(spark):
    assert collect_rows(spelling.find_spelling_variants(documents(spark, []))) == []
    with pytest.raises(ValueError, match="above 1"):
        spelling.group_spellings(documents(spark, []), ratio=1)
