"""Test name similarity and clustering against a brute-force pairwise comparison."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

from shelfprice.plans import market
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import sql_rows


def words(name):
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )
    return set(re.findall("[a-z]+|[0-9]+", unaccented))


def trigrams(name):
    return {name[start : start + 3] for start in range(len(name) - 2)}


def count_product_names(data_dir):
    return Counter(row["product"] for row in sql_rows(data_dir, "daily_prices"))


def brute_force_similar_pairs(data_dir, tokenize, threshold):
    tokens = {
        name: tokenize(name)
        for name in sorted(count_product_names(data_dir))
        if tokenize(name)
    }
    return [
        (a, b, len(tokens[a] & tokens[b]), similarity)
        for a, b in combinations(tokens, 2)
        if (similarity := len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b]))
        >= threshold
    ]


def test_similar_product_names(spark, data_dir):
    assert_rows(
        market.similar_product_names(spark, data_dir),
        brute_force_similar_pairs(data_dir, words, 0.8),
    )


def test_product_clusters(spark, data_dir):
    name_counts = count_product_names(data_dir)
    clusters = {name: {name} for name in name_counts}
    for a, b, *_ in brute_force_similar_pairs(data_dir, words, 0.8):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert_rows(market.product_clusters(spark, data_dir), expected)


def test_misspelt_names(spark, data_dir):
    expected = {
        (a, b, similarity)
        for a, b, _, similarity in brute_force_similar_pairs(data_dir, trigrams, 0.85)
    }
    actual = [
        tuple(row.values())
        for row in collect_rows(market.approx_misspelt_names(spark, data_dir))
    ]
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
