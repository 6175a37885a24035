"""Extract attributes from product names and fuzzy-match names that refer to the same wine.

Retailers share no product IDs, so matching relies on names alone.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import to_cents
from shelfprice.functions.text import extract_name_terms, tokenize_name, trigrams
from shelfprice.scaling import similarity
from shelfprice.scaling.components import find_component_roots
from shelfprice.scaling.joins import (
    HotKeys,
    bloom_filter_slot,
    apply_bloom_filter,
    salted_join,
)
from shelfprice.sources.storage import materialize, store

# Red, white, rosé and sparkling.
WINE_STYLES = ("tinto", "blanco", "rosado", "espumoso")
OTHER_STYLE = "otro"

WORD_SIMILARITY_THRESHOLD = Fraction(4, 5)
TRIGRAM_SIMILARITY_THRESHOLD = Fraction(17, 20)


def aggregate_price_totals(daily: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate row counts and unit prices in cents, so names are tokenized once per group."""
    totals = [
        F.count("*").alias("rows"),
        F.sum(to_cents(F.col("unit_price"))).alias("cents"),
    ]
    return daily.groupBy(*keys).agg(*totals)


def mean_of_totals() -> Column:
    """Return the aggregate expression for mean unit price over ``aggregate_price_totals`` rows."""
    return (F.sum("cents") / F.sum("rows") / 100).alias("mean_unit_price")


def wine_style(text: Column) -> Column:
    """Return the first wine style in normalized text, or null if there is none."""
    return F.get(F.filter(tokenize_name(text), lambda word: word.isin(*WINE_STYLES)), 0)


def summarize_wine_styles(daily: DataFrame) -> DataFrame:
    """Summarize wines by retailer and style, taking the style from the name, else the category."""
    name_style = F.col("named")
    category_style = F.col("filed")
    with_styles = aggregate_price_totals(
        daily, "retailer", "product", "category"
    ).withColumns(
        {"named": wine_style(F.col("product")), "filed": wine_style(F.col("category"))}
    )
    style = F.coalesce(name_style, category_style, F.lit(OTHER_STYLE)).alias(
        "wine_style"
    )
    return with_styles.groupBy("retailer", style).agg(
        F.sum("rows").alias("observations"),
        F.count_distinct("product").alias("products"),
        mean_of_totals(),
        F.sum(F.when(name_style != category_style, F.col("rows")).otherwise(0)).alias(
            "misfiled"
        ),
    )


def compute_name_term_prices(daily: DataFrame, min_products: int = 5) -> DataFrame:
    """Compute coverage and mean price per unigram and bigram in at least ``min_products`` names."""
    items = store(aggregate_price_totals(daily, "retailer", "product"))
    term = F.explode(extract_name_terms(F.col("product"))).alias("term")
    totals = [F.sum(name).alias(name) for name in ("rows", "cents")]
    # One row per product avoids a distinct count, so names need not be shuffled with each term.
    product_terms = items.groupBy("product").agg(*totals).select(term, "rows", "cents")
    term_prices = product_terms.groupBy("term").agg(
        F.count("*").alias("products"), mean_of_totals()
    )
    retailers_by_term = items.select(term, "retailer").groupBy("term")
    retailer_counts = retailers_by_term.agg(
        F.count_distinct("retailer").alias("retailers")
    )
    frequent_terms = term_prices.filter(F.col("products") >= min_products)
    return frequent_terms.join(retailer_counts, "term").select(
        "term", "products", "retailers", "mean_unit_price"
    )


def find_phrases(names: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find exact matches of each ``phrase`` in the ``words`` of each ``name_id``.

    Adds ``name_id`` and the ``position`` and ``length`` in words to ``phrases``. N-grams are
    generated and Bloom-filtered map-side, so only candidate matches are shuffled, without the
    full name. Both inputs should be stored tables.
    """
    phrase_words = F.split("phrase", " ")
    position = F.col("position")
    length = F.col("length")
    by_first_word = phrases.groupBy(bloom_filter_slot(phrase_words[0]).alias("slot"))
    phrase_lengths = by_first_word.agg(
        F.collect_set(F.size(phrase_words)).alias("lengths")
    )
    ngram = F.array_join(F.slice("words", position + 1, length), " ").alias("phrase")
    ngrams = (
        names.select(
            "name_id", "words", F.posexplode("words").alias("position", "word")
        )
        .join(F.broadcast(phrase_lengths), bloom_filter_slot("word") == F.col("slot"))
        .withColumn("length", F.explode("lengths"))
        .filter(position + length <= F.size("words"))
        .select("name_id", position, length, ngram)
    )
    return salted_join(
        store(apply_bloom_filter(ngrams, phrases, "phrase")), phrases, ["phrase"]
    )


def _get_names_with_word_sets(daily: DataFrame) -> DataFrame:
    """Return each product with its row count and an ``id`` built from its sorted distinct words."""
    words = F.array_sort(F.array_distinct(tokenize_name(F.col("product"))))
    products = daily.groupBy("product").agg(F.count("*").alias("rows"))
    return materialize(products.withColumn("id", F.array_join(words, " ")))


def _get_distinct_word_sets(names: DataFrame) -> DataFrame:
    """Deduplicate word sets so that names with the same words are compared only once."""
    word_sets = names.filter(F.col("id") != "").select("id").distinct()
    return word_sets.withColumn("members", F.split("id", " "))


def find_similar_product_names(
    daily: DataFrame, threshold: Fraction = WORD_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all pairs of names whose word set similarity is at least ``threshold``."""
    names = (
        _get_names_with_word_sets(daily)
        .filter(F.col("id") != "")
        .select("id", "product")
    )
    duplicate_word_sets = names.groupBy("id").count().filter(F.col("count") > 1)
    exact_matches = duplicate_word_sets.select(
        F.col("id").alias("id_a"),
        F.col("id").alias("id_b"),
        F.size(F.split("id", " ")).alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = similarity.find_similar_small_sets(
        _get_distinct_word_sets(names), threshold
    ).unionByName(exact_matches)

    hot_keys = HotKeys(names, ["id"], F.pow(F.count("*"), 2))
    for side in ("a", "b"):
        spellings = names.withColumnRenamed("product", f"name_{side}")
        pairs = hot_keys.join(
            spellings, pairs.withColumn("id", F.col(f"id_{side}"))
        ).drop("id")
    return pairs.filter("id_a != id_b OR name_a < name_b").select(
        F.least("name_a", "name_b").alias("product_a"),
        F.greatest("name_a", "name_b").alias("product_b"),
        F.col("shared").alias("shared_words"),
        "similarity",
    )


def cluster_product_names(
    daily: DataFrame, threshold: Fraction = WORD_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Map each name to the most frequent name in its connected component of similar names."""
    names = _get_names_with_word_sets(daily)
    # Each word set is shuffled once per blocking key and has many, so use a compact numeric ID.
    word_sets = store(
        _get_distinct_word_sets(names).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    edges = similarity.find_spanning_pairs(
        word_sets.select(F.col("number").alias("id"), "members"), threshold
    )
    components = word_sets.join(
        find_component_roots(edges).withColumnRenamed("id", "number"), "number", "left"
    )
    roots = components.select(
        "id", F.coalesce("root", "number").cast("string").alias("root")
    )
    # A name with no tokens is its own cluster. It has no digits, so cannot collide with a root ID.
    cluster = F.coalesce("root", "product")
    names_with_roots = salted_join(names, roots, ["id"], "left")
    members = materialize(
        names_with_roots.select("product", "rows", cluster.alias("cluster"))
    )
    clusters = members.groupBy("cluster").agg(
        F.min_by("product", F.struct(-F.col("rows"), "product")).alias(
            "canonical_product"
        ),
        F.count("*").alias("cluster_size"),
    )
    mapping = salted_join(members, clusters, ["cluster"])
    return mapping.select("product", "canonical_product", "cluster_size")


def find_misspelt_names(
    daily: DataFrame, threshold: Fraction = TRIGRAM_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find name pairs with trigram similarity of at least ``threshold``. MinHash may miss a few."""
    names = daily.select(F.col("product").alias("id")).distinct()
    trigram_sets = names.withColumn("members", trigrams(F.col("id")))
    pairs = similarity.find_similar_sets_minhash(trigram_sets, threshold)
    return pairs.select(
        F.least("id_a", "id_b").alias("product_a"),
        F.greatest("id_a", "id_b").alias("product_b"),
        "similarity",
    )
