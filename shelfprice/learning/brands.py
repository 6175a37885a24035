"""Infer brands from product names without a reference list.

After removing product type words, most names follow the pattern *brand, product line, description*,
as in "Viña Alba | Cumbre | Malbec Reserva". A product line belongs to one brand, so it nearly always
follows the same word, whereas a grape variety follows many different lines. This identifies the
product line, and the words before it are taken as the brand.

Word order varies by retailer, so this only generates candidate brands. Each name is then assigned
the candidate with the highest support that appears anywhere in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import strip_accents
from shelfprice.operators.names import (
    WINE_STYLES,
    find_phrases,
    mean_of_totals,
    aggregate_price_totals,
)
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.rows import first_per_key
from shelfprice.sources.storage import store

PRODUCT_TYPE_WORDS = ("vino", "sangria", *WINE_STYLES)
# Minimum share of a word's occurrences that must follow the same word to form a collocation.
TIED_SHARE = 0.6
# Maximum edit distance when matching the preceding word, to tolerate typos.
MAX_NEIGHBOUR_EDITS = 2

# "altos de" and "alba & hijos" count as one word each.
_WORD = r"[a-z]++(?: del?\b| & [a-z]++)?"
# Menu text such as "Vinos Ordenar por precio", which extraction can mistake for a name's prefix.
_LEADING_MENU = r"^vinos\b.*?\bvino\b"


def _words(name: Column) -> Column:
    cleaned = F.regexp_replace(strip_accents(name), _LEADING_MENU, "")
    words = F.regexp_extract_all(cleaned, F.lit(_WORD), 0)
    return F.filter(words, lambda word: ~word.isin(*PRODUCT_TYPE_WORDS))


def _mode_by_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each key's mode (``output_col``), its ``share`` and the row count (``names``)."""
    counts = df.groupBy(key_col, value_col).agg(F.count("*").alias("rows"))
    return counts.groupBy(key_col).agg(
        F.min_by(value_col, F.struct(-F.col("rows"), value_col)).alias(output_col),
        (F.max("rows") / F.sum("rows")).alias("share"),
        F.sum("rows").alias("names"),
    )


def infer_product_brands(products: DataFrame) -> DataFrame:
    """Infer the ``brand`` of each distinct normalised ``product``, omitting unmatched products."""
    words = F.col("words")
    position = F.col("position")
    names = products.select("product", _words(F.col("product")).alias("words"))
    names = store(names.withColumn("name_id", F.monotonically_increasing_id()))
    tokens = names.select(
        "name_id", words, F.posexplode(words).alias("position", "word")
    )
    tokens = tokens.withColumn(
        "follows", F.coalesce(F.get(words, position - 1), F.lit(""))
    )
    predecessors = _mode_by_key(tokens, "word", "follows", "usually_follows")

    # The product line is the last word in the name's leading run of collocated words.
    matches_predecessor = (
        F.levenshtein("follows", "usually_follows", MAX_NEIGHBOUR_EDITS) >= 0
    )
    is_collocated = (F.col("share") >= TIED_SHARE) & matches_predecessor
    prefix_length = F.coalesce(
        F.min(F.when(~is_collocated, position)), F.max(position) + 1
    )
    product_lines = salted_join(tokens.drop("words"), predecessors, ["word"]).groupBy(
        "name_id"
    )
    product_lines = product_lines.agg((prefix_length - 1).alias("position")).filter(
        position >= 0
    )
    brand_prefix = F.array_join(F.slice(words, 1, F.greatest(position, F.lit(1))), " ")
    candidates = names.join(product_lines, "name_id").select(
        "product", F.get(words, position).alias("line"), brand_prefix.alias("reading")
    )

    # Use each product line's most frequent candidate to override misspelt brands.
    brands_by_line = _mode_by_key(candidates, "line", "reading", "phrase")
    brands = store(
        brands_by_line.groupBy("phrase").agg(F.sum("names").alias("support"))
    )
    match_order = [F.desc("support"), "length", "position"]
    names = names.withColumn("words", F.split(F.array_join(words, " "), " "))
    best_matches = first_per_key(find_phrases(names, brands), ["name_id"], match_order)
    return best_matches.join(names, "name_id").select(
        "product", F.col("phrase").alias("brand")
    )


def compute_brand_shares(daily_prices: DataFrame) -> DataFrame:
    """Compute each brand's share of daily observations and price level relative to the market."""
    item_totals = store(aggregate_price_totals(daily_prices, "retailer", "product"))
    branded = salted_join(
        item_totals,
        infer_product_brands(item_totals.select("product").distinct()),
        ["product"],
    )
    report = branded.groupBy("brand").agg(
        F.count_distinct("product").alias("products"),
        F.count_distinct("retailer").alias("retailers"),
        F.sum("rows").alias("observations"),
        mean_of_totals(),
    )
    total_rows, market_price = item_totals.agg(F.sum("rows"), mean_of_totals()).first()
    return report.withColumns(
        {
            "shelf_share": F.col("observations") / F.lit(total_rows).cast("double"),
            "price_level": F.col("mean_unit_price")
            / F.lit(market_price).cast("double"),
        }
    )
