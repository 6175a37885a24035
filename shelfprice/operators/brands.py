"""Extract the brands declared in retailer pages and match them to product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions import jsonld, markup
from shelfprice.functions.text import tokenize_name, normalize_text
from shelfprice.operators.names import find_phrases
from shelfprice.operators.pages import is_successful_response
from shelfprice.sources.storage import store


def extract_declared_brands(captures: DataFrame) -> DataFrame:
    """Return the distinct normalised ``brand`` values found in JSON-LD product data."""
    raw_brands = jsonld.find_brands(markup.extract_jsonld_bodies(F.col("html")))
    # Unlike explode_outer, explode would add a filter on the array and parse each page twice.
    texts = (
        captures.filter(is_successful_response())
        .select(F.explode_outer(raw_brands).alias("text"))
        .distinct()
    )
    brand = F.array_join(tokenize_name(normalize_text(F.col("text"))), " ").alias(
        "brand"
    )
    return texts.select(brand).filter("brand != ''").distinct()


def tag_brands(daily_prices: DataFrame, brands: DataFrame) -> DataFrame:
    """Tag each product with its best brand match and the number of distinct brands in its name.

    The best match is the longest, with ties broken by earliest position.
    """
    products = daily_prices.select("product").distinct()
    with_ids = products.withColumn("name_id", F.monotonically_increasing_id())
    names = store(with_ids.withColumn("words", tokenize_name(F.col("product"))))
    matches = find_phrases(names, brands.select(F.col("brand").alias("phrase")))
    best_matches = matches.groupBy("name_id").agg(
        F.min_by("phrase", F.struct(-F.col("length"), "position")).alias("brand"),
        F.count_distinct("phrase").alias("fitting_brands"),
    )
    tagged = names.join(best_matches, "name_id", "left").select(
        "product", "brand", "fitting_brands"
    )
    return tagged.fillna(0, "fitting_brands")
