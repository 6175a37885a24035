"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.calendar import month_start
from shelfprice.functions.text import normalize_text
from shelfprice.operators.quality import clean_metrics, gather_metrics, raw_metrics
from shelfprice.scaling.rows import with_costly_columns
from shelfprice.schemas import UNIT_PRICE

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.001

APPROX_PRICE_QUANTILES = {"p05": 0.05, "p50": 0.50, "p95": 0.95}


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, since the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def _approx_quantiles(column: str, probabilities: float | list[float]) -> Column:
    return F.percentile_approx(column, probabilities, round(1 / RANK_ERROR))


def quality_metrics(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Compute quality metrics in one pass per table, approximating median and distinct counts."""
    approx_metrics = [
        F.hll_sketch_estimate(_distinct_sketch("retailer")).alias("retailers"),
        F.hll_sketch_estimate(_distinct_sketch("categoria")).alias("categorias"),
        _approx_quantiles(UNIT_PRICE, 0.5).alias("precio_mediana_750ml"),
    ]
    return gather_metrics(
        raw.agg(*raw_metrics()), clean.agg(*clean_metrics(), *approx_metrics)
    )


def estimate_retailer_price_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each retailer's unit prices."""
    quantiles = _approx_quantiles("unit_price", list(APPROX_PRICE_QUANTILES.values()))
    return daily.groupBy("retailer").agg(
        F.count("*").alias("observations"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(APPROX_PRICE_QUANTILES)
        ),
    )


def build_product_sketches(daily: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct products per category and month."""
    return daily.groupBy("category", month_start("price_day")).agg(
        F.count("*").alias("observations"), _distinct_sketch("product").alias("sketch")
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct product counts per category from the sketches."""
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return sketches.withColumns(
        {
            "products": F.hll_sketch_estimate("sketch"),
            "products_to_date": F.hll_sketch_estimate(cumulative),
        }
    ).drop("sketch")


def find_frequent_products(raw: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return product names found in at least ``1 / inverse_support`` of the rows with a name.

    A heavy-hitters pass selects at most ``2 * inverse_support`` candidates. Only those are counted,
    so the long tail of names is never shuffled.
    """
    names = with_costly_columns(raw, {"name": normalize_text(F.col("producto"))})
    names = names.select("name").filter(F.col("name") != "")
    frequent_items = names.freqItems(["name"], support=1 / (2 * inverse_support))
    candidates = frequent_items.select(F.explode("name_freqItems").alias("product"))
    counts = (
        names.join(F.broadcast(candidates), F.col("name") == F.col("product"), "left")
        .groupBy("product")
        .agg(F.count("*").alias("listings"))
    )
    all_counts = F.collect_list(F.struct("product", "listings"))
    totals = counts.agg(F.sum("listings").alias("total"), all_counts.alias("all"))
    return (
        totals.select("total", F.inline("all"))
        .filter(
            F.col("product").isNotNull()
            & (F.col("listings") * inverse_support >= F.col("total"))
        )
        .drop("total")
    )
