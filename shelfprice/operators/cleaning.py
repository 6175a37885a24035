"""Clean and deduplicate raw listings, and normalise their prices to a standard bottle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.errors import require_columns
from shelfprice.functions.coercion import parse_iso_date, to_number
from shelfprice.functions.prices import parse_price, price_segment, unit_price
from shelfprice.functions.text import normalize_text, clean_display_name
from shelfprice.functions.volumes import parse_volume
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.rows import first_per_key, with_costly_columns
from shelfprice.schemas import (
    DERIVED_COLUMNS,
    FINAL_PRICE,
    LIST_PRICE,
    OFFER_PRICE,
    REQUIRED_RAW_COLUMNS,
    SEGMENT,
    UNIT_PRICE,
    VOLUME,
)
from shelfprice.sources.storage import materialize, sized_shuffles, store_dense

# Deduplication key: rows that match on it are duplicates, regardless of day, page or volume.
LISTING_KEY = ("retailer_normalizado", "producto_normalizado", FINAL_PRICE)

VOLUME_TOLERANCE_ML = 0.001


def final_price() -> Column:
    """Return the offer price if it is parseable, otherwise the list price."""
    return F.coalesce(to_number(F.col(OFFER_PRICE)), to_number(F.col(LIST_PRICE)))


def with_prices_and_keys(raw: DataFrame) -> DataFrame:
    """Cast prices and volume to numbers, and add the final price and normalised names."""
    require_columns(raw, REQUIRED_RAW_COLUMNS, "Raw listings")
    typed = with_costly_columns(
        raw,
        {
            **{
                name: to_number(F.col(name))
                for name in (LIST_PRICE, OFFER_PRICE, VOLUME)
            },
            "producto_normalizado": normalize_text(F.col("producto")),
            "retailer_normalizado": normalize_text(F.col("retailer")),
        },
    )
    return typed.withColumn(FINAL_PRICE, F.coalesce(OFFER_PRICE, LIST_PRICE))


def typed_listings(raw: DataFrame) -> DataFrame:
    """Return all rows with parsed numbers, a ``listed_on`` date, final price and matching keys."""
    dated = with_costly_columns(
        raw, {"listed_on": parse_iso_date(F.col("fecha_extraccion"))}
    )
    return with_prices_and_keys(dated).withColumn(
        "categoria_normalizada", normalize_text(F.col("categoria"))
    )


def rejection_reason() -> Column:
    """Return the reason a typed listing fails validation, or null if it is valid."""
    return (
        F.when(F.col("producto_normalizado").isNull(), "no_product")
        .when(F.col(FINAL_PRICE).isNull(), "no_price")
        .when(F.col(VOLUME).isNull(), "no_volume")
        .when(F.col(FINAL_PRICE) <= 0, "price_not_positive")
    )


def get_valid_listings(raw: DataFrame) -> DataFrame:
    """Return typed listings with a product, a volume and a positive price, including duplicates."""
    return with_prices_and_keys(raw).filter(rejection_reason().isNull())


def with_unit_price(typed: DataFrame) -> DataFrame:
    """Add the price per standard bottle and its segment."""
    priced = typed.withColumn(UNIT_PRICE, unit_price(F.col(FINAL_PRICE), F.col(VOLUME)))
    return priced.withColumn(SEGMENT, price_segment(F.col(UNIT_PRICE)))


def clean_listings(
    raw: DataFrame,
    order_by: Sequence[str] = ("row_seq",),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the first valid row of each listing and add its unit price and segment.

    ``order_by`` determines which row is first. If ``partition_by`` is given (e.g. the day), rows
    are deduplicated separately within each group. All input columns are preserved.
    Input too large for the session's shuffle partitions is cleaned eagerly with more partitions
    and materialized. Nothing is materialized inside the caller's own ``sized_shuffles`` context.
    """
    deduplicated = first_per_key(
        get_valid_listings(raw), [*partition_by, *LISTING_KEY], order_by
    )
    input_columns = [name for name in raw.columns if name not in DERIVED_COLUMNS]
    clean = with_unit_price(deduplicated).select(*input_columns, *DERIVED_COLUMNS)
    with sized_shuffles(raw) as partitions_increased:
        return store_dense(clean) if partitions_increased else clean


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by cleaning, with their original values and a ``reason``.

    For duplicates, ``kept_row_seq`` identifies the row that was retained.
    """
    typed = with_prices_and_keys(raw.withColumn("original", F.struct(*raw.columns)))
    # A struct key makes the join null-safe for missing retailers. The hash speeds up sorting.
    join_keys = {
        "listing_hash": F.xxhash64(*LISTING_KEY),
        "listing": F.struct(*LISTING_KEY),
    }
    reason = rejection_reason().alias("reason")
    validated = materialize(
        typed.withColumns(join_keys).select("original.*", reason, *join_keys)
    )
    valid = validated.filter(F.col("reason").isNull())
    first_rows = valid.groupBy(*join_keys).agg(F.min("row_seq").alias("kept_row_seq"))
    duplicates = (
        salted_join(valid, first_rows, list(join_keys))
        .filter(F.col("row_seq") != F.col("kept_row_seq"))
        .withColumn("reason", F.lit("duplicate"))
    )
    invalid = validated.filter(F.col("reason").isNotNull())
    rejected = duplicates.unionByName(invalid, allowMissingColumns=True)
    return rejected.select(*raw.columns, "reason", "kept_row_seq")


def classify_raw_records(
    raw: DataFrame, clean: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all raw rows, typed, with an ``outcome``: "clean", "duplicate" or a rejection reason.

    ``clean`` is the result of cleaning ``raw``, and the ``keys`` columns uniquely identify a row.
    """
    retained = clean.select(*keys, F.lit("clean").alias("outcome"))
    # Validate before the join to avoid shuffling the columns that validation reads.
    validated = with_prices_and_keys(raw).withColumn("_defect", rejection_reason())
    outcome = F.coalesce("outcome", "_defect", F.lit("duplicate"))
    return (
        validated.join(retained, list(keys), "left")
        .withColumn("outcome", outcome)
        .drop("_defect")
    )


def find_recoverable_listings(raw: DataFrame) -> DataFrame:
    """Return rows rejected for an unparseable price or volume that the page parsers can recover.

    Feeds deliver prices such as ``₡5.990``, and omit volumes given in the product name.
    """
    stated_columns = {
        "stated_price": final_price(),
        "stated_ml": to_number(F.col(VOLUME)),
    }
    unparseable = with_costly_columns(
        raw.filter(F.col("producto").isNotNull()), stated_columns
    ).filter("stated_price IS NULL OR stated_ml IS NULL")
    parsed_prices = [parse_price(F.col(name)) for name in (OFFER_PRICE, LIST_PRICE)]
    repaired_fields = [
        F.when(F.col(f"stated_{name}").isNull(), name) for name in ("price", "ml")
    ]
    repaired = with_costly_columns(
        unparseable,
        {
            "repaired": F.concat_ws(",", *repaired_fields),
            FINAL_PRICE: F.coalesce("stated_price", *parsed_prices),
            VOLUME: F.coalesce(
                "stated_ml", parse_volume(clean_display_name(F.col("producto")))
            ),
        },
    ).select("row_seq", "retailer", "producto", "repaired", FINAL_PRICE, VOLUME)
    return with_unit_price(repaired).filter(F.col(SEGMENT).isNotNull())


def validate_volumes(raw: DataFrame) -> DataFrame:
    """Parse the volume from each product name and flag mismatches with the stated volume."""
    products = raw.filter(F.col("producto").isNotNull()).select(
        "row_seq", VOLUME, clean_display_name(F.col("producto")).alias("tidy_name")
    )
    difference = F.abs(to_number(F.col(VOLUME)) - F.col("ml"))
    return (
        products.withColumn("ml", parse_volume(F.col("tidy_name")))
        .withColumn("disagrees", difference > VOLUME_TOLERANCE_ML)
        .drop(VOLUME)
    )
