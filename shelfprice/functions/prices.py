"""Parse prices and normalise them across bottle sizes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.volumes import STANDARD_BOTTLE_ML

# Inclusive upper bound of each price segment, in colones per standard bottle.
SEGMENT_UPPER_BOUNDS = {
    "económico": 5000,
    "medio": 10000,
    "premium": 15000,
    "super premium": 999999,
}
# Column name for each segment in wide-format tables.
SEGMENT_COLUMNS = dict(
    zip(SEGMENT_UPPER_BOUNDS, ("economico", "medio", "premium", "super_premium"))
)

# Amounts with only thousands separators: 1,234,567 or 2.330 or 1.234.567.
_INTEGER_AMOUNT = r"^(?:[0-9,]*,[0-9]{3}|[0-9]*+\.[0-9]{3}|[0-9]*+\.[0-9]*+\.[0-9.]*+)$"
_ENDS_IN_COMMA_GROUP = r",[0-9]*+$"


def parse_price(text: Column) -> Column:
    """Parse a price in either separator convention: ``₡ 4.120``, ``4.120,50`` or ``4,120.50``.

    Everything but digits and separators is ignored. The last separator is the decimal mark,
    unless the amount looks like grouped thousands. Return null if no valid number remains.
    """
    amount = F.regexp_replace(text, "[^0-9.,]+", "")
    dot, comma = F.lit("."), F.lit(",")
    normalized = (
        F.when(amount.rlike(_INTEGER_AMOUNT), F.replace(F.replace(amount, dot), comma))
        .when(
            amount.rlike(_ENDS_IN_COMMA_GROUP),
            F.replace(F.replace(amount, dot), comma, dot),
        )
        .otherwise(F.replace(amount, comma))
    )
    return normalized.try_cast("double")


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half to even."""
    return F.rint(amount * 100)


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places as NumPy does, so results match analysts' notebooks."""
    return to_cents(amount) / 100


def mean_price(price_col: str, rounded: bool = False) -> Column:
    """Aggregate a column of two-decimal prices to its mean, optionally rounded to cents.

    Whole cents sum without floating-point error, so the mean does not depend on partitioning.
    """
    mean_cents = F.avg(to_cents(F.col(price_col)))
    return (F.rint(mean_cents) if rounded else mean_cents) / 100


def unit_price(price: Column, volume_ml: Column) -> Column:
    """Return the price per standard bottle, or null if the volume is zero."""
    return round_to_cents(F.try_divide(price, volume_ml) * STANDARD_BOTTLE_ML)


def price_segment(
    price: Column, upper_bounds: Mapping[str, float] = SEGMENT_UPPER_BOUNDS
) -> Column:
    """Return a unit price's segment, or null if it is non-positive or above the highest bound."""
    segment = F.when(price <= 0, F.lit(None))
    for label, upper_bound in upper_bounds.items():
        segment = segment.when(price <= upper_bound, label)
    return segment
