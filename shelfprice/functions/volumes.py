"""Parse bottle and multipack sizes from cleaned product names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.text import WORD_CHARACTER, clean_display_name

STANDARD_BOTTLE_ML = 750.0

# A full digit sequence; the lookbehind prevents a match from starting mid-number.
_DIGITS = "[0-9](?<![0-9]{2})[0-9]*+"
_QUANTITY = f"({_DIGITS}(?:[.,][0-9]++)?)"
# Retailer size formats: "6 Unidades / 750 mL" (case-insensitive), or "1,5 L" with a listed unit.
MULTIPACK = (
    f"({_DIGITS}) ?(?iu:Unidades) ?/ ?{_QUANTITY} ?((?i:ml|l))(?!{WORD_CHARACTER})"
)
CONTAINER = f"{_QUANTITY} ?(ml|mL|ML|l|L|litro|litros)(?!{WORD_CHARACTER})"


def _is_multipack(name: Column) -> Column:
    return name.contains("/") & name.rlike(MULTIPACK)


def parse_volume(name: Column) -> Column:
    """Return the total volume in ml, defaulting to a standard bottle if the name has no size.

    Unlike in prices, a dot or comma in a volume is always a decimal mark.
    """
    pack = F.regexp_extract(name, MULTIPACK, 0)
    container = F.regexp_extract(name, CONTAINER, 0)
    size = F.when(_is_multipack(name), pack).otherwise(container)
    size = F.lower(F.replace(size, F.lit(","), F.lit(".")))
    bottle_count = F.regexp_extract(size, "^([0-9]++)[^/]*+/", 1).try_cast("double")
    quantity = F.regexp_extract(size, "([0-9.]++)[^0-9]*+$", 1).try_cast("double")
    bottle_ml = quantity * F.when(size.endswith("ml"), 1).otherwise(1000)
    return F.coalesce(bottle_count, F.lit(1)) * F.coalesce(
        bottle_ml, F.lit(STANDARD_BOTTLE_ML)
    )


def name_stem(name: Column) -> Column:
    """Return the part of the name before the size, which is shared by all formats of a wine."""
    pack_parts = F.split(name, MULTIPACK, 2)
    container_parts = F.split(name, CONTAINER, 2)
    return clean_display_name(
        F.when(_is_multipack(name), pack_parts).otherwise(container_parts)[0]
    )
