"""Schema inference and type conversion for rows whose field names and types are unknown.

Input rows hold string values in a ``fields`` map. Types are inferred from all rows in a single
aggregation. No value is dropped: values that fail to parse as their column's type go to
``misfits``, and fields beyond the column limit are stored as typed variants in ``other_fields``.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.coercion import to_midnight_day, to_number, to_whole_number
from shelfprice.scaling.joins import salted_join

# Candidate types and their parsers, narrowest first. Fields that match none fall back to string.
TYPE_PARSERS = {"bigint": to_whole_number, "double": to_number, "date": to_midnight_day}
VALUE_COLUMNS = {
    "bigint": "whole_value",
    "double": "number_value",
    "date": "date_value",
    "string": "text_value",
}
MIN_TYPE_MATCH_PERCENT = 90
MAX_COLUMNS = 100

_VARIANT_MAP_TYPE = "map<string, variant>"


class FieldColumn(NamedTuple):
    """A field mapped to a dedicated column."""

    field_name: str
    column_type: str
    column_name: str


def infer_field_types(
    df: DataFrame, min_match_percent: int = MIN_TYPE_MATCH_PERCENT
) -> DataFrame:
    """Return each ``field_name`` with its non-null count (``texts``) and inferred ``column_type``.

    Picks the narrowest type that parses at least ``min_match_percent`` of the values. Integers widen
    to doubles once fractions are common, but an occasional "N/D" does not make the field a string.
    """
    exploded_df = df.select(F.explode("fields").alias("field_name", "text"))
    threshold = F.greatest(min_match_percent * F.count("text"), F.lit(1))
    candidate_types = (
        F.when(100 * F.count(parser(F.col("text"))) >= threshold, dtype)
        for dtype, parser in TYPE_PARSERS.items()
    )
    column_type = F.coalesce(*candidate_types, F.lit("string")).alias("column_type")
    return exploded_df.groupBy("field_name").agg(
        F.count("text").alias("texts"), column_type
    )


def with_column_names(
    field_types: DataFrame,
    reserved_names: Sequence[str],
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Add a ``column_name`` for the ``max_columns`` most frequent fields, and null for the rest.

    Non-word characters are replaced with underscores. Name collisions are checked
    case-insensitively and resolved by appending underscores.
    """
    used_names = {"misfits", "other_fields", *map(str.lower, reserved_names)}
    column_names = {}
    fields_by_frequency = field_types.orderBy(F.desc("texts"), "field_name").select(
        "field_name"
    )
    for (field,) in fields_by_frequency.take(max_columns):
        name = re.sub(r"\W", "_", field)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    keys, values = (
        F.lit(list(names)).cast("array<string>")
        for names in (column_names, column_names.values())
    )
    return field_types.withColumn(
        "column_name", F.map_from_arrays(keys, values)[F.col("field_name")]
    )


def _collect_field_columns(fields: DataFrame) -> list[FieldColumn]:
    mapped_fields = fields.filter(F.col("column_name").isNotNull()).select(
        *FieldColumn._fields
    )
    return sorted(FieldColumn(*row) for row in mapped_fields.collect())


def _as_variant(text: Column, column_type: Column) -> Column:
    parsed_values = (
        F.when(column_type == dtype, parser(text))
        for dtype, parser in TYPE_PARSERS.items()
    )
    return F.coalesce(*(value.cast("variant") for value in (*parsed_values, text)))


def _with_other_fields(
    df: DataFrame,
    fields: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[FieldColumn],
) -> DataFrame:
    if fields.filter(F.col("column_name").isNull()).isEmpty():
        return df.withColumn("other_fields", F.lit(None).cast(_VARIANT_MAP_TYPE))
    mapped_names = [column.field_name for column in columns]
    overflow_fields = F.map_filter(
        "fields", lambda name, text: text.isNotNull() & ~name.isin(mapped_names)
    )
    exploded_df = df.select(
        *key_columns, F.explode(overflow_fields).alias("field_name", "text")
    )
    entry = F.struct("field_name", _as_variant(F.col("text"), F.col("column_type")))
    overflow_df = salted_join(exploded_df, fields, ["field_name"]).groupBy(*key_columns)
    overflow_df = overflow_df.agg(
        F.map_from_entries(F.collect_list(entry)).alias("other_fields")
    )
    joined_df = df.filter(F.size(overflow_fields) > 0).join(
        overflow_df, list(key_columns)
    )
    return joined_df.unionByName(
        df.filter(F.size(overflow_fields) == 0), allowMissingColumns=True
    )


def build_typed_table(
    df: DataFrame, fields: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Replace each row's field map with typed columns, ``misfits`` and ``other_fields``.

    ``fields`` is the output of ``with_column_names``, and ``key_columns`` uniquely identify a row.
    Only rows containing a field without a dedicated column are shuffled, to look up its type.
    """
    columns = _collect_field_columns(fields)
    field_map = F.col("fields")

    def has_type(name: Column, dtype: str) -> Column:
        return name.isin(
            [column.field_name for column in columns if column.column_type == dtype]
        )

    def is_type_mismatch(name: Column, text: Column) -> Column:
        parse_failures = (
            has_type(name, dtype) & parser(text).isNull()
            for dtype, parser in TYPE_PARSERS.items()
        )
        return text.isNotNull() & reduce(or_, parse_failures)

    def parse_column(column: FieldColumn) -> Column:
        text = field_map[column.field_name]
        parser = TYPE_PARSERS.get(column.column_type)
        return (parser(text) if parser else text).alias(column.column_name)

    return _with_other_fields(df, fields, key_columns, columns).select(
        *(name for name in df.columns if name != "fields"),
        *map(parse_column, columns),
        F.map_filter(field_map, is_type_mismatch).alias("misfits"),
        "other_fields",
    )


def unpivot_typed_table(
    df: DataFrame, fields: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot a stored ``build_typed_table`` result to one row per value, keeping ``id_columns``.

    Includes values from typed columns, ``misfits`` and ``other_fields``. Each value goes in the
    ``VALUE_COLUMNS`` column for its ``column_type``, or in ``text_value`` if it failed to parse.
    """
    map_args = (
        expr
        for column in _collect_field_columns(fields)
        for expr in (
            F.lit(column.field_name),
            F.col(column.column_name).cast("variant"),
        )
    )
    maps = (F.create_map(*map_args), F.col("misfits"), F.col("other_fields"))
    entries = F.array(
        *(F.map_entries(map_col.cast(_VARIANT_MAP_TYPE)) for map_col in maps)
    )
    exploded_df = df.select(*id_columns, F.inline(F.flatten(F.array_compact(entries))))
    exploded_df = exploded_df.withColumnRenamed("key", "field_name").filter(
        F.col("value").isNotNull()
    )
    variant_type = F.lower(F.schema_of_variant("value"))
    value_columns = (
        F.when(variant_type == dtype, F.col("value").cast(dtype)).alias(name)
        for dtype, name in VALUE_COLUMNS.items()
    )
    return salted_join(
        exploded_df.select(*id_columns, "field_name", *value_columns),
        fields,
        ["field_name"],
    ).select(*id_columns, "field_name", "column_type", *VALUE_COLUMNS.values())
