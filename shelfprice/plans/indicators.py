"""Jobs that process economic indicators and combine them with prices.

``start`` and ``end`` set the inclusive date range of indicator values, in day/month/year format.
``end`` defaults to today. ``codes`` selects a subset of the indicators in the catalog.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import economy, indicators, typed_fields
from shelfprice.operators.indicators import (
    CONSUMER_PRICES,
    DEFAULT_START,
    USD_SELL,
    IndicatorSelection,
)
from shelfprice.plans.indicator_table import IndicatorTable
from shelfprice.plans.inputs import Inputs
from shelfprice.sources.outputs import Outputs
from shelfprice.sources.saved_files import reconcile_with_index, read_index
from shelfprice.sources.storage import materialize, store
from shelfprice.sources.xml_files import XmlFiles


class TypedRows(NamedTuple):
    """Stored ``rows`` parsed from XML files, with each field's type and column name in ``fields``."""

    rows: DataFrame
    fields: DataFrame


def load_indicator_files(
    input_dir: str,
    catalog_df: DataFrame,
    outputs: Outputs,
    max_columns: int = typed_fields.MAX_COLUMNS,
) -> TypedRows:
    """Load a directory of saved XML responses into a single table with an inferred schema.

    The directory's index provides each file's ``response_id`` and ``codigo_indicador``. Only
    indicators in ``catalog_df`` are loaded. A malformed file is quarantined in full, even if some
    of its rows are valid.
    """
    index = read_index(
        outputs.spark, input_dir, "response_id bigint, codigo_indicador bigint"
    )
    xml_files = XmlFiles(outputs.spark, input_dir)
    files = store(reconcile_with_index(xml_files.files, index, input_dir))
    is_valid = F.col("problem").isNull()
    outputs.quarantine("unreadable_indicator_files", files.filter(~is_valid))

    file_metadata = files.filter(is_valid).join(catalog_df, "codigo_indicador")
    rows = xml_files.rows(
        file_metadata.select("file_id", "codigo_indicador", "indicador", "response_id")
    )
    rows = rows.drop("file_id")
    field_types = store(typed_fields.infer_field_types(rows))
    fields = typed_fields.with_column_names(field_types, rows.columns, max_columns)
    fields = outputs.write("indicator_fields", fields)
    typed_df = typed_fields.build_typed_table(rows, fields, ["response_id", "row_pos"])
    return TypedRows(outputs.write("typed_indicator_rows", typed_df), fields)


def load_indicator_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = DEFAULT_START,
    end: str | None = None,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Write all series in the date range to one table and quarantine failed responses."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    parsed = materialize(inputs.responses(codes))
    outputs.quarantine("failed_responses", indicators.failed_responses(parsed))
    series = indicators.get_indicator_series(
        inputs.table("indicator_catalog"), parsed, start, end
    )
    return outputs.write("indicator_series", series.drop("fetched_at"))


def indicator_xml_fields(
    spark: SparkSession, data_dir: str, codes: Sequence[int] | None = None
) -> DataFrame:
    """Flatten XML responses of any structure into rows and named fields."""
    return indicators.extract_xml_fields(Inputs(spark, data_dir).responses(codes))


def indicator_xml_table(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[int] | None = None,
    fields: Sequence[str] = indicators.STANDARD_FIELDS,
) -> DataFrame:
    """Combine the responses for all catalog indicators into one table, aligned by field name."""
    inputs = Inputs(spark, data_dir)
    return indicators.build_xml_table(
        inputs.table("indicator_catalog"), inputs.responses(codes), fields
    )


def indicator_coverage(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Report load failures, revisions and staleness for each indicator."""
    inputs = Inputs(spark, data_dir)
    catalog_df = inputs.table("indicator_catalog")
    parsed = materialize(inputs.responses())
    values = indicators.get_latest_values(catalog_df, parsed, start, end)
    return indicators.compute_indicator_coverage(
        catalog_df, parsed, values, indicators.parse_day(end)
    )


def upsert_indicator_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = 3,
    start: str = DEFAULT_START,
    end: str | None = None,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the current value per indicator and day, applying revisions from overlapping responses.

    Later runs can select different indicators or date ranges without reprocessing any responses.
    """
    inputs = Inputs(spark, data_dir)
    table = IndicatorTable(Outputs(spark, out_dir))
    catalog_df = inputs.table("indicator_catalog")
    if codes is not None:
        catalog_df = catalog_df.filter(F.col("codigo_indicador").isin(*codes))
    table.sync(
        inputs.table("indicator_responses"),
        IndicatorSelection.of(catalog_df, start, end),
        loads,
    )
    return table.values()


def indicator_daily_fill(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Forward-fill each indicator to daily frequency using its last published value."""
    values = Inputs(spark, data_dir).indicator_values(codes, start, end)
    return indicators.forward_fill_daily(values, indicators.parse_day(end))


def monthly_macro_table(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Build a monthly table of exchange rates, consumer prices and economic activity."""
    values = Inputs(spark, data_dir).indicator_values(
        list(economy.MACRO_SERIES), start, end
    )
    return economy.build_monthly_macro_table(values)


def prices_in_usd(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Convert daily prices to USD."""
    inputs = Inputs(spark, data_dir)
    return economy.prices_in_usd(
        inputs.daily(), inputs.indicator_values([USD_SELL], start, end)
    )


def real_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Compute inflation-adjusted monthly prices per category."""
    inputs = Inputs(spark, data_dir)
    cpi_values = inputs.indicator_values([CONSUMER_PRICES], start, end)
    return economy.compute_real_monthly_prices(inputs.daily(), cpi_values)


def exchange_rate_pass_through(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Estimate the strength and lag of USD exchange rate pass-through to shelf prices."""
    inputs = Inputs(spark, data_dir)
    rates = inputs.indicator_values([USD_SELL], start, end)
    return economy.estimate_exchange_rate_pass_through(inputs.daily(), rates)
