"""Parse economic indicator time series from stored XML responses of a central bank API."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.coercion import parse_iso_date, to_number
from shelfprice.functions.xml_text import parse_xml_rows
from shelfprice.operators.pages import is_successful_response

# API indicator codes for the USD buy and sell rates, consumer prices and economic activity.
USD_BUY = 317
USD_SELL = 318
CONSUMER_PRICES = 9001
ECONOMIC_ACTIVITY = 9002

# Date ranges use the day-first format that the API expects.
DAY_FORMAT = "%d/%m/%Y"
DEFAULT_START = "01/01/2025"
MAX_END_DATE = "31/12/9999"

TEXT_FIELDS = ("estado", "unidad", "nota")
STANDARD_FIELDS = ("fecha", "valor", *TEXT_FIELDS)
VALUE_KEY = ("codigo_indicador", "fecha")
# Sort key for reports of the same day; the last report holds the current value.
REPORT_ORDER = ("fetched_at", "response_id", "row_pos")


def parse_day(text: str | None) -> date:
    """Parse a day/month/year string, defaulting to today if it is None or empty."""
    return datetime.strptime(text, DAY_FORMAT).date() if text else date.today()


def in_range(start: str, end: str | None) -> Column:
    """Return whether ``fecha`` is between ``start`` and ``end`` (default today), inclusive."""
    return F.col("fecha").between(parse_day(start), parse_day(end))


class IndicatorSelection(NamedTuple):
    """The indicator codes and inclusive date range to process in a run."""

    codes: tuple[int, ...]
    first_day: date
    last_day: date

    @classmethod
    def of(
        cls, indicators: DataFrame, start: str = DEFAULT_START, end: str | None = None
    ) -> Self:
        """Build a selection from a catalog small enough to collect. ``end`` defaults to today."""
        (codes,) = indicators.agg(F.collect_set("codigo_indicador")).first()
        return cls(tuple(sorted(codes)), parse_day(start), parse_day(end))

    @classmethod
    def from_note(cls, metadata: dict) -> Self:
        """Deserialize a selection from the output of ``as_note``."""
        codes, *iso_dates = map(metadata.get, cls._fields)
        return cls(tuple(codes), *map(date.fromisoformat, iso_dates))

    def as_note(self) -> dict:
        """Return the selection as a JSON-serializable dict."""
        return dict(
            zip(
                self._fields,
                (list(self.codes), str(self.first_day), str(self.last_day)),
            )
        )

    def holds(self) -> Column:
        """Return a predicate matching the selected ``codigo_indicador`` and ``fecha`` values."""
        in_date_range = F.col("fecha").between(self.first_day, self.last_day)
        return F.col("codigo_indicador").isin(*self.codes) & in_date_range


def parse_responses(
    responses: DataFrame, codes: Sequence[int] | None = None
) -> DataFrame:
    """Parse responses for ``codes`` into ``rows``; failures keep their body and get a ``problem``.

    Parsing runs in the scan tasks, so responses are not deduplicated.
    """
    if codes is not None:
        responses = responses.filter(F.col("codigo_indicador").isin(*codes))
    failure_reason = (
        F.when(F.col("status").isNull(), "no_response")
        .when(~is_successful_response(), "http_error")
        .when(F.coalesce("xml_body", F.lit("")) == "", "no_body")
        .when(F.col("rows").isNull(), "malformed_xml")
    )
    return (
        responses.withColumn(
            "rows", parse_xml_rows(F.when(is_successful_response(), F.col("xml_body")))
        )
        .withColumn("problem", failure_reason)
        .withColumn("xml_body", F.when(F.col("problem").isNotNull(), F.col("xml_body")))
    )


def failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the raw responses that yielded no valid XML, with the reason in ``problem``."""
    return parsed.filter(F.col("problem").isNotNull()).drop("rows")


def _explode_xml_rows(parsed: DataFrame) -> DataFrame:
    # An inner explode would add a filter on the array, causing each response to be parsed twice.
    rows = parsed.select(
        "response_id",
        "codigo_indicador",
        "fetched_at",
        F.posexplode_outer("rows").alias("row_pos", "fields"),
    )
    return rows.filter(F.col("row_pos").isNotNull()).withColumn(
        "row_pos", F.col("row_pos") + 1
    )


def extract_xml_fields(parsed: DataFrame) -> DataFrame:
    """Return one row per XML field, so that fields the API adds later are preserved."""
    fields = _explode_xml_rows(parsed).select(
        "*", F.explode("fields").alias("field_name", "field_text")
    )
    return fields.select(
        "response_id", "row_pos", "field_name", "codigo_indicador", "field_text"
    )


def build_xml_table(
    indicators: DataFrame, parsed: DataFrame, fields: Sequence[str] = STANDARD_FIELDS
) -> DataFrame:
    """Flatten the XML rows of the given indicators, with a string column for each of ``fields``.

    All remaining fields go into ``other_fields`` as a JSON object. Column names are
    case-insensitive, and name collisions are resolved by appending underscores.
    """
    other_fields = F.map_filter("fields", lambda name, _: ~name.isin(*fields))
    columns = {
        name: F.col(name) for name in ("response_id", "row_pos", *indicators.columns)
    }
    for field in fields:
        name = field
        while name.lower() in {"other_fields", *map(str.lower, columns)}:
            name += "_"
        columns[name] = F.col("fields")[field]
    columns["other_fields"] = F.to_json(other_fields, {"ignoreNullFields": "false"})
    rows = _explode_xml_rows(parsed).join(indicators, "codigo_indicador")
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def get_dated_reports(parsed: DataFrame) -> DataFrame:
    """Return a typed record for every XML row with a valid date, across all indicators."""
    get_field = F.col("fields").getItem
    reports = _explode_xml_rows(parsed).select(
        "response_id",
        "row_pos",
        "codigo_indicador",
        parse_iso_date(F.substring(get_field("fecha"), 1, len("yyyy-MM-dd"))).alias(
            "fecha"
        ),
        to_number(get_field("valor")).alias("valor"),
        *(get_field(name).alias(name) for name in TEXT_FIELDS),
        "fetched_at",
    )
    return reports.filter(F.col("fecha").isNotNull())


def get_indicator_series(
    indicators: DataFrame,
    parsed: DataFrame,
    start: str = DEFAULT_START,
    end: str | None = None,
) -> DataFrame:
    """Return all reports for the given indicators from ``start`` through ``end`` (default today).

    Multiple reports for the same day are not deduplicated.
    """
    reports = (
        get_dated_reports(parsed)
        .filter(in_range(start, end))
        .join(indicators, "codigo_indicador")
    )
    return reports.select(
        "response_id",
        "row_pos",
        "codigo_indicador",
        "indicador",
        *STANDARD_FIELDS,
        "fetched_at",
    )


def combine_revisions(revisions: DataFrame) -> DataFrame:
    """Merge revision summaries per indicator and day. Row order and duplicates have no effect."""
    return revisions.groupBy(*VALUE_KEY).agg(
        F.min("first_report").alias("first_report"),
        F.max("last_report").alias("last_report"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def summarize_revisions(series: DataFrame) -> DataFrame:
    """Return the first and last non-null report and the value range per indicator and day."""
    report = F.struct(*REPORT_ORDER, "valor")
    value = F.col("valor")
    initial_summary = {
        "first_report": report,
        "last_report": report,
        "lowest": value,
        "highest": value,
    }
    return combine_revisions(
        series.filter(value.isNotNull()).withColumns(initial_summary)
    )


def get_current_values(revisions: DataFrame) -> DataFrame:
    """Return the current and first published values for each indicator and day."""
    return revisions.select(
        *VALUE_KEY,
        "last_report.valor",
        "last_report.response_id",
        F.col("first_report.valor").alias("first_valor"),
        (F.col("lowest") != F.col("highest")).alias("revised"),
    )


def get_changed_values(old_values: DataFrame, new_values: DataFrame) -> DataFrame:
    """Return the rows of ``new_values`` that differ from ``old_values``, adding ``old_valor``.

    Deleted rows, present only in ``old_values``, are included with a null ``valor``.
    """
    value_columns = [name for name in new_values.columns if name not in VALUE_KEY]
    old, new = (
        df.select(*VALUE_KEY, F.struct(*value_columns).alias(name))
        for df, name in ((old_values, "old"), (new_values, "new"))
    )
    changed = old.join(new, list(VALUE_KEY), "full").filter("NOT (old <=> new)")
    return changed.select(*VALUE_KEY, F.col("old.valor").alias("old_valor"), "new.*")


def get_latest_values(
    indicators: DataFrame, parsed: DataFrame, start: str, end: str | None
) -> DataFrame:
    """Return the indicators' current values in a date range. Duplicate responses have no effect."""
    return get_current_values(
        summarize_revisions(get_indicator_series(indicators, parsed, start, end))
    )


def compute_indicator_coverage(
    indicators: DataFrame, parsed: DataFrame, values: DataFrame, as_of: date
) -> DataFrame:
    """Compute response and failure counts, date coverage and staleness for each indicator."""
    response_counts = parsed.groupBy("codigo_indicador").agg(
        F.count("*").alias("responses"), F.count("problem").alias("failed_responses")
    )
    date_coverage = values.groupBy("codigo_indicador").agg(
        F.count("*").alias("days"),
        F.count_if("revised").alias("revised_days"),
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
    )
    return (
        indicators.join(response_counts, "codigo_indicador", "left")
        .join(date_coverage, "codigo_indicador", "left")
        .fillna(0, ["responses", "failed_responses", "days", "revised_days"])
        .withColumn("days_stale", F.datediff(F.lit(as_of), "last_day"))
    )


def forward_fill_daily(values: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill each indicator to a daily series from its first date through ``end_date``.

    An indicator has at most one value per day, which bounds the size of each window partition.
    """
    next_value_date = F.lead("fecha").over(
        Window.partitionBy("codigo_indicador").orderBy("fecha")
    )
    return (
        values.filter(F.col("fecha") <= end_date)
        .withColumn(
            "valid_through", F.coalesce(F.date_sub(next_value_date, 1), F.lit(end_date))
        )
        .select(
            "codigo_indicador",
            F.explode(F.sequence("fecha", "valid_through")).alias("calendar_day"),
            F.col("fecha").alias("source_day"),
            "valor",
        )
        .withColumn("age_days", F.datediff("calendar_day", "source_day"))
    )
