"""Test indicator series and the prices derived from them against reference implementations."""

import json
import math
from datetime import date, timedelta
from statistics import correlation, fmean, linear_regression

from shelfprice.cli import main
from shelfprice.plans import indicators, streams
from tests.support import slow_files
from tests.support.compare import assert_rows, group_rows, collect_rows
from tests.support.slow_files import in_force, indicator_values
from tests.support.tables import (
    USD_INDICATOR,
    make_listing,
    make_rate_response,
    sql_rows,
    read_table_rows,
    write_tables,
)

# The reference implementations load values up to this date.
END_DATE = "27/05/2026"


def test_xml_fields(spark, data_dir):
    expected = [
        (response["response_id"], position, name, response["codigo_indicador"], text)
        for response in slow_files.responses(data_dir)
        for position, fields in enumerate(response["rows"] or (), 1)
        for name, text in fields.items()
    ]
    assert_rows(indicators.indicator_xml_fields(spark, data_dir), expected)


def test_xml_table_contains_all_fields(spark, data_dir):
    catalog_by_code = group_rows(
        read_table_rows(data_dir, "indicator_catalog"), "codigo_indicador"
    )
    default_fields = dict.fromkeys(["fecha", "valor", "estado", "unidad", "nota"])
    expected = {
        (response["response_id"], position, *entry.values()): default_fields | fields
        for response in slow_files.responses(data_dir)
        for entry in catalog_by_code[response["codigo_indicador"]]
        for position, fields in enumerate(response["rows"] or (), 1)
    }
    rows = collect_rows(indicators.indicator_xml_table(spark, data_dir))
    actual = {
        tuple(row.values())[:4]: {key: row[key] for key in default_fields}
        | json.loads(row["other_fields"])
        for row in rows
    }
    assert actual == expected and len(rows) == len(expected)


def test_xml_table_preserves_arbitrary_number_of_fields(spark, tmp_path):
    fields = {f"f{n}": str(n) for n in range(501)} | {"row_pos": "x"}
    body = f"<s><d>{''.join(f'<{name}>{text}</{name}>' for name, text in fields.items())}</d></s>"
    response = make_rate_response(1, {}) | {"xml_body": body}
    data_dir = write_tables(
        tmp_path, indicator_catalog=[USD_INDICATOR], indicator_responses=[response]
    )
    (row,) = collect_rows(
        indicators.indicator_xml_table(spark, data_dir, fields=["f7", "row_pos"])
    )
    assert (
        json.loads(row["other_fields"]) | {"f7": row["f7"], "row_pos": row["row_pos_"]}
        == fields
    )


def test_end_date_defaults_to_today(spark, tmp_path):
    tomorrow = str(date.today() + timedelta(1))
    data_dir = write_tables(
        tmp_path,
        raw_listings=[make_listing(1, price=6000, fecha_extraccion="2026-06-05")],
        indicator_catalog=[USD_INDICATOR],
        indicator_responses=[
            make_rate_response(1, {"2026-05-27": 500, "2026-06-04": 600, tomorrow: 1})
        ],
    )
    assert_rows(indicators.prices_in_usd(spark, data_dir).select("price_usd"), [(10,)])
    for end, expected_rates in [(END_DATE, [(500,)]), (None, [(500,), (600,)])]:
        stored_df = indicators.upsert_indicator_values(
            spark, data_dir, tmp_path / "out", end=end
        )
        assert_rows(stored_df.select("valor"), expected_rates)

    command = ["job", "prices_in_usd", "--data", data_dir, "--out", str(tmp_path)]
    assert main([*command, "--end", END_DATE]) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/prices_in_usd").select("price_usd"), [(12,)]
    )
    assert main([*command, "--codes", "317"]) == 1


def test_coverage(spark, data_dir):
    responses = group_rows(slow_files.responses(data_dir), "codigo_indicador")
    values = group_rows(indicator_values(data_dir), "codigo_indicador")
    expected = []
    for code, name in (
        row.values() for row in read_table_rows(data_dir, "indicator_catalog")
    ):
        request_counts = len(responses[code]), sum(
            row["rows"] is None for row in responses[code]
        )
        value_counts = len(values[code]), sum(row["revised"] for row in values[code])
        days = [row["fecha"] for row in values[code]]
        date_stats = (
            (min(days), max(days), (date(2026, 5, 27) - max(days)).days)
            if days
            else (None,) * 3
        )
        expected.append((code, name, *request_counts, *value_counts, *date_stats))
    assert_rows(indicators.indicator_coverage(spark, data_dir, end=END_DATE), expected)


def test_stores_series_and_quarantines_failed_responses(spark, data_dir, tmp_path):
    series_df = indicators.load_indicator_series(
        spark, data_dir, tmp_path, end=END_DATE
    )
    assert_rows(series_df, slow_files.series(data_dir))
    failed_responses = [
        response
        for response in slow_files.responses(data_dir)
        if response["rows"] is None
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "failed_responses")).drop("problem"),
        failed_responses,
    )


def test_filters_series_by_codes_and_date_range(spark, awkward_dir):
    series_df = indicators.load_indicator_series(
        spark, awkward_dir, start="02/01/2026", end="01/02/2026", codes=[318]
    )
    expected = [
        row
        for row in slow_files.series(awkward_dir)
        if row["codigo_indicador"] == 318
        and date(2026, 1, 2) <= row["fecha"] <= date(2026, 2, 1)
    ]
    assert_rows(series_df, expected)


def test_current_values(spark, data_dir):
    values_df = indicators.upsert_indicator_values(spark, data_dir, end=END_DATE)
    assert_rows(values_df, indicator_values(data_dir))


def test_daily_forward_fill(spark, data_dir):
    expected = []
    for code, rows in group_rows(
        indicator_values(data_dir), "codigo_indicador"
    ).items():
        values_by_day = {row["fecha"]: row["valor"] for row in rows}
        day = source_day = min(values_by_day)
        while day <= date(2026, 5, 27):
            source_day = day if day in values_by_day else source_day
            expected.append(
                (
                    code,
                    day,
                    source_day,
                    values_by_day[source_day],
                    (day - source_day).days,
                )
            )
            day += timedelta(1)
    assert_rows(
        indicators.indicator_daily_fill(spark, data_dir, end=END_DATE), expected
    )


def test_monthly_macro_table(spark, data_dir):
    codes = (317, 318, 9001, 9002)
    values = [
        row | {"month": row["fecha"].replace(day=1)}
        for row in indicator_values(data_dir)
    ]
    expected = []
    macro_rows = (row for row in values if row["codigo_indicador"] in codes)
    for month, rows in group_rows(macro_rows, "month").items():
        buy, sell, cpi, activity = (
            {
                row["fecha"]: row["valor"]
                for row in group_rows(rows, "codigo_indicador")[code]
            }
            for code in codes
        )
        spread = {day: sell[day] - buy[day] for day in buy.keys() & sell.keys()}
        columns = (buy, sell, spread, cpi, activity)
        expected.append(
            (month, *(fmean(series.values()) if series else None for series in columns))
        )
    assert_rows(indicators.monthly_macro_table(spark, data_dir, end=END_DATE), expected)


def test_prices_in_usd(spark, data_dir):
    expected = []
    for row in sql_rows(data_dir, "daily_prices"):
        day, rate = in_force(data_dir, 318, row["price_day"])
        usd_prices = {
            f"{name}_usd": rate and row[name] / rate for name in ("price", "unit_price")
        }
        expected.append(row | {"rate_day": day, "usd_rate": rate} | usd_prices)
    assert_rows(indicators.prices_in_usd(spark, data_dir, end=END_DATE), expected)


def test_real_monthly_prices(spark, data_dir):
    monthly_quantiles = sql_rows(data_dir, "price_quantiles")
    _, base_cpi = in_force(
        data_dir, 9001, min(row["month_start"] for row in monthly_quantiles)
    )
    expected = []
    for row in monthly_quantiles:
        _, cpi = in_force(data_dir, 9001, row["month_start"])
        real_price = base_cpi and cpi and row["p50"] * base_cpi / cpi
        metrics = {
            "median_unit_price": row["p50"],
            "ipc": cpi,
            "real_unit_price": real_price,
        }
        expected.append(row | metrics)
    assert_rows(indicators.real_monthly_prices(spark, data_dir, end=END_DATE), expected)


def test_exchange_rate_pass_through(spark, data_dir):
    interval_rows = sql_rows(data_dir, "price_history_intervals")
    intervals = group_rows(interval_rows, "retailer", "product", "valid_from")
    expected = []
    for lag in (0, 7, 14, 28, 56):
        points = []
        for (*item_key, start), (previous,) in intervals.items():
            for current in intervals.get((*item_key, previous["valid_to"]), ()):
                days = (start, current["valid_from"])
                previous_rate, current_rate = (
                    in_force(data_dir, 318, day - timedelta(lag))[1] for day in days
                )
                if previous_rate and current_rate:
                    points.append(
                        (
                            math.log(current_rate / previous_rate),
                            math.log(current["price"] / previous["price"]),
                        )
                    )
        x, y = zip(*points)
        expected.append(
            (lag, len(points), linear_regression(x, y).slope, correlation(x, y))
        )
    assert_rows(
        indicators.exchange_rate_pass_through(spark, data_dir, end=END_DATE), expected
    )


def test_retains_price_rows_when_exchange_rate_is_missing(spark, tmp_path):
    rows = [make_listing(1), make_listing(2, price=6000, fecha_extraccion="2026-05-22")]
    data_dir = write_tables(tmp_path, raw_listings=rows)
    assert_rows(
        indicators.prices_in_usd(spark, data_dir).select("price_usd"), [(None,)] * 2
    )
    assert_rows(
        streams.stream_usd_listings(spark, data_dir).select("price_usd"), [(None,)] * 2
    )
    expected = [(lag, 0, None, None) for lag in (0, 7, 14, 28, 56)]
    assert_rows(
        indicators.exchange_rate_pass_through(spark, data_dir, end=END_DATE), expected
    )


def test_streamed_listings_use_exchange_rate_as_of_load_time(spark, data_dir):
    rate_records = sorted(
        (
            row["fecha"],
            row["fetched_at"],
            row["response_id"],
            row["row_pos"],
            row["valor"],
        )
        for row in slow_files.series(data_dir)
        if row["codigo_indicador"] == 318 and (row["valor"] or 0) > 0
    )
    load_times = {
        row["row_seq"]: row["loaded_at"]
        for row in read_table_rows(data_dir, "raw_listings")
    }
    expected = []
    for row in sql_rows(data_dir, "typed_listings"):
        if (price := row["precio_final_crc"] or 0) > 0:
            available_rates = (
                record
                for record in reversed(rate_records)
                if record[1] <= load_times[row["row_seq"]]
            )
            day, *_, rate = next(available_rates, (None, None))
            expected.append((row["row_seq"], day, rate, rate and price / rate))
    assert_rows(streams.stream_usd_listings(spark, data_dir, end=END_DATE), expected)
