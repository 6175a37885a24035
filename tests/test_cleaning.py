"""Test cleaning, reports and chart tables against hand-computed results."""

import pytest
from shelfprice.operators import cleaning
from shelfprice.schemas import SEGMENT, UNIT_PRICE
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import make_catalog_entry

SCHEMA = """row_seq bigint, retailer string, categoria string, producto string,
    precio_lista_crc string, precio_oferta_crc string, presentacion_ml string"""
ROWS = [
    (1, "Tienda A", "tinto", "Vino Uno", "5000", None, "750"),
    (2, " TIENDA  A", "blanco", "vino  UNO", "5000", None, "375"),
    (3, "Tienda A", "tinto", "Vino Dos", "12000", "10000", "750"),
    (4, "Tienda A", "blanco", "Vino Tres", "2330", "N/D", "1000"),
    (5, "Tienda B", "tinto", "Vino Uno", "90000", None, "4500"),
    (6, "Tienda B", "tinto", "Vino Mini", "4000", None, "187"),
    (7, "Tienda B", "tinto", "Vino Cero", "8000", "0", "750"),
    (8, "Tienda B", "tinto", "Vino Agotado", "N/D", None, "750"),
    (9, "Tienda B", "tinto", None, "7000", None, "750"),
    (10, "Tienda B", "tinto", "Vino Granel", "7000", None, None),
    (11, None, "rosado", "Vino Suelto", "6000", None, "750"),
    (12, "Tienda B", None, "Vino Raro", "3000", None, "1.5"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(ROWS[::-1], SCHEMA)


@pytest.fixture
def clean(raw):
    return cleaning.clean_listings(raw)


def make_prices_df(spark, *rows):
    return spark.createDataFrame(list(rows), f"retailer string, {UNIT_PRICE} double")


def test_keeps_first_valid_row_per_listing(clean):
    expected = [
        (1, 5000, "económico"),
        (3, 10000, "medio"),
        (4, 1747.5, "económico"),
        (5, 15000, "premium"),
        (6, 16042.78, "super premium"),
        (11, 6000, "medio"),
        (12, 1500000, None),
    ]
    assert_rows(clean.select("row_seq", UNIT_PRICE, SEGMENT), expected)


def test_cleaning_is_idempotent(clean):
    recleaned_df = cleaning.clean_listings(clean.repartition(3))
    assert recleaned_df.dtypes == clean.dtypes
    assert_rows(recleaned_df, collect_rows(clean))
