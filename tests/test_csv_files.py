"""Test parsing of CSV files split across tasks against the standard library's reader."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.csv_text import csv_fields, split_csv_records
from shelfprice.sources.csv_files import CsvFiles
from tests.conftest import changed_settings
from tests.support.compare import assert_rows, evaluate_column_function
from tests.support.slow_files import parse_numbered_records

HEADER = (
    "retailer,categoria,producto,precio_lista_crc,precio_oferta_crc,presentacion_ml"
)


def generate_fuzzed_csv(count: int, max_tokens: int) -> list[str]:
    """Generate CSV texts with randomly placed quotes, commas and line endings."""
    rng = Random(7)
    tokens = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "ñ ", '\n"']
    sizes = (rng.randrange(max_tokens) for _ in range(count))
    return ["h\n" + "".join(rng.choices(tokens, k=size)) for size in sizes]


def test_csv_column_parsing_matches_stdlib_reader(spark):
    texts = generate_fuzzed_csv(3000, 25)
    actual = evaluate_column_function(
        spark, lambda col: F.transform(split_csv_records(col), csv_fields), texts
    )
    assert actual == [
        list(filter(None, csv.reader(io.StringIO(text, newline="")))) for text in texts
    ]


@pytest.mark.parametrize(("files", "block_bytes"), [(3, 9), (25, 60), (150, 700)])
def test_records_are_independent_of_file_splits(
    spark, tmp_path, blocks_of, files, block_bytes
):
    expected, unterminated = [], []
    for file_no, text in enumerate(
        [*generate_fuzzed_csv(files, 160), 'h\na\nb,"never\n\nclosed\n']
    ):
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
        for position, (line_no, fields) in enumerate(
            parse_numbered_records(text)[1:], 1
        ):
            if fields is None:
                lines = enumerate(text.removesuffix("\n").split("\n"), 1)
                unterminated += [
                    (file_no, position, *line) for line in lines if line[0] >= line_no
                ]
            else:
                expected.append((file_no, position, line_no, fields))

    task_counts = blocks_of(block_bytes)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        reader = CsvFiles(spark, str(tmp_path))
    key_cols = [
        F.regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("int"),
        "record_pos",
        "line_no",
    ]
    records_df = reader.records(reader.heads.select("file_id"))
    assert_rows(records_df.select(*key_cols, csv_fields(F.col("record"))), expected)
    assert_rows(reader.unreadable.select(*key_cols, "record"), unterminated)
    assert unterminated and task_counts[0] > 15
