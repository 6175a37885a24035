"""Parallel reader for CSV files of any size, with multiple tasks per file.

Whether a line starts a record depends on whether the preceding lines leave a quote open. Each line
is therefore a *transition* between two states: outside or within quotes. A task speculatively
parses its *block* of the file from both possible start states. Composing the block-level
transitions then determines which of the two parses is correct. The text is scanned and stored
once, and only multiline records are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.functions.charsets import decode_line
from shelfprice.functions.csv_text import ends_in_quotes, missing_as_null
from shelfprice.functions.expressions import shipped
from shelfprice.scaling.joins import salted_join
from shelfprice.sources.blocks import (
    BLOCK_KEY,
    block_runs,
    get_max_record_bytes,
    scan_blocks,
    materialize_scan,
)
from shelfprice.sources.storage import glob_paths, store, store_dense

# Standard CSV: quotes are doubled, backslashes are literal and whitespace is significant.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_RECORD_KEY = ["file_id", "record_pos"]
# The two possible start states of a block. Each block is parsed once per state.
_QUOTE_STATES = ("outside", "within")
_LINES_SCHEMA = ", ".join(
    ["file_id string, block long, text string, is_garbled boolean, line_no long"]
    + [
        f"{state} struct<begun: long, goes_on: boolean, is_open: boolean>"
        for state in _QUOTE_STATES
    ]
)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table of small CSV files, one task each. Without a schema, all columns are strings."""
    df = spark.read.csv(path, schema=schema, multiLine=True, **CSV_DIALECT)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: missing_as_null(df[f"`{name}`"]) for name in string_cols}
    )


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder containing CSV files."""
    return path.endswith(".csv") or bool(glob_paths(spark, f"{path}/*.csv"))


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode ``text``. If decoding fails, set ``is_garbled`` and replace the invalid bytes."""
    decoded = lines.withColumn("read", decode_line(F.col("text").cast("binary")))
    text = F.coalesce("read", F.make_valid_utf8("text"))
    return decoded.withColumns(
        {"text": text, "is_garbled": F.col("read").isNull()}
    ).drop("read")


def _scan_quote_states(
    from_outside: np.ndarray, from_within: np.ndarray, start: bool
) -> np.ndarray:
    """Return whether a quote is open after each line. A line keeps, toggles or resets the state."""
    toggled = np.cumsum(from_outside & ~from_within) % 2 == 1
    is_reset = from_outside == from_within
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), -1))
    return (
        np.where(last_reset < 0, start, (from_outside ^ toggled)[last_reset]) ^ toggled
    )


def _parse_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Number each block's lines and compute their record boundaries for both start states."""
    for is_block_start, lines in block_runs(batches):
        if is_block_start:
            line_count = 0
            parser_states = {state: (state == "within", 0) for state in _QUOTE_STATES}
        transitions = [
            lines[state].to_numpy(zero_copy_only=False) for state in _QUOTE_STATES
        ]
        columns = {name: lines[name] for name in (*BLOCK_KEY, "text", "is_garbled")}
        columns["line_no"] = line_count + 1 + np.arange(len(lines))
        for state, (starts_in_quotes, record_count) in parser_states.items():
            is_open = _scan_quote_states(*transitions, starts_in_quotes)
            is_continuation = np.append(starts_in_quotes, is_open[:-1])
            starts_record = ~is_continuation & ~lines["is_blank"].to_numpy(
                zero_copy_only=False
            )
            fields = {
                "begun": record_count + np.cumsum(starts_record),
                "goes_on": is_continuation,
                "is_open": is_open,
            }
            null_mask = pa.array(~starts_record & ~is_continuation)
            columns[state] = pa.StructArray.from_arrays(
                fields.values(), list(fields), mask=null_mask
            )
            parser_states[state] = is_open[-1], fields["begun"][-1]
        line_count += len(lines)
        yield pa.record_batch(columns)


def _select_parse_by_quote_state() -> Column:
    return F.when(F.col("starts_within"), F.col("within")).otherwise(F.col("outside"))


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block ``starts_within`` quotes, and its line and record offsets."""

    def aggregate_end_state(state: str) -> Column:
        is_open = F.max_by(F.coalesce(f"{state}.is_open", F.lit(False)), "line_no")
        return F.struct(
            F.max(f"{state}.begun").alias("begun"), is_open.alias("is_open")
        ).alias(state)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("long")).over(preceding_window), F.lit(0))

    preceding_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(BLOCK_KEY).agg(
        F.count("*").alias("lines"), *map(aggregate_end_state, _QUOTE_STATES)
    )
    from_outside, from_within = (F.col(f"{state}.is_open") for state in _QUOTE_STATES)
    toggled = F.col("swapped")
    last_reset = F.last(
        F.when(from_outside == from_within, from_outside != toggled), True
    )
    return (
        blocks.withColumn(
            "swapped", sum_preceding(from_outside & ~from_within) % 2 == 1
        )
        .withColumn(
            "starts_within",
            F.coalesce(last_reset.over(preceding_window), F.lit(False)) != toggled,
        )
        .select(
            *BLOCK_KEY,
            "starts_within",
            sum_preceding(F.col("lines")).alias("lines_before"),
            sum_preceding(_select_parse_by_quote_state().begun).alias("records_before"),
        )
    )


class CsvFiles:
    """A CSV file or folder of CSV files, split into records. Each file has its own header.

    ``file_id`` is the path, so files are ordered by name. ``record_pos`` numbers a file's data
    records from 1, and ``line_no`` is a record's first line. Empty lines do not count as records.

    ``heads`` holds each file's header as ``csv_text``. ``unreadable`` holds records corrupted by an
    unmatched opening quote: their ``problem`` is ``unclosed`` if the quote is still open at the end
    of the file, or ``oversized`` if they exceed ``spark.shelfprice.recordBytes``. Such a record may
    span most of a file, so it is never assembled; each of its lines is a row, with the text in
    ``record``.

    Spreadsheets save and append in Windows-1252, so that is the fallback for non-UTF-8 lines. A
    record with a line invalid in both encodings is ``undecodable`` and is reported the same way.
    """

    def __init__(self, spark: SparkSession, path: str):
        text = F.col("text")
        transitions = {
            state: ends_in_quotes(text, state == "within") for state in _QUOTE_STATES
        }
        scan = _decode_lines(scan_blocks(spark, path, "*.csv", "\n"))
        scan = scan.withColumns({**transitions, "is_blank": text.isin("", "\r")})
        self._lines = materialize_scan(
            scan.mapInArrow(shipped(_parse_both_quote_states), _LINES_SCHEMA),
            store_dense,
        )
        self._blocks = store(_compute_block_start_states(self._lines))

        self._tall = store(
            self._join_lines(self._placed(self._blocks).filter("NOT is_plain"))
        )
        self.unreadable = self._tall.filter(F.col("problem").isNotNull())
        # Only a block's first record can be a header; Parquet predicate pushdown can skip the rest.
        header_candidates = self._lines.filter("outside.begun = 1 OR within.begun = 1")
        headers = self._records(header_candidates, self._blocks, self._tall).filter(
            "record_pos = 0"
        )
        self.heads = store(headers.select("file_id", F.col("record").alias("csv_text")))

    def records(self, layouts: DataFrame) -> DataFrame:
        """Return each raw data ``record``, inner joined to its file's row in ``layouts``.

        Layouts are joined to blocks rather than records, so a huge file does not become a hot key.
        """
        layouts = store(layouts)
        blocks = store(self._blocks.join(layouts, "file_id"))
        multiline = salted_join(self._tall, layouts, ["file_id"])
        return self._records(self._lines, blocks, multiline).filter("record_pos > 0")

    def _placed(self, blocks: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Assign lines to records using the correct parse, keeping extra columns of ``blocks``."""
        parsed = _select_parse_by_quote_state()
        joined = (self._lines if lines is None else lines).join(blocks, BLOCK_KEY)
        return joined.filter(parsed.isNotNull()).select(
            "file_id",
            (F.col("records_before") + parsed.begun - 1).alias("record_pos"),
            (F.col("lines_before") + F.col("line_no")).alias("line_no"),
            F.col("text").alias("record"),
            parsed.is_open.alias("is_open"),
            "is_garbled",
            (~(parsed.goes_on | parsed.is_open | F.col("is_garbled"))).alias(
                "is_plain"
            ),
            *(name for name in blocks.columns if name not in self._blocks.columns),
        )

    def _records(
        self, lines: DataFrame, blocks: DataFrame, multiline: DataFrame
    ) -> DataFrame:
        single_line = self._placed(blocks, lines).filter("is_plain")
        single_line = single_line.drop("is_open", "is_garbled", "is_plain")
        records = single_line.unionByName(
            multiline.filter(F.col("problem").isNull()).drop("problem")
        )
        record = F.col("record")
        without_cr = F.when(record.endswith("\r"), F.left(record, F.length(record) - 1))
        return records.withColumn("record", without_cr.otherwise(record))

    @staticmethod
    def _join_lines(lines: DataFrame) -> DataFrame:
        """Validate quoting, size and encoding, then concatenate the lines of each valid record."""
        max_bytes = get_max_record_bytes(lines.sparkSession)
        problem = F.when(F.bool_and("is_open"), "unclosed")
        problem = problem.when(
            F.sum(F.octet_length("record") + 1) > max_bytes, "oversized"
        )
        # An undecodable header is validated by the column names that are still readable.
        problem = problem.when(
            F.bool_or("is_garbled") & (F.col("record_pos") > 0), "undecodable"
        )
        lines = store(lines)
        problems = lines.groupBy(_RECORD_KEY).agg(problem.alias("problem")).dropna()
        validated = salted_join(lines, problems, _RECORD_KEY, "left")

        sorted_lines = F.sort_array(
            F.collect_list(F.struct("line_no", "record"))
        ).record
        invalid_line_no = F.when(F.col("problem").isNotNull(), F.col("line_no"))
        return (
            validated.groupBy(*_RECORD_KEY, "problem", invalid_line_no)
            .agg(
                F.min("line_no").alias("line_no"),
                F.array_join(sorted_lines, "\n").alias("record"),
            )
            .select(*_RECORD_KEY, "line_no", "problem", "record")
        )
