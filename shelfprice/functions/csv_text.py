"""Parse CSV text stored in a column, where each file may have a different header.

As in spreadsheets, a quote is special only at the start of a field, so ``Vino 12"`` needs no
escaping. Inside a quoted section, a doubled quote is a literal quote and an unpaired one closes the
section; any trailing text is appended to the field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Missing-value markers used by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_STRAY_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?+|"|\r(?!\n))++'
_BALANCED_QUOTES = rf'^(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"|{_STRAY_QUOTE})*+\z'
_FIELD_AFTER_COMMA = f',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_QUOTED_FIELD = f'(?s)^"({_QUOTED_TEXT})"?+(.*+)'


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_csv_records(text: Column) -> Column:
    """Split a file into records, header included. Keep quoted newlines and skip empty lines."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD), 0)


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Return whether the text ends inside a quoted field.

    The text must start a record or, if ``starts_in_quotes`` is set, continue a quoted field.
    """
    prefixed = F.concat(F.lit('"'), text) if starts_in_quotes else text
    return F.when(text.contains('"'), ~prefixed.rlike(_BALANCED_QUOTES)).otherwise(
        starts_in_quotes
    )


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""

    def unquote(field: Column) -> Column:
        quoted, trailing = (
            F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), trailing)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_csv_header(text: Column) -> Column:
    """Return the fields of a file's first record, or null if it has no records."""
    first_record = F.regexp_extract(_strip_bom(text), _RECORD, 0)
    return bind(first_record, lambda record: F.when(record != "", csv_fields(record)))


def missing_as_null(field: Column) -> Column:
    """Replace empty strings and common missing-value markers with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)
