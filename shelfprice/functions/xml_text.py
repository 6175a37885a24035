"""Parse rows and fields from XML responses whose schema is not known in advance.

``from_xml`` needs a schema and a row tag, and both differ between series, so this runs in Python.
"""

from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, MapType, StringType

from shelfprice.functions.expressions import apply_arrow_udf, shipped

_ROWS_SCHEMA = ArrayType(MapType(StringType(), StringType()))


def _fields(row: ElementTree.Element) -> dict[str, str | None]:
    raw_fields = [
        *row.attrib.items(),
        *((child.tag, child.text or "") for child in row),
    ]
    return {name.rpartition("}")[2]: text.strip() or None for name, text in raw_fields}


@shipped
def rows_of_document(body: str | None) -> list[dict] | None:
    """Parse a single XML document as described in ``parse_xml_rows``."""
    try:
        return [_fields(row) for row in ElementTree.fromstring(body or "")]
    except ElementTree.ParseError:
        return None


def parse_xml_rows(body: Column) -> Column:
    """Parse each child of the root into a map of its attributes and child elements.

    Namespaces are dropped, values are trimmed, and duplicate names keep the last element's value.
    Return null for malformed XML.
    """
    return apply_arrow_udf(rows_of_document, _ROWS_SCHEMA, body)
