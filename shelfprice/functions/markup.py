"""Visible text and embedded JSON-LD of HTML pages, as expressions that stay in the JVM.

All repetition is possessive, so broken or cut-off markup costs linear time and no stack.
The patterns for pieces of markup start after their opening ``<``.
"""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind
from shelfprice.functions.text import strip_whitespace

_NAME_END = r"(?![^\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+"""
_TAG = rf"[a-z/!]{_ATTRIBUTES}>?+"
_COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?+"


def _start_tag(name: str) -> str:
    return f"{name}{_NAME_END}{_ATTRIBUTES}>?+"


def _end_tag(name: str) -> str:
    return f"/{name}{_NAME_END}[^>]*+>"


def _content(name: str) -> str:
    return f"(?:[^<]++|<(?!{_end_tag(name)}))*+"


def _element(name: str) -> str:
    return f"{_start_tag(name)}{_content(name)}(?:<{_end_tag(name)})?+"


_MARKUP = "|".join([_COMMENT, _element("script"), _element("style"), _TAG])
_MARKUP_RUN = rf"(?i)(?:<(?:{_MARKUP})\s*+)++"

# Cuts a page before each template tag that is not inside a comment, script, style or attribute.
_TEMPLATE_TAG = f"{_start_tag('template')}|{_end_tag('template')}"
_UP_TO_TEMPLATE_TAG = (
    f"(?i)(?:<(?:{_TEMPLATE_TAG}))?+(?:[^<]++|<(?!{_TEMPLATE_TAG})(?:{_MARKUP})?+)*+"
)

_OTHER_ATTRIBUTE = (
    r"""(?!type[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_JSONLD_TYPE = r"(?-i:application/ld\+json)"
_IS_JSONLD = (
    rf"script{_NAME_END}(?:[\s/]++|{_OTHER_ATTRIBUTE})*+type\s*+=\s*+"
    rf"""(?:"{_JSONLD_TYPE}"|'{_JSONLD_TYPE}'|{_JSONLD_TYPE}[\s>])"""
)
NEXT_JSONLD_BODY = (
    rf"(?i)\G(?:[^<]++|<(?!{_IS_JSONLD})(?:{_MARKUP})?+)*+"
    rf"<{_start_tag('script')}({_content('script')})<{_end_tag('script')}"
)

# After its leading zeros, a number with more digits than these is no code point.
_LEADING_ENTITY = "^&(#0*[0-9]{1,7}|#[xX]0*[0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*+);"
_ENTITY_CODES = ",".join(f"{name}:{code}" for name, code in name2codepoint.items())


def _decode_entity(entity: Column) -> Column:
    code = (
        F.when(entity.ilike("#x%"), F.conv(F.substr(entity, F.lit(3)), 16, 10))
        .when(entity.startswith("#"), F.substr(entity, F.lit(2)))
        .otherwise(F.try_element_at(F.str_to_map(F.lit(_ENTITY_CODES)), entity))
    )

    def character(point: Column) -> Column:
        is_character = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
        return F.when(is_character, F.format_string("%c", point.cast("int")))

    return bind(code.cast("bigint"), character)


def decode_entities(text: Column) -> Column:
    """Decode HTML 4 named entities and numeric ones, once. Unknown entities stay as written."""

    def decode_start(piece: Column) -> Column:
        decoded = bind(
            F.regexp_extract(piece, _LEADING_ENTITY, 1),
            lambda name: F.concat(
                _decode_entity(name), F.substr(piece, F.length(name) + 3)
            ),
        )
        return F.coalesce(decoded, piece)

    pieces = F.transform(F.split(text, "(?=&)"), decode_start)
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def _strip_templates(html: Column) -> Column:
    """The page without the content of its template elements, however deeply they nest."""

    def read(so_far: Column, stretch: Column) -> Column:
        change = F.when(stretch.rlike(f"(?i)^<{_start_tag('template')}"), 1).otherwise(
            -1
        )
        depth = F.greatest(so_far.depth + change, F.lit(0))
        marks = F.concat(so_far.marks, F.when(depth == 0, "+").otherwise("-"))
        return F.struct(depth.alias("depth"), marks.alias("marks"))

    def shown(stretches: Column) -> Column:
        # Only one mark per stretch is carried along, so that the page itself is copied once.
        nothing = F.struct(F.lit(0).alias("depth"), F.lit("").alias("marks"))
        marks = F.split(F.aggregate(stretches, nothing, read).marks, "")
        kept = F.zip_with(
            stretches, marks, lambda stretch, mark: F.when(mark == "+", stretch)
        )
        return F.array_join(kept, "")

    outside = bind(F.regexp_extract_all(html, F.lit(_UP_TO_TEMPLATE_TAG), 0), shown)
    return F.when(html.rlike("(?i)<template"), outside).otherwise(html)


def extract_visible_text(html: Column) -> Column:
    """The page's text nodes, decoded, stripped and joined by single spaces.

    Comments, scripts, styles and templates give no text. White space inside a node is kept.
    """
    written = F.split(_strip_templates(html), _MARKUP_RUN)
    nodes = F.transform(written, lambda node: strip_whitespace(decode_entities(node)))
    return F.array_join(F.array_remove(nodes, ""), " ")


def extract_jsonld_bodies(html: Column) -> Column:
    """The bodies of the page's JSON-LD scripts; commented-out and unclosed ones do not count."""
    return F.regexp_extract_all(html, F.lit(NEXT_JSONLD_BODY), 1)
