"""Clean, normalise and tokenise names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind

# Unicode whitespace, including no-break spaces, as a character set and as a regex.
# By default, Java's \s only matches ASCII whitespace.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Punctuation that page layouts leave around a product name.
NAME_EDGE_CHARACTERS = " -|,.;:"

_PRINTABLE_LATIN = r"^(?:[ -~]++|[\xa1-\x{24f}])*+\z"

# Maps each character that decomposes into an ASCII letter plus accents to that letter.
_BASE_LETTERS = {
    character: base
    for character in map(chr, range(0x80, 0x2200))
    if (base := unicodedata.normalize("NFD", character)[0]).isascii() and base.isalpha()
}


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # Fast path: most names need no change, and the check costs half as much as the replacement.
    already_collapsed = text.rlike(_PRINTABLE_LATIN) & ~text.contains("  ")
    return F.when(already_collapsed, text).otherwise(
        F.regexp_replace(text, f"{SPACE}+", " ")
    )


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Build a match key: lowercased, trimmed and single-spaced, keeping accents and punctuation."""
    return F.lower(F.trim(collapse_whitespace(text)))


def clean_display_name(text: Column) -> Column:
    """Clean a product name for display by collapsing whitespace and trimming punctuation."""
    return F.btrim(collapse_whitespace(text), F.lit(NAME_EDGE_CHARACTERS))


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters in both precomposed and decomposed form."""
    folded = F.translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    return F.regexp_replace(folded, r"\p{M}+", "")


def tokenize_name(name: Column) -> Column:
    """Split a normalised name into alphabetic and numeric tokens, in order and without accents."""
    return F.regexp_extract_all(strip_accents(name), F.lit("[a-z]+|[0-9]+"), 0)


def extract_name_terms(name: Column) -> Column:
    """Return the distinct unigrams and bigrams of a normalised name, excluding any with digits."""

    def with_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, bigrams)

    terms = bind(tokenize_name(name), with_bigrams)
    return F.array_distinct(F.filter(terms, lambda term: ~term.rlike("[0-9]")))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
