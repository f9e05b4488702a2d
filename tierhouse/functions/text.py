"""Column expressions for strings and string arrays."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHINESE = r"[\u4e00-\u9fff]"
# Capture in a lookahead so a match consumes only the first character of a bigram, allowing overlaps.
_SEARCH_TERM = (
    rf"(?=([A-Za-z]++|{_CHINESE}{{2}}|(?<!{_CHINESE}){_CHINESE}))(?:[A-Za-z]++|.)"
)


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty, or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def starts_with_any(text: Column, *prefixes: str) -> Column:
    """Return whether the string starts with any of the prefixes."""
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes))


def remove_empty_strings(strings: Column | str) -> Column:
    """Remove nulls and empty strings from an array. A null array becomes an empty array."""
    return F.filter(F.coalesce(strings, F.array()), lambda text: text != "")


def split_distinct(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty values, preserving order."""
    return F.array_distinct(
        remove_empty_strings(
            F.transform(F.split(text, ","), lambda token: F.trim(token))
        )
    )


def reversed_cardinality(cardinality: Column | str) -> Column:
    """Reverse a relationship's cardinality, e.g. ``1:n`` becomes ``n:1``."""
    return F.array_join(F.reverse(F.split(cardinality, ":")), ":")


def landed_name_of(database: Column, table: Column) -> Column:
    """Return the ODS landing table name for a source table."""
    return F.concat(F.lit("ods_"), database, F.lit("_"), table)


def snake_case(text: Column | str) -> Column:
    """Convert a string to ASCII snake_case starting at its first letter, or return null if it has none."""
    normalized = F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_")
    return F.regexp_substr(normalized, F.lit("[a-z](?:[a-z0-9_]*[a-z0-9])?"))


def search_terms(text: Column) -> Column:
    """Tokenize text into lowercase ASCII words, overlapping Chinese bigrams and isolated Chinese characters.

    Chinese has no spaces, and bigrams match its words without a dictionary. All other characters are delimiters.
    """
    return F.transform(
        F.regexp_extract_all(text, F.lit(_SEARCH_TERM), 1), lambda term: F.lower(term)
    )
