"""Strict JSON parsing.

``from_json`` alone is too permissive to detect malformed documents: it accepts single quotes,
ignores trailing content after the first value and returns partial results for truncated input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.general import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one valid JSON value matching the schema.

    The input is wrapped in an envelope whose final sentinel field is parsed only if the input is complete
    and has no trailing content. Because the input could close the envelope's array and open another, it is
    also validated in a second envelope that has no array.
    """
    envelope = F.concat(F.lit('{"documents":['), text, F.lit('],"reached_end":true}'))
    parsed = F.from_json(
        envelope,
        f"documents array<{schema}>, reached_end boolean",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(result: Column) -> Column:
        is_well_formed = F.json_object_keys(
            F.concat(F.lit('{"document":'), text, F.lit("}"))
        ).isNotNull()
        return F.when(
            result.reached_end & (F.size(result.documents) == 1) & is_well_formed,
            F.get(result.documents, 0),
        )

    return evaluate_once(parsed, extract_document)


def is_object(text: Column) -> Column:
    """Whether the text is one complete JSON object."""
    return parse_document(text, "struct<>").isNotNull()


def parse_object(text: Column, schema: str) -> Column:
    """The fields of a complete JSON object, null for any other text. A wrongly typed field reads as null."""
    return F.when(is_object(text), F.from_json(text, schema))
