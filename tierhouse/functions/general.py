"""General-purpose column expressions for any data type."""

import json
from collections.abc import Callable, Hashable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(value: Column | str, default: object = "") -> Column:
    """Replace null with a literal default. Empty strings are preserved."""
    return F.coalesce(value, F.lit(default))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap a select expression so the optimizer cannot inline it into downstream filters or array functions."""
    return F.explode(F.array(value))


def deduplicate_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by key, keeping the first occurrence and dropping elements with a null key."""

    def deduplicate(array: Column) -> Column:
        def take_first_per_key(keys: Column) -> Column:
            distinct_keys = F.array_distinct(F.array_compact(keys))
            return F.transform(
                distinct_keys,
                lambda k: F.element_at(array, F.array_position(keys, k).cast("int")),
            )

        return evaluate_once(F.transform(array, key), take_first_per_key)

    return evaluate_once(items, deduplicate)


def map_code_to_label(
    code: Column, labels: Mapping[Hashable, object], default: object
) -> Column:
    """Map a code to its label by exact match, using ``default`` for null and unmapped codes."""
    if not labels:
        return F.lit(default)
    (first_code, first_label), *remaining = labels.items()
    case_expr = F.when(code == first_code, first_label)
    for other_code, label in remaining:
        case_expr = case_expr.when(code == other_code, label)
    return case_expr.otherwise(default)


def look_up(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a string key in a small constant map, returning null if absent. The key is evaluated once."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>"), key
    )


def size_or_zero(items: Column | str) -> Column:
    """Return the array's size, or 0 if it is null."""
    return or_default(F.array_size(items), 0)
