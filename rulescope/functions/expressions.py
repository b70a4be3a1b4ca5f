"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from one JSON string, avoiding ``F.lit``'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside filters, so
    an expensive parse would otherwise run once per reference.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that returns the first matching case's value, or ``default``."""
    case_expr = F.when(F.lit(False), default)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def translate(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    return F.try_element_at(
        collection_literal(dict(mapping), "map<string,string>"), key
    )


def collect_ordered(sort_key: str, value: Column) -> Column:
    """Collect non-null values into an array ordered by ``sort_key``. Intended for small groups."""
    entry = F.when(value.isNotNull(), F.struct(sort_key, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def zero_if_null(count: Column | str) -> Column:
    """Cast a count to bigint, replacing nulls from outer joins or empty sums with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")
