"""Helpers for parsing JSON with an arbitrary schema. Malformed payloads never raise an error.

Spark has two JSON parsers, and neither is sufficient alone. Variants preserve value types, but
decode strings with the JVM's default charset, which corrupts non-ASCII text on a machine without
a UTF-8 locale. ``from_json`` decodes text correctly, but cannot distinguish the string "7" from the
number 7. Variants are therefore used only for type detection. Text, counts and validation all come
from ``from_json``, which allows duplicate keys and keeps the last value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulescope.functions.expressions import let

# Both parsers stop after the first value and ignore trailing content. To detect it, parse
# ``[<text>, <sentinel>]`` and check that the sentinel is the second element. The sentinel contains
# a hash of the text, so the payload cannot spoof it.
_SENTINEL_KEY = "end_of_payload"
# Leading characters of JSON values other than strings and null. Once unquoted, a string that
# starts with one of these can be mistaken for another type.
_OTHER_VALUE_START = r"[-\[{0-9tf]"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def is_json(text: Column | str) -> Column:
    """Check whether the entire text is a single valid JSON value."""

    def ends_at_sentinel(parsed: Column) -> Column:
        return parsed["mismatch"].isNull() & F.get(parsed["pair"], 1).eqNullSafe(
            _build_sentinel(text)
        )

    return let(_parse_with_sentinel(text, "string"), ends_at_sentinel)


def result_count(text: Column | str) -> Column:
    """Return the size of the top-level ``results`` array, or null if missing or malformed."""
    return F.array_size(_parse_results(text))


def extract_results_json(text: Column | str) -> Column:
    """Return the ``results`` elements as JSON text, or null if missing or malformed."""
    elements = F.try_variant_get(F.try_parse_json(text), "$.results", "array<variant>")
    # Duplicate keys produce a null variant, in which case the ``from_json`` output is used as is.
    return F.zip_with(
        F.coalesce(elements, F.array()), _parse_results(text), _element_to_json
    )


def extract_result_fields(
    text: Column | str, field_names: Sequence[str], json_field: str
) -> Column:
    """Extract ``field_names`` as text and ``json_field`` as JSON from each ``results`` element.

    Values match ``get_field_text`` and ``get_field_json``. A regular page, whose elements are all
    objects, is parsed in a single pass. Other payloads fall back to per-element parsing, which
    returns the same values at several times the cost.
    """
    schema = ", ".join(f"`{name}` string" for name in (*field_names, json_field))

    def parse_element(element: Column) -> Column:
        return F.from_json(element, schema).withField(
            json_field, get_field_json(element, json_field)
        )

    fallback = F.transform(extract_results_json(text), parse_element)
    return F.coalesce(_parse_regular_page(text, schema, json_field), fallback)


def extract_array_elements(json: Column | str) -> Column:
    """Return the elements of a JSON array as JSON text, or null if the value is not an array."""
    elements = F.try_variant_get(F.try_parse_json(json), "$", "array<variant>")
    return F.zip_with(elements, F.from_json(json, "array<string>"), _element_to_json)


def get_field_text(json: Column | str, name: str) -> Column:
    """Return a field as text: strings are unescaped, nulls stay null and other types stay JSON."""
    return F.from_json(json, f"`{name}` string")[name]


def get_field_json(json: Column | str, name: str) -> Column:
    """Return a field as JSON text, or null if it is missing or JSON null."""
    return _variant_to_json(_get_field_variant(json, name), get_field_text(json, name))


def get_field_string(json: Column | str, name: str) -> Column:
    """Return a field's value if it is a JSON string, otherwise null."""
    return F.when(
        _is_string(_get_field_variant(json, name)), get_field_text(json, name)
    )


def is_single_document(text: Column | str) -> Column:
    """Check whether a payload is a single numbered document rather than a page of results."""
    has_document_number = get_field_text(text, "document_number").isNotNull()
    return has_document_number & is_json(text) & result_count(text).isNull()


def _parse_regular_page(text: Column | str, schema: str, json_field: str) -> Column:
    """Run the single-pass fast path of ``extract_result_fields``, returning null when unsafe."""

    def restore_quotes(record: Column) -> Column:
        field_text = record[json_field]
        was_string = ~F.left(field_text, F.lit(1)).rlike(_OTHER_VALUE_START)
        return F.when(
            was_string, record.withField(json_field, _quote_json_string(field_text))
        ).otherwise(record)

    def extract_results_if_regular(parsed: Column) -> Column:
        has_ambiguous_string = F.rlike(
            text, F.lit(rf'"{json_field}"\s*:\s*"(?:\\|{_OTHER_VALUE_START})')
        )
        ends_at_sentinel = F.get(parsed["pair"], 1)[_SENTINEL_KEY] == F.xxhash64(text)
        is_regular = (
            parsed["mismatch"].isNull() & ends_at_sentinel & ~has_ambiguous_string
        )
        return F.when(
            is_regular, F.transform(parsed["pair"][0]["results"], restore_quotes)
        )

    element_type = f"struct<results array<struct<{schema}>>, {_SENTINEL_KEY} bigint>"
    return let(_parse_with_sentinel(text, element_type), extract_results_if_regular)


def _build_sentinel(text: Column | str) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":'), F.xxhash64(text).cast("string"), F.lit("}")
    )


def _parse_with_sentinel(text: Column | str, element_type: str) -> Column:
    """Parse the text and its sentinel into ``pair``, setting ``mismatch`` on malformed input."""
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(","), _build_sentinel(text), F.lit("]}")
    )
    return F.from_json(
        wrapped, f"pair array<{element_type}>, mismatch string", _STRICT_JSON_OPTIONS
    )


def _parse_results(text: Column | str) -> Column:
    return F.when(is_json(text), F.from_json(text, "results array<string>")["results"])


def _get_field_variant(json: Column | str, name: str) -> Column:
    return F.try_variant_get(F.try_parse_json(json), f"$.{name}", "variant")


def _is_string(value: Column) -> Column:
    """Check whether a variant is a string, the only JSON type that can be cast to binary."""
    return F.isnotnull(F.try_variant_get(value, "$", "binary"))


def _quote_json_string(text: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)\[(.*)\]", 1)


def _variant_to_json(value: Column, text: Column) -> Column:
    """Reconstruct a value's JSON from its variant and the text returned by ``from_json``."""
    return F.when(_is_string(value), _quote_json_string(text)).otherwise(text)


def _element_to_json(value: Column, text: Column) -> Column:
    return F.coalesce(_variant_to_json(value, text), F.lit("null"))
