"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores trailing content, parses ``1`` and ``"1"`` into the same string,
and keeps duplicate map keys. These helpers handle those cases without leaving the JVM. They take
and return Spark SQL expression strings.
"""

import secrets
from collections.abc import Iterable, Mapping

# Field names of the envelope that wraps a payload, randomized so that payloads cannot spoof them.
_BODY, _END, _ERROR = (f"m{secrets.token_hex(4)}" for _ in range(3))
_FROM_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{_ERROR}')"""

_STRING_MARKER = "#"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+)"({_STRING_BODY_PATTERN})"'
)


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_typed_fields(json: str, field_types: Mapping[str, str]) -> str:
    """Parse fields into a struct, or null unless ``json`` is a single object matching the types.

    The payload is wrapped in an array and followed by a sentinel, so trailing content is an error.
    """
    fields_ddl = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in field_types.items()
    )
    envelope = f"""from_json(
        concat('{{"{_BODY}":[', {json}, ',{{"{_END}":true}}]}}'),
        '{_BODY} array<struct<{fields_ddl}, {_END}: boolean>>, {_ERROR} string',
        {_FROM_JSON_OPTIONS})"""
    is_valid = f"envelope.{_ERROR} IS NULL AND get(envelope.{_BODY}, 1).{_END}"
    return let("envelope", envelope, f"if({is_valid}, envelope.{_BODY}[0], NULL)")


def parse_raw_fields(json: str, field_names: Iterable[str]) -> str:
    """Parse fields of any type into a struct of strings, or null unless ``json`` is one object.

    JSON strings are prefixed with a marker. Convert the raw values with the ``as_...`` functions.
    """
    marked = f"""regexp_replace({json}, r'{_NEXT_STRING_VALUE_PATTERN}', '$1"{_STRING_MARKER}$2"')"""
    return parse_typed_fields(marked, dict.fromkeys(field_names, "string"))


def as_string(raw: str) -> str:
    """Return the value of a raw field if it is a JSON string, otherwise null."""
    return f"if(startswith({raw}, '{_STRING_MARKER}'), substr({raw}, 2), NULL)"


def as_integer(raw: str, sql_type: str = "int") -> str:
    """Cast optionally signed ASCII digits to ``sql_type``. Other input or overflow yields null."""
    return rf"if({raw} RLIKE r'\A[+-]?[0-9]++\z', try_cast({raw} AS {sql_type}), NULL)"


def as_integer_map(raw: str) -> str:
    """Parse a raw field into a map of integers, or null if it is not a JSON object.

    Duplicate keys keep their last value. Non-integer values become null.
    """
    sorted_entries = f"""sort_array(transform(
        map_entries(from_json({raw}, 'map<string, string>')),
        (entry, place) -> (entry.key AS name, place AS place, entry AS entry)))"""
    deduplicated = (
        "filter(items, (item, i) -> NOT item.name <=> get(items, i + 1).name).entry"
    )
    string_map = f"map_from_entries({let('items', sorted_entries, deduplicated)})"
    integer_map = (
        f"transform_values({string_map}, (name, digits) -> {as_integer('digits')})"
    )
    return f"if(startswith({raw}, '{{'), {integer_map}, NULL)"
