"""Strict JSON parsing for response bodies that may be truncated or not JSON at all."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline,
    lit,
    map_keys,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from coverline.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful_text",
}

# Randomly generated so that it cannot collide with a key in a landed response body.
_ENVELOPE_SENTINEL = uuid.uuid4().hex

_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Prefixed to every string to distinguish the string "{}" from the object {} when both are text.
_STRING_MARKER = "'"


def parse_body(body: Column, schema: str) -> Column:
    """Return a generator expression that parses a body into ``document`` and ``reject_reason``.

    It yields one row, with exactly one column non-null. The reason is ``no_body`` for a null body,
    ``malformed_json`` if the body is not exactly one JSON value, or ``unexpected_shape`` for valid
    JSON of the wrong top-level type, such as an object instead of an array. A field or array element
    of the wrong type becomes null without affecting its siblings or rejecting the document. For
    duplicate keys, the last value is used.

    A body that matches the schema is parsed once; using a generator stops Catalyst from duplicating
    the parse in downstream filters. Other bodies are reparsed recursively with the same parser and
    options, so whether a body is well-formed never depends on its value types.
    """

    def unwrap_envelope(
        envelope: Column, convert: Callable[[Column], Column]
    ) -> Column:
        is_intact = map_keys(envelope["fields"]) == lit(
            [_ENVELOPE_SENTINEL, f"{_ENVELOPE_SENTINEL}."]
        )
        document = struct(
            convert(envelope["fields"][_ENVELOPE_SENTINEL]).alias("document")
        )
        return when(envelope["doubtful_text"].isNull() & is_intact, document)

    def parse_recursively(envelope: Column) -> Column:
        return unwrap_envelope(
            envelope, partial(_conform_to_type, kind=DataType.fromDDL(schema))
        )

    def unwrap_or_reparse(envelope: Column) -> Column:
        marked_body = regexp_replace(body, _STRING, f'"{_STRING_MARKER}$1')
        return when(
            envelope["doubtful_text"].isNull(),
            unwrap_envelope(envelope, lambda value: value),
        ).otherwise(
            bind_once(_parse_in_envelope(marked_body, "string"), parse_recursively)
        )

    def add_reject_reason(parsed: Column) -> Column:
        reason = (
            when(body.isNull(), "no_body")
            .when(parsed.isNull(), "malformed_json")
            .when(parsed["document"].isNull(), "unexpected_shape")
        )
        return struct(
            parsed["document"].alias("document"), reason.alias("reject_reason")
        )

    return inline(
        transform(
            transform(array(_parse_in_envelope(body, schema)), unwrap_or_reparse),
            add_reject_reason,
        )
    )


def _parse_in_envelope(body: Column, schema: str) -> Column:
    """Parse the body in an envelope whose sentinel keys expose trailing content or an early close.

    Without the envelope, ``from_json`` would ignore anything after the first value.
    """
    wrapped = concat(
        lit(f'{{"fields":{{"{_ENVELOPE_SENTINEL}":'),
        body,
        lit(f',"{_ENVELOPE_SENTINEL}.":null}}}}'),
    )
    return from_json(
        wrapped,
        f"fields map<string, {schema}>, doubtful_text string",
        _STRICT_JSON_OPTIONS,
    )


def _conform_to_type(value: Column, kind: DataType) -> Column:
    """Convert a marker-prefixed string or other JSON text to ``kind``, nulling mismatched parts."""
    if isinstance(kind, ArrayType):
        elements = when(value.startswith("["), from_json(value, "array<string>"))
        return transform(
            elements, lambda element: _conform_to_type(element, kind.elementType)
        )
    if isinstance(kind, StructType):

        def build_struct(raw_fields: Column) -> Column:
            fields = [
                _conform_to_type(raw_fields[_STRING_MARKER + f.name], f.dataType).alias(
                    f.name
                )
                for f in kind
            ]
            return struct(*fields)

        string_schema = ", ".join(
            f"`{_STRING_MARKER}{name}` string" for name in kind.names
        )
        return when(
            value.startswith("{"),
            bind_once(from_json(value, string_schema), build_struct),
        )
    if isinstance(kind, StringType):
        unmarked = regexp_replace(value, f'"{_STRING_MARKER}{_STRING[1:]}', '"$1')
        return when(value.startswith(_STRING_MARKER), substr(value, lit(2))).otherwise(
            unmarked
        )
    if isinstance(kind, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    return value.try_cast(kind)
