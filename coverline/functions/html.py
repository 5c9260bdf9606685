"""Extract tables from HTML pages.

The patterns handle comments, mixed-case tags, omitted row and cell end tags, ``colspan``
and entities. Nested tables are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    conv,
    decode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from coverline.functions.binding import bind_once

_ATTRIBUTE_PIECE = r"""(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=\s]++|[=\s])"""
_TAG_SUFFIX = rf"(?=[\s/>]){_ATTRIBUTE_PIECE}*+>"

_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*>|\z))"
_TABLE = rf"(?is)<table{_TAG_SUFFIX}(.*?)</table\s*>"
_HEAD_OR_FOOT = r"(?is)<t(head|foot)[\s>].*?(?:</t\1\s*>|(?=<tbody[\s>])|\z)"
_BODY = r"(?is)<tbody[\s>].*?(?:</tbody\s*>|\z)"
_ROW = rf"(?i)<tr{_TAG_SUFFIX}((?:[^<]++|<(?!/?tr[\s>]))*+)"
_CELL = rf"(?i)<t[dh]{_TAG_SUFFIX}((?:[^<]++|<(?!/?t[dh][\s/>]))*+)"
_CELL_SPAN = (
    rf"""(?i)<t[dh](?=[\s/>])(?:{_ATTRIBUTE_PIECE}*?\scolspan\s*=\s*["']?\s*(\d+))?"""
)
_TAG = rf"</?[A-Za-z]{_ATTRIBUTE_PIECE}*+>"
_ENTITY = r"\A&(#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z][A-Za-z0-9]*;?)"
_WHITESPACE = r"[ \t\r\n\u00A0]+"
_NEEDS_CLEANING = r"[<&\s\u00A0]"

# Cap colspan expansion: a few bytes of markup can yield enough cells or text to OOM an executor.
MAX_ROW_CELLS = 1_000_000
MAX_REPEATED_CHARACTERS = 16_000_000

# HTML decodes references to control codes 128 to 159 as Windows-1252 characters.
_C1_CONTROLS = bytes(range(128, 160)).decode("latin-1")
_CP1252_REPLACEMENTS = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def extract_table_rows(html: Column, table_no: int) -> Column:
    """Return the markup of each body row in table ``table_no`` (1-based).

    Uses the ``tbody`` rows if present, otherwise all rows outside ``thead`` and ``tfoot``. Returns
    null if the table is missing or unclosed.
    """

    def extract_body(table: Column) -> Column:
        tbody_markup = array_join(regexp_extract_all(table, lit(_BODY), 0), "</tr>")
        return when(table.rlike(r"(?i)<tbody[\s>]"), tbody_markup).otherwise(table)

    tables = regexp_extract_all(regexp_replace(html, _NON_CONTENT, ""), lit(_TABLE))
    table = regexp_replace(get(tables, table_no - 1), _HEAD_OR_FOOT, "")
    return regexp_extract_all(bind_once(table, extract_body), lit(_ROW))


def row_cells(row: Column) -> Column:
    """Return each cell's text, or null for empty cells. A cell with colspan n is repeated n times.

    Rows are never truncated. The whole result is null if the row exceeds ``MAX_ROW_CELLS`` cells or
    its colspans repeat more than ``MAX_REPEATED_CHARACTERS`` characters.
    """

    def parse_cell(markup: Column, colspan: Column) -> Column:
        count = greatest(when(colspan != "", colspan.cast("double")), lit(1.0))
        return struct(extract_plain_text(markup).alias("text"), count.alias("count"))

    def expand_colspans(cells: Column) -> Column:
        def sum_over_cells(value_fn: Callable[[Column], Column]) -> Column:
            return aggregate(cells, lit(0.0), lambda acc, cell: acc + value_fn(cell))

        def repeat_cell(cell: Column) -> Column:
            text = when(cell["text"] != "", cell["text"])
            return array_repeat(text, cell["count"].cast("int"))

        cell_count = sum_over_cells(lambda cell: cell["count"])
        repeated_chars = sum_over_cells(
            lambda cell: (cell["count"] - 1) * length(cell["text"])
        )
        within_limits = (cell_count <= MAX_ROW_CELLS) & (
            repeated_chars <= MAX_REPEATED_CHARACTERS
        )
        return when(within_limits, flatten(transform(cells, repeat_cell)))

    matches = (regexp_extract_all(row, lit(pattern)) for pattern in (_CELL, _CELL_SPAN))
    return bind_once(zip_with(*matches, parse_cell), expand_colspans)


def extract_plain_text(markup: Column) -> Column:
    """Strip tags, decode entities, and collapse and trim whitespace."""
    decoded = decode_entities(regexp_replace(markup, _TAG, ""))
    cleaned = trim(regexp_replace(decoded, _WHITESPACE, " "))
    return when(markup.rlike(_NEEDS_CLEANING), cleaned).otherwise(markup)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, leaving unknown entities unchanged."""
    return array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _ENTITY, 1)
    named_entities = from_json(lit(json.dumps(html5)), "map<string,string>")
    character = when(entity.startswith("#"), _decode_numeric_entity(entity)).otherwise(
        try_element_at(named_entities, entity)
    )
    decoded = concat(character, substr(piece, length(entity) + 2))
    return coalesce(when(piece.startswith("&"), decoded), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"#(\d+)", 1)
    hexadecimal = regexp_extract(entity, r"#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = coalesce(
        decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int")
    )
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(is_valid, translate(character, _C1_CONTROLS, _CP1252_REPLACEMENTS))
