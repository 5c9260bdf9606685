"""Tests for bronze scans on adversarial input. All pages and response bodies are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from coverline.functions.html import MAX_ROW_CELLS
from coverline.functions.json import parse_body
from coverline.jobs import bronze
from coverline.runtime import create_small_dataframe
from coverline.sources.store import Store
from tests.support import collect_sorted_rows, write_inputs


def test_oversized_rows_are_quarantined_without_affecting_other_rows(spark, tmp_path):
    oversized_rows = [
        f"<td colspan={MAX_ROW_CELLS + 1}>x",
        f"<td colspan={'9' * 400}>",
        f"<td colspan=900000>{'long' * 5000}",
    ]
    schedules = [
        ["<td>a", *oversized_rows, "<td colspan=2>b"],
        [f"<td colspan={MAX_ROW_CELLS}>c"],
    ]
    pages = [
        {
            "page_id": page_id,
            "html": f"<table></table><table><tr>{'<tr>'.join(rows)}</table>",
        }
        for page_id, rows in enumerate(schedules)
    ]
    store = Store(spark, str(tmp_path / "store"))
    scanned_df = bronze.scan_score_tables(
        spark, write_inputs(tmp_path, score_pages=pages), store.root
    )
    summary_df = scanned_df.selectExpr(
        "page_id", "row_no", "size(cells)", "array_distinct(cells)"
    )
    assert collect_sorted_rows(summary_df) == [
        (0, 1, 1, ["a"]),
        (0, 5, 2, ["b"]),
        (1, 1, MAX_ROW_CELLS, ["c"]),
    ]
    rejected_df = store.quarantine("bronze_schedule_cells").read()
    expected = [
        (0, row_no, "too_many_cells", markup)
        for row_no, markup in enumerate(oversized_rows, 2)
    ]
    assert (
        collect_sorted_rows(rejected_df, "page_id", "row_no", "reject_reason", "markup")
        == expected
    )


def test_duplicate_json_key_uses_last_value_with_or_without_invalid_element(
    spark, tmp_path
):
    event_json = '{"id":"first","commence_time":"2025-01-31T18:00:00Z","id":"last"}'
    bodies = [
        f'{{"u":1,"u":2,"data":[],"data":[{event_json}{suffix}]}}'
        for suffix in ("", ',"x"')
    ]
    responses = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    listings_df = bronze.scan_event_listings(
        spark, write_inputs(tmp_path, event_responses=responses)
    )
    assert collect_sorted_rows(listings_df, "response_id", "entry_no", "id") == [
        (0, 1, "last"),
        (1, 1, "last"),
    ]


def make_random_json(rng, depth):
    """Generate random JSON with mixed value types, using a small key set to produce duplicate keys."""
    kind = rng.choice("v" if depth == 0 else "vaooo" if depth % 2 else "vvaao")
    values = [
        make_random_json(rng, depth - 1)
        for _ in range(rng.randrange(5) * (kind != "v"))
    ]
    if kind == "o":
        return (
            "{" + ",".join(f'"{rng.choice("abcu")}":{value}' for value in values) + "}"
        )
    scalar = rng.choice(
        [None, True, 7, -1.5, "", "'", "1.5", "{}", 'say "\\', "true", "é"]
    )
    return (
        f"[{','.join(values)}]"
        if kind == "a"
        else json.dumps(scalar, ensure_ascii=False)
    )


def as_text(value):
    """Serialize ``value`` to JSON, treating a tuple of key-value pairs as an object."""
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(
                f"{as_text(key)}:{as_text(field_value)}" for key, field_value in value
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(as_text, value))}]"
    return json.dumps(value, ensure_ascii=False)


def conform_to_type(value, kind):
    if isinstance(kind, dict) and isinstance(value, tuple):
        return tuple(
            conform_to_type(dict(value).get(name), field_type)
            for name, field_type in kind.items()
        )
    if isinstance(kind, list) and isinstance(value, list):
        return [conform_to_type(element, *kind) for element in value]
    if kind is str and value is not None:
        return value if isinstance(value, str) else as_text(value)
    return (
        value if type(value) is kind or (kind is float and type(value) is int) else None
    )


def test_parse_body_matches_reference_parser_on_fuzzed_json(spark):
    rng = random.Random(3)
    bodies = {make_random_json(rng, 3) for _ in range(3000)}
    for body in sorted(bodies)[::3]:
        drop_index = rng.randrange(len(body))
        bodies.add(body[:drop_index] + body[drop_index + 1 :])

    def parse_with_stdlib(body):
        try:
            value = json.loads(body, object_pairs_hook=tuple)
        except ValueError:
            return None, "malformed_json"
        document = conform_to_type(
            value, {"a": float, "b": [{"a": bool, "c": str}], "c": str}
        )
        return document, None if document else "unexpected_shape"

    schema = "struct<a double, b array<struct<a boolean, c string>>, c string>"
    bodies_df = create_small_dataframe(
        spark, [(body,) for body in bodies], "body string"
    )
    for body, *actual in bodies_df.select(
        "body", parse_body(col("body"), schema)
    ).collect():
        assert tuple(actual) == parse_with_stdlib(body), body
