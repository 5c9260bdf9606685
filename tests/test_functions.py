"""Column expression tests with hand-computed results. The malformed HTML and JSON are synthetic."""

from __future__ import annotations

import html
import math
import random

from pyspark.sql.functions import col, lit, split_part, struct, transform

from coverline.functions import numbers, times
from coverline.functions.html import row_cells, extract_table_rows
from coverline.functions.json import parse_body
from coverline.runtime import create_small_dataframe
from tests.support import parse_datetime


def evaluate(spark, expression, values, kind="string"):
    """Evaluate ``expression`` on each value in a Spark task, not during plan optimization."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {kind}"
    ).coalesce(1)
    return [
        row[0] for row in df.select(expression(col("value")).alias("result")).collect()
    ]


def assert_maps(spark, expression, cases, kind="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, kind), strict=True)) == cases
    )


def test_kickoff_parsing_handles_year_rollover_and_dst(spark):
    def parse_utc_kickoff(text):
        date, time_of_day = (split_part(text, lit("|"), lit(part)) for part in (1, 2))
        local_time = times.parse_local_kickoff(date, time_of_day, lit(2023), (1, 2))
        return times.to_utc(local_time, "America/New_York")

    cases = {
        "September 10|8:20PM ET": parse_datetime("2023-09-11 00:20"),
        "January 3|1:00PM ET": parse_datetime("2024-01-03 18:00"),
        "February 29|12:00PM ET": parse_datetime("2024-02-29 17:00"),
        "December 31|12:05AM ET": parse_datetime("2023-12-31 05:05"),
        "October 1|9:30AM": parse_datetime("2023-10-01 13:30"),
        "November 31|1:00PM ET": None,
        "Playoffs|1:00PM ET": None,
        "Smarch 3|1:00PM ET": None,
        "October 1|TBD": None,
        "October 1|13:00PM ET": None,
        None: None,
    }
    assert_maps(spark, parse_utc_kickoff, cases)


def test_iso_timestamps_round_trip_in_session_time_zone_dst_gap(spark):
    cases = {
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00Z",
        "2024-02-30T10:00:00Z": None,
        "2024-02-10T24:00:00Z": None,
        "2024-02-10 10:00:00": None,
        "2024-02-10T10:00:00Z\n": None,
        "TBD": None,
    }
    assert_maps(spark, lambda text: times.format_iso(times.parse_iso(text)), cases)


def test_time_arithmetic_ignores_session_time_zone(spark):
    def derive_time_fields(time):
        since_midnight = times.whole_seconds(times.timestamp("2024-03-10"), time)
        return struct(
            time - times.days(1), times.truncate_to_hour(time), since_midnight
        )

    cases = {
        parse_datetime("2024-03-10 02:30:00.5"): (
            parse_datetime("2024-03-09 02:30:00.5"),
            parse_datetime("2024-03-10 02:00"),
            9000,
        ),
        parse_datetime("2024-03-10 04:00"): (
            parse_datetime("2024-03-09 04:00"),
            parse_datetime("2024-03-10 04:00"),
            14400,
        ),
    }
    assert_maps(spark, derive_time_fields, cases, "timestamp_ntz")


def test_parse_score_returns_integer_or_null(spark):
    cases = {"24": 24, " 24.0 ": 24, "24.9": 24, "-3": -3}
    cases |= dict.fromkeys(["Canceled", "21*", "24d", "NaN", "", "1e30", None])
    assert_maps(spark, numbers.parse_score, cases)


def test_american_odds(spark):
    cases = {1.91: -110, 1.5: -200, 2.0: 100, 3.25: 225}
    cases |= dict.fromkeys([1.0, 0.0, -110.0, math.nan, None])
    assert_maps(spark, numbers.american_odds, cases, "double")


def test_parse_body_accepts_only_complete_strict_json(spark):
    malformed = [
        "",
        "<html>",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        "{}{}",
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":1},"x":1',
        '{"a":1},"x":null',
        '{"a":1},{"a":2}',
        '{"a":"many"},"x"] y',
    ]
    malformed += [
        '{"a":1},"body_ended":true} junk',
        '{"a":1}},"x":{"y":1',
        '1},"fields":{"a":{}',
    ]
    cases = {
        '{"b":["x",{"c":"y"},7,[],"{}"],"a":2}': (
            (2.0, [None, ("y",), None, None, None]),
            None,
        ),
        '{"a":"1.5","b":{"c":"y"}}': ((None, None), None),
        '{"a":true,"b":[{"c":7}]}': ((None, [("7",)]), None),
        '{"a":1,"unknown":[{}]}': ((1.0, None), None),
        ' {\n "b": [{"c": "\\u00e9"}, null] }\n': ((None, [("é",), None]), None),
        '{"a":"many","b":[]}': ((None, []), None),
        "[]": (None, "unexpected_shape"),
        "null": (None, "unexpected_shape"),
        None: (None, "no_body"),
        '{"b":[{"c":"x"},],"a":2}': (None, "malformed_json"),
    } | dict.fromkeys(malformed, (None, "malformed_json"))
    bodies_df = create_small_dataframe(
        spark, [(body,) for body in cases], "body string"
    )
    schema = "struct<a double, b array<struct<c string>>>"
    parsed = bodies_df.select("body", parse_body(col("body"), schema)).collect()
    assert {body: (document, reason) for body, document, reason in parsed} == cases


def second_table(page):
    return transform(extract_table_rows(page, 2), row_cells)


def test_extracts_second_table_from_noisy_html(spark):
    first = "<table><tr><td>facts</td></tr></table>"
    cases = {
        f"<!-- {first} -->{first}<table><tbody><tr><td>a</td></tr></tbody></table>{first}": [
            ["a"]
        ],
        f"<script>{first}</script>{first}<table><tr><td>a</table>": [["a"]],
        f"{first}<TABLE><TBODY><TR><TH>a<TD>b<TR></TABLE>": [["a", "b"], []],
        f"{first}<table><thead><tr><th>h</thead><tr><td>a<tfoot><tr><td>f</table>": [
            ["a"]
        ],
        f"{first}<table><tr><td>a</td><!-- <td>b</td> --><td></td></tr></table>": [
            ["a", None]
        ],
        f"{first}<table><tr><th>h<tbody><tr><td>a</tbody><tr><td>x<tbody><tr><td>b</table>": [
            ["a"],
            ["b"],
        ],
        f"{first}<table><tbody></tbody></table>": [],
        f"{first}<table><tbody><tr><td>cut short</td></tr>": None,
        f"{first}<!-- never closed {first}": None,
        first: None,
        None: None,
    }
    assert_maps(spark, second_table, cases)


def test_row_cells_cleans_text_and_expands_colspan(spark):
    cases = {
        "<td colspan=2>a</td><td COLSPAN='3'></td>": ["a", "a", None, None, None],
        '<td colspan="0">a</td><td colspan="x">b</td><td data-colspan="2">c</td>': [
            "a",
            "b",
            "c",
        ],
        '<td title="x > colspan=3">a</td>': ["a"],
        '<td> <a href="/x"><b>New</b>\n\tTown</a><br> </td>': ["New Town"],
        "<td>&nbsp;</td><td>1:00PM&nbsp;ET</td>": [None, "1:00PM ET"],
        "<td>&Eacute;&#252;&#x1F3C8;&apos;</td>": ["Éü🏈'"],
        "<td>&amp;lt; &lt;b&gt; A&B &nosuch; &#0;</td>": ["&lt; <b> A&B &nosuch; &#0;"],
        "<td>1 < 2</td>": ["1 < 2"],
        "<td>&#150;&#x80;&#129;</td>": ["–€\x81"],
        "<td colspan=1500>a</td>": ["a"] * 1500,
        "<td>a</td><td colspan=99999999999>b</td>": None,
    }
    assert_maps(spark, row_cells, cases)


def test_large_html_table_round_trips(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("ab<>&\"'é;#", k=6)) for _ in range(12_000)]
    table = [words[start : start + 4] for start in range(0, len(words), 4)]
    rendered = "".join(
        "<tr>" + "".join(f"<td>{html.escape(cell)}</td>" for cell in row) + "</tr>"
        for row in table
    )
    long_cell = "<tr><td>" + "<b>x</b>" * 50_000 + "</td></tr>"
    page = f"<table></table><table><tbody>{rendered}{long_cell}</tbody></table>"
    assert evaluate(spark, second_table, [page]) == [[*table, ["x" * 50_000]]]
