"""Business rule tests on small synthetic leagues with hand-calculated expected results."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from coverline import Settings
from coverline.plans import catalog, events, features, odds, scores, wide_odds
from coverline.plans.games import TEAM_GAME_COLUMNS
from coverline.plans.history import History
from coverline.sources.inputs import Inputs
from tests.league import CROSSWALK, KICKOFF, event, make_game, make_quote
from tests.support import (
    parse_datetime,
    make_input_df,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture
def history(spark, tmp_path):
    def build_history(**tables):
        return History(
            Inputs(spark, write_inputs(tmp_path, team_crosswalk=CROSSWALK, **tables))
        )

    return build_history


def test_push_is_loss_for_both_sides_and_missing_line_is_null(history):
    team_games_df = history(
        team_scores=make_game(1)
        + make_game(2, "10.0", "Forfeit")
        + make_game(3, "Canceled")
        + make_game(4),
        feed_events=map(event, (1, 2, 3, 4)),
        odds_quotes=[
            make_quote(1, "Owls", -3.0),
            make_quote(1, "Foxes", 3.0, 0.0),
            make_quote(1, "Over", 45.0),
            make_quote(2, None, None, error_code="TIMEOUT"),
            make_quote(3, "Owls", -3.0),
        ],
    ).team_games
    columns = "team_score team_win team_win_ats opponent_win_ats over_win team_spread_prob".split()
    assert collect_sorted_rows(team_games_df, "event_id", "team", *columns) == [
        ("e1", "ash", 24, 1, 0, 0, 0, 0.6),
        ("e1", "zed", 21, 0, 0, 0, 0, None),
        ("e2", "ash", 10, None, None, None, None, None),
        ("e2", "zed", None, None, None, None, None, None),
    ]


def test_matching_uses_former_names_starts_at_midnight_and_adds_overrides(history):
    midnight = parse_datetime("2020-06-06 00:00")
    before_midnight = parse_datetime("2020-06-05 23:59:59")
    override = {
        "sport": "pro",
        "event_id": "e1",
        "event_start": midnight,
        "season": 2022,
    }
    override |= {
        "query_date": "2020-06-06T00:00:00Z",
        "team": "zed",
        "team_name": "Cubs",
    }
    lookup_df = history(
        team_scores=make_game(1, kickoff_datetime=midnight) * 2
        + make_game(2, kickoff_datetime=before_midnight),
        feed_events=[
            event(
                1, query_date="2020-06-06T00:00:00Z", home_team="OWLS", away_team="Cubs"
            ),
            event(2, query_date="2020-06-05T23:59:59Z"),
        ],
        event_overrides=[override, override | {"event_start": KICKOFF}],
    ).lookup
    assert collect_sorted_rows(lookup_df, "event_id", "team_name", "event_start") == [
        ("e1", "Cubs", midnight),
        ("e1", "Cubs", KICKOFF),
    ]


def test_fallback_home_team_applies_only_to_championship_games(history):
    event_scores_df = history(
        team_scores=make_game(1, week_no="SuperBowl", is_home_team=False)
        + make_game(2, is_home_team=False)
        + make_game(3, week_no="SuperBowl"),
        feed_events=map(event, (1, 2, 3)),
    ).event_scores
    assert collect_sorted_rows(
        event_scores_df, "event_id", "home_team", "home_score"
    ) == [
        ("e1", "Foxes", "21"),
        ("e3", "Foxes", "21"),
        ("e3", "Owls", "24"),
    ]


def test_closing_line_columns_fall_back_independently(spark):
    quotes = [
        make_quote(1, "Owls", -3.0, None),
        make_quote(1, "Owls", math.nan, math.nan),
        make_quote(1, "Owls", -2.5, 1.75, days_back=1),
        make_quote(1, "Owls", -2.5, 2.0, days_back=1),
        make_quote(1, "Foxes", 1.0, days_back=3),
        make_quote(2, "Owls", -6.0, bookmaker_title="FanDuel"),
    ]

    def collect_closing_lines(settings):
        wide_df = wide_odds.event_odds(
            make_input_df(spark, "odds_quotes", quotes), settings
        )
        lines_df = wide_odds.closing_lines(wide_df, settings)
        return collect_sorted_rows(
            lines_df, "event_id", "home_spread", "home_spread_price", "away_spread"
        )

    assert collect_closing_lines(Settings()) == [
        ("e1", -3.0, 1.875, None),
        ("e2", None, None, None),
    ]
    fanduel_settings = Settings(
        main_bookmaker_key="fanduel", main_bookmaker_title="FanDuel"
    )
    assert collect_closing_lines(fanduel_settings) == [
        ("e1", None, None, None),
        ("e2", -6.0, 2.5, None),
    ]


def test_form_requires_full_window_of_prior_games_per_team(history):
    away_scores = ["0", "30", "30", "30", "Forfeit", "0", "0", "30", "0"]
    weeks = range(1, 10)
    league = history(
        team_scores=[
            row
            for week in weeks
            for row in make_game(week, "24", away_scores[week - 1])
        ],
        feed_events=[
            event(week, away_team="Cubs" if week == 9 else "Foxes") for week in weeks
        ],
        odds_quotes=[make_quote(week, "Owls", -3.0) for week in weeks],
    )
    owls_rows = collect_sorted_rows(
        league.form.where("team = 'ash'"), "event_id", "team_win_window_3"
    )
    assert [win_rate for _, win_rate in owls_rows] == [
        None,
        None,
        None,
        1 / 3,
        0.0,
        None,
        None,
        None,
        2 / 3,
    ]

    shifted_start = expr("event_start + INTERVAL 150 DAYS * int(week_no)")
    multi_year_df = league.form.select(*TEAM_GAME_COLUMNS).withColumn(
        "event_start", shifted_start
    )
    columns = ("event_id", "team", *features.form_columns())
    assert collect_sorted_rows(
        features.with_form(multi_year_df), *columns
    ) == collect_sorted_rows(league.form, *columns)

    opponent_form = dict(
        collect_sorted_rows(league.matchups, "event_id", "opponent_team_win_window_3")
    )
    assert (opponent_form["e4"], opponent_form["e5"], "e9" in opponent_form) == (
        2 / 3,
        1.0,
        False,
    )
    assert (
        features.matchups(league.form, Settings(find_visitor_by_name=False)).count()
        == 9
    )
    assert collect_sorted_rows(features.dropped_matchups(league.form)) == [
        ("pro", "e9", 2022, "ash", "Foxes", "Cubs", "names_differ")
    ]


def test_form_does_not_leak_current_or_future_results(spark, data_root):
    form_df = History(Inputs(spark, str(data_root / "sf0.001"))).form
    start_times = sorted(set(collect_sorted_rows(form_df, "event_start")))
    cutoff = f"TIMESTAMP_NTZ '{start_times[len(start_times) // 2][0]}'"
    flipped_metrics = {
        m: expr(f"IF(event_start >= {cutoff}, 1 - {m}, {m})")
        for m in features.FORM_METRICS
    }
    flipped_df = features.with_form(
        form_df.select(*TEAM_GAME_COLUMNS).withColumns(flipped_metrics)
    )

    def collect_form(games_df, condition):
        return collect_sorted_rows(
            games_df.where(condition), "event_id", "team", *features.form_columns()
        )

    assert collect_form(flipped_df, f"event_start <= {cutoff}") == collect_form(
        form_df, f"event_start <= {cutoff}"
    )
    assert collect_form(flipped_df, f"event_start > {cutoff}") != collect_form(
        form_df, f"event_start > {cutoff}"
    )


def test_team_scores_use_latest_parseable_page_and_report_reject_reasons(spark):
    def make_row(
        date="January 3",
        time="1:00PM ET",
        venue="",
        opponent="Foxes",
        trailing_colspan=15,
    ):
        cells = ["1", "Sun", date, time, "", "W", "OT", "1-0", venue, opponent]
        return (
            "<tr>"
            + "".join(f"<td>{cell}" for cell in cells)
            + f"<td colspan={trailing_colspan}>"
        )

    def make_page(page_id, day_offset, rows):
        html = (
            None
            if rows is None
            else f"<table></table><table><tbody>{''.join(rows)}</table>"
        )
        fetch_fields = {
            "page_id": page_id,
            "fetched_at": KICKOFF + timedelta(days=day_offset),
            "html": html,
        }
        return {"sport": "pro", "team": "ash", "season": 2020} | fetch_fields

    latest_rows = [
        make_row(),
        make_row(venue="N", opponent=""),
        make_row(opponent="Bye Week"),
        make_row(date="Playoffs"),
    ]
    latest_rows += [make_row(time="TBD"), make_row(trailing_colspan=3)]
    pages = [
        make_page(9, 1, [make_row(opponent="Stale")]),
        make_page(2, 2, latest_rows),
    ]
    pages += [make_page(3, 3, None), make_page(4, 4, [])]
    parsed = scores.team_scores(make_input_df(spark, "score_pages", pages))
    columns = ("opponent", "is_home_team", "overtime", "kickoff_datetime")
    assert collect_sorted_rows(parsed.accepted(), *columns) == [
        ("Foxes", True, True, parse_datetime("2021-01-03 18:00")),
        (None, False, True, parse_datetime("2021-01-03 18:00")),
    ]
    assert collect_sorted_rows(
        parsed.rejected(), "page_id", "row_no", "reject_reason"
    ) == [
        (2, 5, "unreadable_kickoff"),
        (2, 6, "wrong_cell_count"),
        (3, None, "no_body"),
        (4, None, "empty_schedule"),
    ]


def test_probe_misses_delayed_game_when_on_time_game_matches(spark):
    start_times = {"a": "01T18:10", "hidden": "01T18:45"}
    start_times |= {"b": "02T18:45", "c": "02T19:40", "far": "02T19:41"}
    data = [
        {"id": event_id, "commence_time": f"2025-11-{start}:00Z"}
        for event_id, start in start_times.items()
    ]
    response = {"response_id": 1, "sport": "pro", "body": json.dumps({"data": data})}
    listings_df = events.parse_listings(
        make_input_df(spark, "event_responses", [response])
    )
    probe_rows = [
        {"sport": "pro", "kickoff_datetime": parse_datetime(f"2025-11-0{day} 18:00")}
        for day in (1, 2, 3)
    ]
    probes_df = make_input_df(spark, "extra_probes", probe_rows)
    assert collect_sorted_rows(
        events.find_events(probes_df, listings_df), "id", "query_commencetimeto"
    ) == [
        ("a", parse_datetime("2025-11-01 18:10")),
        ("b", parse_datetime("2025-11-02 19:40")),
        ("c", parse_datetime("2025-11-02 19:40")),
    ]
    coverage = [
        row[2:]
        for row in collect_sorted_rows(events.probe_coverage(probes_df, listings_df))
    ]
    assert coverage == [(1, 2, 10, 1), (0, 2, 100, 0), (0, 0, 100, 0)]


def test_errors_never_replace_odds_and_empty_responses_are_ignored(spark):
    def make_odds_body(price, bookmaker="fanduel"):
        markets = [{"key": "h2h", "outcomes": [{"name": "Owls", "price": price}]}]
        return json.dumps(
            {"data": {"bookmakers": [{"key": bookmaker, "markets": markets}]}}
        )

    error_body = json.dumps({"error_code": "BUSY"})
    # The truncated body is synthetic test data.
    attempts = [
        ("e1", error_body),
        ("e2", error_body),
        ("e2", make_odds_body(2, "unwanted")),
        ("e3", make_odds_body(3)),
    ]
    attempts += [
        ("e3", make_odds_body(4)),
        ("e3", error_body),
        ("e3", '{"data":'),
        ("e4", "{}"),
    ]
    request = {"sport": "pro", "days_back": 0, "fetched_at": KICKOFF}
    responses = [
        request | {"response_id": response_id, "event_id": event_id, "body": body}
        for response_id, (event_id, body) in enumerate(attempts)
    ]
    existing_quotes = [
        make_quote(1, "Owls", -3.0),
        make_quote(2, None, None, error_code="TIMEOUT"),
    ]
    replacements = odds.select_replacement_quotes(
        odds.parse_odds_responses(make_input_df(spark, "odds_responses", responses)),
        make_input_df(spark, "odds_quotes", existing_quotes),
    )
    accepted = collect_sorted_rows(
        replacements.accepted(), "event_id", "outcome_price", "error_code"
    )
    assert accepted == [("e2", None, "BUSY"), ("e3", 4.0, None)]
    rejected = collect_sorted_rows(replacements.rejected(), "body", "reject_reason")
    assert rejected == [('{"data":', "malformed_json")]


def test_catalog_records_merge_across_partial_lists(spark):
    bodies = [
        '[{"key": "pro", "title": "Old"}, {"key": "youth", "active": true}, {"title": "No key"}]',
        '[{"key": "pro", "title": "Newer"}, {"key": "pro", "title": "Newest"}]',
        '{"error_code": "BUSY", "key": "not a list"}',
    ]
    responses = [
        {
            "response_id": response_id,
            "endpoint": "sports",
            "fetched_at": KICKOFF,
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    sports = catalog.sports(make_input_df(spark, "catalog_responses", responses))
    assert collect_sorted_rows(sports.accepted(), "sport", "title", "active") == [
        ("pro", "Newest", None),
        ("youth", None, True),
    ]
    assert collect_sorted_rows(sports.rejected(), "response_id", "reject_reason") == [
        (2, "unexpected_shape")
    ]


def test_examples_from_column_pruned_form_match_full_form(spark, data_root):
    history = History(Inputs(spark, str(data_root / "sf0.001")))
    for feature_names in (
        ["team_spread_abs"],
        ["opponent_team_win_window_3", "over_win_window_7"],
    ):
        full_df = features.examples(
            history.matchups, feature_names, features.COVER_LABEL, carry=["team"]
        )
        pruned_df = history.examples(
            feature_names, features.COVER_LABEL, carry=["team"]
        )
        assert pruned_df.dtypes == full_df.dtypes
        assert collect_sorted_rows(pruned_df) == collect_sorted_rows(full_df) != []
