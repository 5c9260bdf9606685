"""Test the reports on a small synthetic league with hand-computed expected results.

The Owls host the Foxes each week. They win week 1 by 3 against a spread of -3, win week 2 by 20
against -7, and lose week 3 by 10 against +1. Week 4 has no event, and week 5 has no result.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import pytest

from coverline.jobs import bronze, teams
from coverline.models import screening
from coverline.plans import records
from coverline.runtime import create_small_dataframe
from coverline.sources.store import Store
from tests.league import CROSSWALK, KICKOFF, event, make_game, make_quote
from tests.support import assert_same_rows, collect_sorted_rows, write_inputs


def make_bookmaker_quote(week, name, point, price=2.0, book="draftkings", **overrides):
    title = {"draftkings": "DraftKings"}.get(book, book)
    return (
        make_quote(week, name, point, price, bookmaker_key=book, bookmaker_title=title)
        | overrides
    )


def make_moneyline_quotes(week, home_price, away_price):
    outcomes = (("Owls", home_price), ("Foxes", away_price))
    return [
        make_bookmaker_quote(week, name, None, price, market_key="h2h")
        for name, price in outcomes
    ]


def make_snapshot(snapshot_id, hours_before, **bookmakers):
    """Build an odds snapshot from a (home spread, home price, away price) tuple per bookmaker."""

    def make_markets(home_spread, home_price, away_price):
        moneyline = [{"outcome_name": "Owls", "outcome_price": home_price}]
        moneyline += [{"outcome_name": "Foxes", "outcome_price": away_price}]
        spread = [{"outcome_name": "Owls", "outcome_point": home_spread}]
        markets = {"spreads": spread, "h2h": moneyline}
        return [
            {"market_key": key, "outcomes": outcomes}
            for key, outcomes in markets.items()
        ]

    return {
        "snapshot_id": snapshot_id,
        "sport": "pro",
        "event_id": "e1",
        "commence_time": KICKOFF,
        "snapshot_time": KICKOFF - timedelta(hours=hours_before),
        "home_team": "Owls",
        "away_team": "Foxes",
        "bookmakers": [
            {"bookmaker_key": k, "markets": make_markets(*v)}
            for k, v in bookmakers.items()
        ],
    }


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    odds = []
    for week, spread in ((1, -3.0), (2, -7.0), (3, 1.0)):
        odds += [
            make_bookmaker_quote(week, "Owls", spread),
            make_bookmaker_quote(week, "Foxes", -spread),
        ]
    odds += [
        make_bookmaker_quote(1, "Owls", -1.0, days_back=7),
        make_bookmaker_quote(1, "Owls", -5.0, days_back=3),
    ]
    odds += [
        make_bookmaker_quote(1, "Owls", -4.0, book="b"),
        make_bookmaker_quote(1, "Owls", -8.0, price=1.0, book="c"),
    ]
    odds += [make_bookmaker_quote(1, "Over", 40.0)] * 2 + [
        make_quote(5, None, None, None, error_code="TIMEOUT")
    ]
    odds += (
        make_moneyline_quotes(1, 1.25, 4.0)
        + make_moneyline_quotes(2, 1.25, 5.0)
        + make_moneyline_quotes(3, 1.25, 5.0)
    )
    conflicting_scores = make_game(3, "10", "20")
    conflicting_scores[1]["team_score"] = "21"
    return write_inputs(
        tmp_path_factory.mktemp("league"),
        team_crosswalk=[
            *CROSSWALK,
            *CROSSWALK,
            CROSSWALK[0] | {"sports_ref_name": "elm"},
        ],
        team_scores=make_game(1)
        + make_game(2, "30", "10")
        + conflicting_scores
        + make_game(4),
        feed_events=[event(week, commence_time=KICKOFF) for week in (1, 2, 3, 5)],
        odds_quotes=odds,
        odds_snapshots=[
            make_snapshot(1, 4, a=(-2.0, 2.5, 1.5), b=(-1.0, 1.6, 2.0)),
            make_snapshot(2, 1, a=(-6.0, 2.0, 2.0)),
        ],
    )


def test_fade_home_backtest_handles_wins_pushes_and_losses(spark):
    schema = """sport string, event_start timestamp_ntz, team_win_ats_window_7 double,
        opponent_team_win_ats_window_7 double, opponent_spread_price double,
        opponent_spread double, team_margin int, opponent_win_ats int"""
    games = [(0, 0.2, 1, 1), (1, 0.2, 3, 0), (1, 0.2, 9, 0), (2, 0.9, 1, 1)]
    rows = [
        ("pro", KICKOFF + timedelta(days), form, 0.5, 2.5, 3.0, *outcome)
        for days, form, *outcome in games
    ]
    assert collect_sorted_rows(
        records.fade_home_backtest(create_small_dataframe(spark, rows, schema))
    ) == [
        ("pro", date(2022, 9, 11), 1, 1, 0, 1.5, 1.5, 0.0),
        ("pro", date(2022, 9, 12), 2, 0, 1, -1.0, 0.5, 1.0),
    ]


def test_computes_feature_profile_and_season_folds(spark):
    rows = [(2021, "train", 0, 1.0, 5.0), (2021, "train", 1, 3.0, 5.0)]
    rows += [(2022, "train", 1, None, 5.0), (2024, "test", None, 9.0, 9.0)]
    games_df = create_small_dataframe(
        spark, rows, "season int, split string, label int, x double, flat double"
    )
    assert_same_rows(
        collect_sorted_rows(
            screening.feature_profile(games_df, ["x", "flat"], "label")
        ),
        [
            ("x", 2, 1, 2.0, 1.0, 1.0, 3.0, 1.0),
            ("flat", 3, 0, 5.0, 0.0, 5.0, 5.0, None),
        ],
    )
    assert collect_sorted_rows(screening.season_folds(games_df.fillna(0), "label")) == [
        (2021, "train", 0, 2, 2, 1, 3, 1),
        (2022, "train", 1, 2, 1, 1, 3, 2),
        (2024, "test", None, 2, 1, 0, 1, 3),
    ]


def make_score_page(page_id, *rows):
    html = (
        "<table></table><table><tbody>"
        + "".join(f"<tr>{row}" for row in rows)
        + "</table>"
    )
    return {
        "page_id": page_id,
        "sport": "pro",
        "team": "ash",
        "season": 2022,
        "html": html,
    }


def test_row_with_too_many_cells_is_quarantined_not_truncated(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, score_pages=[make_score_page(7, "<td colspan=2000000000>")]
    )
    store = Store(spark, f"{tmp_path}/store")
    assert bronze.bronze_scores(spark, input_dir, store.root).isEmpty()
    rejected_df = store.quarantine("bronze_scores").read()
    assert collect_sorted_rows(rejected_df, "page_id", "reject_reason") == [
        (7, "too_many_cells")
    ]
    assert bronze.scan_score_tables(spark, input_dir).isEmpty()


def test_skips_invalid_array_elements_and_rejects_json_with_trailing_data(
    spark, tmp_path
):
    events = {"data": ["x", {"id": "e1", "commence_time": "2025-01-31T18:00:00Z"}]}
    markets = [7, {"key": "h2h", "outcomes": ["x", {"name": "Owls", "price": 2}, None]}]
    odds = {"data": {"bookmakers": [True, {"key": "fanduel", "markets": markets}]}}

    def make_responses(payload):
        bodies = [
            json.dumps(payload) + suffix
            for suffix in ("", ',"x":1', ',"body_ended":true} x')
        ]
        common_fields = {"sport": "pro", "endpoint": "sports"}
        return [
            common_fields | {"response_id": n, "body": body}
            for n, body in enumerate(bodies)
        ]

    input_dir = write_inputs(
        tmp_path,
        event_responses=make_responses(events),
        odds_responses=make_responses(odds),
        catalog_responses=make_responses([3, {"key": "a", "active": True}]),
    )
    store = Store(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(
        bronze.scan_event_listings(spark, input_dir), "response_id", "entry_no"
    ) == [(0, 2)]
    quotes_df = bronze.bronze_odds(spark, input_dir, store.root)
    assert collect_sorted_rows(
        quotes_df, "response_id", "outcome_name", "outcome_price"
    ) == [(0, "Owls", 2.0)]
    sports_df = bronze.ingest_sports(spark, input_dir, store.root)
    assert collect_sorted_rows(sports_df, "sport", "active") == [("a", True)]
    for table_name in ("bronze_odds", "bronze_sports"):
        rejected_rows = collect_sorted_rows(
            store.quarantine(table_name).read(), "response_id", "reject_reason"
        )
        assert rejected_rows == [(1, "malformed_json"), (2, "malformed_json")]
