"""A synthetic two-team league, small enough to compute expected results by hand."""

from __future__ import annotations

from datetime import timedelta

from tests.support import parse_datetime

KICKOFF = parse_datetime("2022-09-11 17:00")
CROSSWALK = [
    {"sport": "pro", "sports_ref_name": "ash", "sports_odds_name": "Owls"},
    {
        "sport": "pro",
        "sports_ref_name": "zed",
        "sports_odds_name": "Foxes",
        "alt_name_2": "Cubs",
    },
]


def make_game(week, home_score="24", away_score="21", **changes):
    """Return one row per team for a game in which the Owls host the Foxes."""
    common_fields = {
        "sport": "pro",
        "season": 2022,
        "week_no": str(week),
        "overtime": False,
    }
    common_fields["kickoff_datetime"] = KICKOFF + timedelta(weeks=week)
    team_rows = [
        ("ash", "Foxes", True, home_score, away_score),
        ("zed", "Owls", False, away_score, home_score),
    ]
    columns = ("team", "opponent", "is_home_team", "team_score", "opponent_score")
    return [
        common_fields | dict(zip(columns, row, strict=True)) | changes
        for row in team_rows
    ]


def event(week, **changes):
    query_date = (KICKOFF + timedelta(weeks=week)).strftime("%Y-%m-%dT%H:%M:%SZ")
    teams = {"home_team": "Owls", "away_team": "Foxes"}
    return (
        {"sport": "pro", "id": f"e{week}", "query_date": query_date} | teams | changes
    )


def make_quote(week, outcome_name, point, price=2.5, **changes):
    return {
        "sport": "pro",
        "event_id": f"e{week}",
        "days_back": 0,
        "home_team": "Owls",
        "away_team": "Foxes",
        "bookmaker_title": "DraftKings",
        "market_key": "totals" if outcome_name in ("Over", "Under") else "spreads",
        "outcome_name": outcome_name,
        "outcome_point": point,
        "outcome_price": price,
    } | changes
