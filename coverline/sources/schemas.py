"""Schemas for the input tables and the JSON response bodies they contain.

All ``timestamp_ntz`` values are in UTC. Prices are decimal odds.
"""

# The cells of a schedule row, in page order.
SCHEDULE_CELLS = (
    "week_no",
    "kickoff_day_of_week",
    "kickoff_date",
    "kickoff_time",
    "data_set",
    "w_or_l",
    "overtime",
    "win_loss_record",
    "is_home_team",
    "opponent",
    "team_score",
    "opponent_score",
    "team_first_downs",
    "team_total_yards",
    "team_pass_yards",
    "team_rush_yards",
    "team_turnovers",
    "team_first_downs_d",
    "team_total_yards_d",
    "team_pass_yards_d",
    "team_rush_yards_d",
    "team_turnovers_d",
    "expected_points_offense",
    "expected_points_defense",
    "expected_points_special_teams",
)

_SCHEDULE_COLUMNS = ", ".join(
    f"{name} {'boolean' if name in ('overtime', 'is_home_team') else 'string'}"
    for name in SCHEDULE_CELLS
)

INPUT_TABLES = {
    # Raw landed files, one row per fetch.
    "catalog_responses": """
        response_id bigint, endpoint string, sport string, fetched_at timestamp_ntz,
        body string""",
    "score_pages": """
        page_id bigint, sport string, team string, season int, fetched_at timestamp_ntz,
        html string""",
    "event_responses": "response_id bigint, sport string, fetched_at timestamp_ntz, body string",
    "odds_responses": """
        response_id bigint, sport string, event_id string, days_back int,
        commence_time_0 timestamp_ntz, fetched_at timestamp_ntz, body string""",
    "odds_snapshots": """
        snapshot_id bigint, sport string, event_id string, snapshot_time timestamp_ntz,
        received_at timestamp_ntz, commence_time timestamp_ntz, home_team string, away_team string,
        bookmakers array<struct<
            bookmaker_key string, bookmaker_title string, bookmaker_last_update timestamp_ntz,
            markets array<struct<
                market_key string, market_last_update timestamp_ntz,
                outcomes array<struct<
                    outcome_name string, outcome_price double, outcome_point double>>>>>>""",
    # Manually maintained reference tables.
    "team_crosswalk": """
        sport string, sports_odds_name string, sports_ref_name string, alt_name_1 string,
        alt_name_2 string""",
    "extra_probes": "sport string, kickoff_datetime timestamp_ntz",
    "event_overrides": """
        event_id string, sport string, event_start timestamp_ntz, query_date string, team string,
        team_name string, season int""",
    # Historical data, in the source schemas.
    "team_scores": f"""
        sport string, {_SCHEDULE_COLUMNS}, season int, team string,
        kickoff_datetime timestamp_ntz, kickoff_timezone string""",
    "feed_events": """
        id string, sport string, commence_time timestamp_ntz, home_team string, away_team string,
        input_date timestamp_ntz, previous_timestamp timestamp_ntz, next_timestamp timestamp_ntz,
        event_start timestamp_ntz, query_date string, query_commencetimefrom timestamp_ntz,
        query_commencetimeto timestamp_ntz""",
    "odds_quotes": """
        event_id string, sport string, snapshot_time timestamp_ntz,
        previous_timestamp timestamp_ntz, next_timestamp timestamp_ntz, sport_key string,
        commence_time timestamp_ntz, home_team string, away_team string, bookmaker_key string,
        bookmaker_title string, bookmaker_last_update timestamp_ntz, market_key string,
        market_last_update timestamp_ntz, outcome_name string, outcome_price double,
        outcome_point double, days_back int, commence_time_0 timestamp_ntz, error_code string""",
}

SPORTS_BODY_SCHEMA = """array<struct<
    key string, group string, title string, description string, active boolean,
    has_outrights boolean>>"""

PARTICIPANTS_BODY_SCHEMA = "array<struct<id string, full_name string>>"

LISTING_BODY_SCHEMA = """struct<
    error_code string, timestamp string, previous_timestamp string, next_timestamp string,
    data array<struct<id string, commence_time string, home_team string, away_team string>>>"""

# Covers both success and error responses to an odds request.
ODDS_BODY_SCHEMA = """struct<
    error_code string, timestamp string, previous_timestamp string, next_timestamp string,
    data struct<
        sport_key string, commence_time string, home_team string, away_team string,
        bookmakers array<struct<
            key string, title string, last_update string,
            markets array<struct<
                key string, last_update string,
                outcomes array<struct<name string, price double, point double>>>>>>>>"""
