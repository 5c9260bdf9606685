"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

from __future__ import annotations

import copy
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from coverline.sources.schemas import INPUT_TABLES
from tests.support import write_inputs

NULLABLE_COLUMNS = {
    "catalog_responses": ["sport", "body"],
    "score_pages": ["html"],
    "event_responses": ["body"],
    "odds_responses": ["body"],
    "odds_snapshots": ["home_team", "away_team", "bookmakers"],
    "team_scores": ["week_no", "opponent", "team_score", "opponent_score"],
    "feed_events": ["home_team", "away_team", "input_date"],
    "odds_quotes": [
        "snapshot_time",
        "home_team",
        "bookmaker_key",
        "bookmaker_title",
        "market_key",
        "market_last_update",
        "outcome_name",
        "outcome_price",
        "outcome_point",
    ],
}
TABLES_ALLOWING_DUPLICATES = (
    "odds_snapshots",
    "team_crosswalk",
    "extra_probes",
    "event_overrides",
    "team_scores",
    "feed_events",
    "odds_quotes",
)


def write_dirty_copy(source: Path, target: Path, seed: int = 7) -> str:
    """Copy the tables in ``source``, adding nulls, NaNs, duplicates, ties, conflicts and key skew."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source / f"{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }

    def sample_rows(rows: list, fraction: float) -> list:
        return rng.sample(rows, math.ceil(len(rows) * fraction))

    def add_variants(name: str, fraction: float, **choices: list) -> None:
        for row in sample_rows(tables[name], fraction):
            tables[name].append(
                row | {key: rng.choice(v) for key, v in choices.items()}
            )

    add_variants(
        "team_scores", 0.05, team_score=["7", " 24.0 ", "31.9", "Forfeit", "Canceled"]
    )
    add_variants("team_scores", 0.03, week_no=["SuperBowl"], is_home_team=[True, False])
    add_variants(
        "odds_quotes",
        0.02,
        outcome_price=[math.nan, 0.0],
        outcome_point=[math.nan, 2.5],
    )
    add_variants("odds_quotes", 0.002, error_code=["TIMEOUT"])
    team_names = [entry["sports_odds_name"] for entry in tables["team_crosswalk"]]
    add_variants("team_crosswalk", 0.2, alt_name_2=team_names)

    for i, event in enumerate(sample_rows(tables["feed_events"], 0.3)):
        name = event["home_team"] or ""
        typo_pos = rng.randrange(len(name) + 1)
        shifted_time = event["commence_time"] + timedelta(
            hours=rng.choice([0, 24, 25, 48, 72, -72])
        )
        relisted = {
            "id": f"relisted{i}",
            "commence_time": shifted_time,
            "query_date": "unasked",
        }
        misspelt = (
            name[:typo_pos]
            + "ß" * rng.randrange(3)
            + name[typo_pos + rng.randrange(5) :]
        )
        tables["feed_events"].append(event | relisted | {"home_team": misspelt})

    snapshots = list(
        {row["snapshot_id"]: row for row in tables["odds_snapshots"]}.values()
    )
    hot_event = copy.copy(snapshots[0])
    for snapshot in sample_rows(snapshots, 1 / 3):
        lead_time = timedelta(
            days=rng.choice([0, 1]), seconds=rng.randrange(-40, 120) / 2
        )
        snapshot.update(
            {key: hot_event[key] for key in ("sport", "event_id", "commence_time")}
        )
        snapshot["snapshot_time"] = hot_event["commence_time"] - lead_time
    for snapshot in snapshots:
        _corrupt_nested(snapshot["bookmakers"], rng)
    tables["odds_snapshots"] = snapshots

    for name, columns in NULLABLE_COLUMNS.items():
        for column in columns:
            for row in sample_rows(tables[name], 0.01):
                row[column] = None
    for name in TABLES_ALLOWING_DUPLICATES:
        tables[name] += sample_rows(tables[name], 0.1)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_inputs(target, **tables)


def _corrupt_nested(items: list | None, rng: random.Random) -> None:
    if not items:
        return
    if rng.random() < 0.1:
        items.append(copy.deepcopy(items[0]))
    for item in items:
        for key, value in item.items():
            if rng.random() < 0.02:
                item[key] = None
            elif isinstance(value, list):
                _corrupt_nested(value, rng)
            elif isinstance(value, float) and rng.random() < 0.1:
                item[key] = rng.choice([math.nan, value + 1])
    if rng.random() < 0.03:
        items.append(None)
