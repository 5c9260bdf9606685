"""Numeric box score statistics per team and event."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    struct,
    when,
)

from coverline.operators.hot_keys import splittable_join
from coverline.plans.matching import matched_scores
from coverline.plans.odds import EVENT_KEY
from coverline.sources.schemas import SCHEDULE_CELLS
from coverline.sources.store import ValidatedRows

TEAM_EVENT_KEY = (*EVENT_KEY, "team")
STAT_COLUMNS = SCHEDULE_CELLS[SCHEDULE_CELLS.index("team_score") :]

# Group 1 captures the full number and group 2 its integer part.
_DECIMAL_PATTERN = r"\A *(([+-]?[0-9]+)(?:\.[0-9]+)?) *\z"


def box_scores(scores: DataFrame, lookup: DataFrame) -> ValidatedRows:
    """Return one row per team and event for all played games, regardless of venue or week.

    Stats are compared numerically, so ``24`` equals ``24.0``. If a team's reports for an event
    conflict on a stat, the season or the kickoff, all are rejected; the opponent's row is kept.
    """
    played = scores.where(col("team_score") != "Canceled")
    reports = (
        matched_scores(
            played.withColumns({name: _parse_stat(name) for name in STAT_COLUMNS}),
            lookup,
        )
        .select(*TEAM_EVENT_KEY, "season", "kickoff_datetime", *STAT_COLUMNS)
        .distinct()
    )
    game_key = struct("season", "kickoff_datetime")
    reason = when(F.min(game_key) == F.max(game_key), "figures_differ").otherwise(
        "several_games"
    )
    conflicts = (
        reports.groupBy(*TEAM_EVENT_KEY)
        .agg(when(count("*") > 1, reason).alias("reject_reason"))
        .where("reject_reason IS NOT NULL")
    )
    validated = splittable_join(reports, conflicts, TEAM_EVENT_KEY, "left")
    return ValidatedRows(validated, reports.columns, evidence=reports.columns)


def _parse_stat(name: str) -> Column:
    """Parse a plain decimal stat, returning null if it is malformed or out of range.

    Missing turnovers default to 0, because the site leaves the cell blank when there are none.
    """
    text = coalesce(name, lit("0")) if "turnovers" in name else col(name)
    if not name.startswith("expected_points"):
        return regexp_extract(text, _DECIMAL_PATTERN, 2).try_cast("int")
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return when(F.abs(number) < math.inf, number)
