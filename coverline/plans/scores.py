"""From the results site's team-season pages to one row per team and game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from coverline.functions.html import row_cells, extract_table_rows
from coverline.functions.times import parse_local_kickoff, timestamp, to_utc
from coverline.operators.latest import latest_per_key
from coverline.runtime import shuffle_partitions
from coverline.settings import DEFAULTS, Settings
from coverline.sources.schemas import SCHEDULE_CELLS
from coverline.sources.store import ValidatedRows

TEAM_SEASON_KEY = ("sport", "team", "season")
SCORE_COLUMNS = (
    "sport",
    *SCHEDULE_CELLS,
    "season",
    "team",
    "kickoff_datetime",
    "kickoff_timezone",
)

# The schedule is the second table of a page.
SCHEDULE_TABLE_NO = 2


def page_manifest(
    crosswalk: DataFrame,
    scores: DataFrame,
    pages: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Every team-season page that should exist, and whether it is landed, stored or missing."""
    seasons = sequence(lit(settings.first_season), lit(settings.current_season))
    status = (
        when(col("landed_pages") > 0, "landed")
        .when(col("stored_rows") > 0, "stored")
        .otherwise("missing")
    )
    key = list(TEAM_SEASON_KEY)
    return (
        crosswalk.select("sport", col("sports_ref_name").alias("team"))
        .distinct()
        .withColumn("season", explode(seasons))
        .withColumn("page_path", format_string("/teams/%s/%d.htm", "team", "season"))
        .join(scores.groupBy(key).agg(count("*").alias("stored_rows")), key, "left")
        .join(pages.groupBy(key).agg(count("*").alias("landed_pages")), key, "left")
        .fillna(0, ["stored_rows", "landed_pages"])
        .withColumn("status", status)
    )


def schedule_rows(pages: DataFrame) -> ValidatedRows:
    """The cells of every schedule row of every page, uninterpreted.

    A row whose colspans are too large to expand is rejected, with its markup as evidence. The
    other rows of its page keep their numbers.
    """
    rows = posexplode(extract_table_rows(col("html"), SCHEDULE_TABLE_NO)).alias(
        "position", "markup"
    )
    # As a generator, the cleaning is not copied into the filters on its outcome.
    cells = explode(array(row_cells(col("markup"))))
    scanned = (
        pages.select("page_id", *TEAM_SEASON_KEY, "fetched_at", rows)
        .withColumns({"row_no": col("position") + 1, "cells": cells})
        .withColumn("reject_reason", when(col("cells").isNull(), "too_many_cells"))
        .withColumn("markup", when(col("cells").isNull(), col("markup")))
    )
    place = ["page_id", "row_no", *TEAM_SEASON_KEY, "fetched_at"]
    return ValidatedRows(scanned, [*place, "cells"], [*place, "markup"])


def team_scores(pages: DataFrame, settings: Settings = DEFAULTS) -> ValidatedRows:
    """The games on the latest readable page of each team and season, with kickoffs in UTC.

    Bye weeks and the separator before the playoffs are dropped. Pages without a schedule, and rows
    with the wrong number of cells or without a real date and time, are rejected.
    """
    rejected_id = when(col("page_problem").isNotNull(), col("page_id"))
    schedules = _extract_schedules(pages).withColumn("rejected_id", rejected_id)
    latest = latest_per_key(
        schedules, [*TEAM_SEASON_KEY, "rejected_id"], ["fetched_at", "page_id"]
    )
    # Cleaning cells is the costly step, and markup shuffles so small that few tasks would get it.
    rows = _parse_schedules(
        latest.repartition(shuffle_partitions(pages), "page_id"), settings
    )
    evidence = ["page_id", *TEAM_SEASON_KEY, "row_no", "cells"]
    return ValidatedRows(rows.where("NOT is_filler"), SCORE_COLUMNS, evidence)


def page_parse_counts(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For every page, superseded or not, the ``games`` that it gives and its ``rejects``."""
    reason = when(~col("is_filler"), coalesce("reject_reason", lit("none")))
    rows = _parse_schedules(_extract_schedules(pages), settings)
    return rows.groupBy("page_id", "sport", "fetched_at").agg(
        count_if(reason == "none").alias("games"),
        count_if(~reason.isin("none", "empty_schedule")).alias("rejects"),
    )


def _parse_schedules(schedules: DataFrame, settings: Settings) -> DataFrame:
    """A row for each schedule row, and one for each page that has none."""
    cells = col("cells")
    cleaned = posexplode_outer(transform("schedule", row_cells)).alias(
        "position", "cells"
    )
    rows = schedules.select("*", cleaned).selectExpr(
        "page_id",
        *TEAM_SEASON_KEY,
        "fetched_at",
        "page_problem",
        "position + 1 AS row_no",
        "cells",
        *[f"get(cells, {n}) AS {name}" for n, name in enumerate(SCHEDULE_CELLS)],
    )
    kickoff = parse_local_kickoff(
        col("kickoff_date"),
        col("kickoff_time"),
        col("season"),
        settings.next_year_months,
    )
    row_problem = (
        when(cells.isNull(), "too_many_cells")
        .when(size(cells) != len(SCHEDULE_CELLS), "wrong_cell_count")
        .when(col("kickoff_datetime").isNull(), "unreadable_kickoff")
    )
    return (
        rows.withColumns(
            {
                "is_filler": expr(
                    "opponent <=> 'Bye Week' OR kickoff_date <=> 'Playoffs'"
                ),
                "overtime": col("overtime").isNotNull(),
                # The venue cell holds a mark for away and neutral games.
                "is_home_team": col("is_home_team").isNull(),
                "kickoff_datetime": to_utc(kickoff, settings.site_time_zone),
                "kickoff_timezone": lit("UTC"),
            }
        )
        .withColumn("reject_reason", coalesce("page_problem", row_problem))
        .withColumn("cells", when(col("reject_reason").isNotNull(), cells))
    )


def _extract_schedules(pages: DataFrame) -> DataFrame:
    """The markup of each page's schedule rows, or the ``page_problem`` of a page without any."""
    problem = (
        when(~col("has_html"), "no_body")
        .when(col("schedule").isNull(), "no_schedule_table")
        .when(size("schedule") == 0, "empty_schedule")
    )
    return pages.select(
        "page_id",
        *TEAM_SEASON_KEY,
        "fetched_at",
        col("html").isNotNull().alias("has_html"),
        extract_table_rows(col("html"), SCHEDULE_TABLE_NO).alias("schedule"),
    ).withColumn("page_problem", problem)


def filter_since_odds_start(
    scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The games that start once the feed's history of odds has begun."""
    return scores.where(
        col("kickoff_datetime") >= timestamp(settings.odds_history_start)
    )


def season_summary(scores: DataFrame) -> DataFrame:
    """Rows, teams and the span of kickoffs of each sport and season."""
    return scores.groupBy("sport", "season").agg(
        count("*").alias("row_count"),
        count_distinct("team").alias("teams"),
        F.min("kickoff_datetime").alias("first_kickoff"),
        F.max("kickoff_datetime").alias("last_kickoff"),
    )
