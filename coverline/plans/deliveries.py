"""Summaries of a delivery's files and of the changes that merging it makes to graded games."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from coverline.functions.json import parse_body
from coverline.plans.odds import EVENT_KEY, parse_odds_responses
from coverline.plans.scores import page_parse_counts
from coverline.settings import DEFAULTS, Settings
from coverline.sources.schemas import LISTING_BODY_SCHEMA


def file_outcomes(
    catalogs: DataFrame,
    pages: DataFrame,
    listings: DataFrame,
    odds_responses: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count landed files by source, sport and outcome: unreadable, failed, empty or usable.

    A page is usable only if it yields a game, and unreadable if it yields only rejected rows.
    """
    page_stats = page_parse_counts(pages, settings).selectExpr(
        "'score_pages' AS source",
        "sport",
        "fetched_at",
        "games = 0 AND rejects > 0 AS unreadable",
        "false AS failed",
        "games AS entries",
    )
    parsed_error = parse_body(col("body"), "struct<error_code string>").alias(
        "error", "no_error"
    )
    catalog_stats = (
        catalogs.select(
            "*", parse_body(col("body"), "array<struct<key string, id string>>")
        )
        .select("*", parsed_error)
        .withColumn("failed", expr("(error.error_code != '') IS TRUE"))
        .selectExpr(
            "'catalog_responses'",
            "sport",
            "fetched_at",
            "reject_reason IS NOT NULL AND NOT failed",
            "failed",
            "size(array_compact(IF(endpoint = 'sports', document.key, document.id)))",
        )
    )
    listing_stats = listings.select(
        "*", parse_body(col("body"), LISTING_BODY_SCHEMA)
    ).selectExpr(
        "'event_responses'",
        "sport",
        "fetched_at",
        "reject_reason IS NOT NULL",
        "document.error_code != ''",
        "size(document.data)",
    )
    odds_stats = parse_odds_responses(odds_responses, settings).selectExpr(
        "'odds_responses'",
        "sport",
        "fetched_at",
        "reject_reason IS NOT NULL",
        "error_code IS NOT NULL",
        "size(odds.bookmakers)",
    )
    outcome = (
        when(col("unreadable"), "unreadable")
        .when(col("failed"), "failed")
        .when(col("entries") > 0, "usable")
        .otherwise("empty")
    )
    return (
        reduce(DataFrame.union, [page_stats, catalog_stats, listing_stats, odds_stats])
        .groupBy("source", "sport", outcome.alias("outcome"))
        .agg(count("*").alias("files"), F.max("fetched_at").alias("last_fetched_at"))
    )


def diff_games(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the graded games that were added, removed or changed between two versions.

    Each game's scores and lines are compared value by value, without collecting them into sets.
    """
    key = (*EVENT_KEY, "team")
    score = array("team_score", "opponent_score").cast("array<double>")
    line_columns = ("team_spread", "team_spread_price", "over_points")
    line = array(*[F.round(name, 6) for name in line_columns])
    aspects = explode(create_map(lit("score"), score, lit("line"), line))

    def unpivot_games(games: DataFrame, is_new: bool) -> DataFrame:
        return games.select(
            *key, aspects.alias("aspect", "value"), lit(is_new).alias("is_new")
        )

    is_score = col("aspect") == "score"
    is_unmatched = (col("old_rows") == 0) | (col("new_rows") == 0)
    change_kind = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(expr("score_changed OR line_changed OR old_rows != new_rows"), "changed")
    )
    return (
        unpivot_games(old, False)
        .union(unpivot_games(new, True))
        .groupBy(*key, "aspect", "value")
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .groupBy(*key)
        .agg(
            F.sum(when(is_score, col("old_rows"))).alias("old_rows"),
            F.sum(when(is_score, col("new_rows"))).alias("new_rows"),
            bool_or(is_score & is_unmatched).alias("score_changed"),
            bool_or(~is_score & is_unmatched).alias("line_changed"),
        )
        .withColumn("change_kind", change_kind)
        .where("change_kind IS NOT NULL")
        .select(
            *key, "change_kind", "old_rows", "new_rows", "score_changed", "line_changed"
        )
    )
