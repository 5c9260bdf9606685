"""The feed's sport and team catalogs, and the team name crosswalk between the two sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    posexplode_outer,
    when,
)

from coverline.functions.json import parse_body
from coverline.operators.latest import latest_per_key
from coverline.sources.schemas import PARTICIPANTS_BODY_SCHEMA, SPORTS_BODY_SCHEMA
from coverline.sources.store import ValidatedRows

NAME_COLUMNS = ("sports_odds_name", "alt_name_1", "alt_name_2")


def sports(responses: DataFrame) -> ValidatedRows:
    """Return the latest record for every sport the feed has ever listed."""
    fields = {
        "sport": "record.key",
        "sport_group": "record.group",
        "title": "record.title",
        "description": "record.description",
        "active": "record.active",
        "has_outrights": "record.has_outrights",
    }
    return _latest_records(
        responses.where("endpoint = 'sports'"), SPORTS_BODY_SCHEMA, fields, ["sport"]
    )


def participants(responses: DataFrame) -> ValidatedRows:
    """Return the latest record for every team the feed has ever listed, per sport."""
    fields = {
        "sport": "sport",
        "participant_id": "record.id",
        "full_name": "record.full_name",
    }
    listings = responses.where("endpoint = 'participants' AND sport IS NOT NULL")
    return _latest_records(
        listings, PARTICIPANTS_BODY_SCHEMA, fields, ["sport", "participant_id"]
    )


def _latest_records(
    responses: DataFrame, schema: str, fields: Mapping[str, str], keys: list[str]
) -> ValidatedRows:
    """Return the latest record per key across all responses, since any one may be partial."""
    is_rejected = col("reject_reason").isNotNull()
    records = (
        responses.select("*", parse_body(col("body"), schema))
        .withColumn("body", when(is_rejected, col("body")))
        .select("*", posexplode_outer("document").alias("position", "record"))
        .select(
            *[col(source).alias(name) for name, source in fields.items()],
            "fetched_at",
            "response_id",
            "position",
            "body",
            "reject_reason",
            when(is_rejected, col("response_id")).alias("rejected_id"),
        )
        .where(is_rejected | col(keys[-1]).isNotNull())
    )
    arrival_order = ["fetched_at", "response_id", "position"]
    latest = latest_per_key(records, [*keys, "rejected_id"], arrival_order)
    return ValidatedRows(
        latest, [*fields, "fetched_at"], ["response_id", "sport", "fetched_at", "body"]
    )


def _distinct_entry_names() -> Column:
    return array_distinct(array_compact(array(*NAME_COLUMNS)))


def team_names(crosswalk: DataFrame) -> DataFrame:
    """Return distinct ``(sport, team, team_name)`` rows for all current and former team names."""
    team = col("sports_ref_name").alias("team")
    names = crosswalk.select(
        "sport", team, explode(array(*NAME_COLUMNS)).alias("team_name")
    )
    return names.where("team_name IS NOT NULL").distinct()


def teams(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate crosswalk entries and flag those that would make matching ambiguous.

    ``code_entries`` counts entries with the same team code, and ``shared_name`` indicates whether
    another team in the same sport uses one of the entry's names.
    """
    entries = crosswalk.distinct()
    team_key = ["sport", "sports_ref_name"]
    ambiguous_names = (
        team_names(crosswalk)
        .groupBy("sport", "team_name")
        .agg((count("*") > 1).alias("contested"))
        .where("contested")
    )
    return (
        entries.withColumn("team_name", explode_outer(_distinct_entry_names()))
        .join(ambiguous_names, ["sport", "team_name"], "left")
        .groupBy(crosswalk.columns)
        .agg((count("contested") > 0).alias("shared_name"))
        .join(entries.groupBy(team_key).agg(count("*").alias("code_entries")), team_key)
        .select(*crosswalk.columns, "code_entries", "shared_name")
    )
