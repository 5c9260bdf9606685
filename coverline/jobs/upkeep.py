"""Maintenance jobs that build a store, merge deliveries, and publish and query data versions."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coverline import warehouse
from coverline.plans import deliveries, odds, scores
from coverline.plans.history import History
from coverline.refresh import PUBLISHED, get_pre_refresh_version, refresh, restore
from coverline.settings import DEFAULTS, LATEST, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from coverline.sources.tables import Table

SEASON_TOTALS_SQL = """
    SELECT
        sport,
        season,
        count(*) AS team_rows,
        count(DISTINCT event_id) AS events,
        count_if(is_home = 1 AND team_win = 1) AS home_wins,
        count_if(is_home = 1 AND team_win_ats = 1) AS home_covers,
        count_if(is_home = 1 AND over_win = 1) AS overs,
        avg(total_score) FILTER (WHERE is_home = 1) AS mean_total_score
    FROM training
    GROUP BY sport, season
"""


def build_dataset(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    sports: Sequence[str] | None = None,
) -> DataFrame:
    """Build every bronze and silver table from the landed files, for selected sports or all.

    Returns the resulting row count per table for each sport that was built.
    """
    store = Store(spark, store_dir)
    names = warehouse.build_all(Inputs(spark, input_dir, sports), store, settings)
    tables = (
        store.read(name).select(lit(name).alias("table_name"), "sport")
        for name in names
    )
    counts = reduce(DataFrame.union, tables).groupBy("table_name", "sport").count()
    selected_counts = (
        counts if sports is None else counts.where(col("sport").isin(*sports))
    )
    return selected_counts.withColumnRenamed("count", "row_count")


def publish_silver(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the silver tables as a data version, or reuse that version if it is complete.

    Returns one row per table with its row count and whether it was ``built`` or ``reused``.
    """
    store = Store(spark, store_dir)
    version = settings.data_version
    history = History(Inputs(spark, input_dir), settings)
    was_built = store.publish(version, partial(warehouse.build_silver, history))
    published_store = store.version(version)
    summaries = (
        published_store.read(name).select(
            lit(name).alias("table_name"),
            lit(version).alias("data_version"),
            lit("built" if was_built else "reused").alias("action"),
            count("*").alias("row_count"),
        )
        for name in warehouse.SILVER_TABLES
    )
    return reduce(DataFrame.union, summaries)


def publish_data_version(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate failure recovery: interrupt a publish, retry it, then rerun it.

    Run 1 is interrupted after its first table. Runs 2 and 3 call ``publish_silver``, and their
    results are returned.
    """
    store = Store(spark, store_dir)

    def simulate_failure(staging: Store) -> None:
        staging.save(
            warehouse.SILVER_TABLES[0],
            History(Inputs(spark, input_dir), settings).lookup,
        )
        raise InterruptedError

    with suppress(InterruptedError):
        store.publish(settings.data_version, simulate_failure)
    runs = [
        publish_silver(spark, input_dir, store.root, settings).select(
            lit(n).alias("run_no"), "*"
        )
        for n in (2, 3)
    ]
    return reduce(DataFrame.union, runs)


def run_sql_query(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    query: str = SEASON_TOTALS_SQL,
    version: str | None = None,
) -> DataFrame:
    """Run SQL or a named query against the latest stored tables or a specific ``version``.

    If no version is given and the store has no silver tables, they are first published from the
    history.
    """
    store = Store(spark, store_dir)
    if version is None and warehouse.latest_silver(store, settings) is None:
        history = History(Inputs(spark, input_dir), settings)
        store.publish(settings.data_version, partial(warehouse.build_silver, history))
    return warehouse.run_query(store, query, settings, version)


def query_pinned_version(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    query: str = SEASON_TOTALS_SQL,
    version: str | None = None,
) -> DataFrame:
    """Refresh the store and run a query against both a pinned data version and the latest one.

    The ``requested`` column identifies which version a row came from. Refreshes never change the
    pinned result, so a report can be reproduced alongside its current values. ``version`` defaults
    to the configured data version, which is first published from the history if it is missing.
    An explicit version that is unknown or partially written is rejected before anything is merged.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    pinned_version = version or settings.data_version
    build = partial(warehouse.build_silver, History(inputs, settings))
    was_built = version is None and store.publish(pinned_version, build)
    pinned_store = warehouse.resolve_version(store, pinned_version, settings)

    def seed_event_odds(table: Table) -> None:
        table.start_as(pinned_store.table("silver_event_odds"))

    # Only reuse odds built in this run; an earlier run may have used different history or rules.
    refresh(inputs, store, settings, seed_event_odds if was_built else None)

    def query_version(requested_version: str) -> DataFrame:
        result = warehouse.run_query(store, query, settings, requested_version)
        return result.select(lit(requested_version).alias("requested"), "*")

    return reduce(
        DataFrame.union, map(query_version, dict.fromkeys([pinned_version, LATEST]))
    )


def replace_one_sport(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    sports: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite a sport's scores partition from its landed pages, without rewriting other sports.

    Returns a summary of the whole table per sport and season.
    """
    store = Store(spark, store_dir)
    sports = sports or [settings.main_sport]
    warehouse.init_bronze_table(Inputs(spark, input_dir), store, "team_scores")
    pages = Inputs(spark, input_dir, sports).landed("score_pages")
    store.save("bronze_scores", scores.team_scores(pages, settings), sports)
    return scores.season_summary(store.read("bronze_scores"))


def upsert_scores(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the landed pages into the stored scores, replacing each team's season in full.

    Returns the table with an ``origin`` column: kept, replaced or inserted.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    source = inputs.delivery("score_pages").source
    delivery = warehouse.merge_scores(inputs, store, source, settings)
    return store.table("bronze_scores").with_origin(delivery)


def upsert_odds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new and retried requests into the stored odds; errors never overwrite existing odds.

    Returns one row per stored request with an ``origin`` column: kept, replaced or inserted.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    source = inputs.delivery("odds_responses").source
    delivery = warehouse.merge_odds(inputs, store, source, settings)
    return odds.request_counts(
        store.table("bronze_odds").with_origin(delivery), "origin"
    )


def refresh_event_odds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the landed quotes and incrementally update the wide odds of the affected events.

    Quotes are append-only and all contribute to the result, so this job maintains its own tables.
    Returns the wide table with an ``origin`` column: kept, updated or inserted.
    """
    store = Store(spark, store_dir)
    batch = warehouse.append_odds(Inputs(spark, input_dir), store, settings)
    wide_odds = store.table(warehouse.RUNNING_ODDS_TABLE).with_origin(batch)
    return wide_odds.drop("sums", "counts").replace("replaced", "updated", "origin")


def weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge a delivery into the history, publish a new version and return its graded games."""
    store = Store(spark, store_dir)
    version = refresh(Inputs(spark, input_dir), store, settings)
    return store.version(version).read(warehouse.GOLD_TABLE)


def version_diff(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh and diff graded games against the parent version, or the history if there is none."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, store_dir)
    version = refresh(inputs, store, settings)
    parent = store.parent(version)
    if parent is None:
        previous_games = History(inputs, settings).team_games
    else:
        previous_games = warehouse.published_games(store.version(parent), settings)
    return deliveries.diff_games(
        previous_games, store.version(version).read(warehouse.GOLD_TABLE)
    )


def version_history(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the latest version's lineage, with each version's parent and graded game statistics.

    ``action`` indicates whether a version was published from the history, refreshed or restored.
    If the store has no versions, the history is published and the delivery merged first.
    """
    store = _ensure_versioned_store(Inputs(spark, input_dir), store_dir, settings)
    lineage = store.lineage(warehouse.latest_version(store, settings))[::-1]

    def summarize_version(version_no: int, version: str) -> DataFrame:
        return warehouse.published_games(store.version(version), settings).select(
            lit(version).alias("version"),
            lit(store.parent(version)).cast("string").alias("parent"),
            lit(version_no).alias("version_no"),
            lit(store.notes(version).get("action", PUBLISHED)).alias("action"),
            lit(version == lineage[-1]).alias("is_latest"),
            count("*").alias("team_rows"),
            count("team_spread").alias("rows_with_spread"),
            F.max("event_start").alias("last_start"),
        )

    return reduce(
        DataFrame.union, (summarize_version(*entry) for entry in enumerate(lineage, 1))
    )


def restore_version(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    version: str | None = None,
) -> DataFrame:
    """Roll back the last refresh, or restore ``version``, and return the restored graded games.

    The earlier data is published as a new version, so queries on pinned versions are unaffected.
    If the store has no versions, the history is published and the delivery merged first.
    """
    store = _ensure_versioned_store(Inputs(spark, input_dir), store_dir, settings)
    restored_version = restore(
        store, version or get_pre_refresh_version(store, settings), settings
    )
    return warehouse.published_games(store.version(restored_version), settings)


def _ensure_versioned_store(
    inputs: Inputs, store_dir: str | None, settings: Settings
) -> Store:
    store = Store(inputs.spark, store_dir)
    if warehouse.latest_version(store, settings) is None:
        history = History(inputs, settings)
        store.publish(settings.data_version, partial(warehouse.build_silver, history))
        refresh(inputs, store, settings)
    return store
