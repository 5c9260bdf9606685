"""Build, merge into and query the bronze, silver and gold tables of a store."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coverline.operators.sieve import sieved
from coverline.plans import (
    catalog,
    events,
    features,
    games,
    matching,
    odds,
    scores,
    wide_odds,
)
from coverline.plans.history import History
from coverline.runtime import materialize, run_concurrently
from coverline.settings import DEFAULTS, LATEST, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from coverline.sources.tables import Delivery, Table

# Maps each history table to the bronze table that replaces it.
BRONZE_TABLES = {
    "team_scores": "bronze_scores",
    "feed_events": "bronze_events",
    "odds_quotes": "bronze_odds",
}
SILVER_TABLES = ("silver_events_lookup", "silver_event_scores", "silver_event_odds")
GOLD_TABLE = "gold_team_games"
RUNNING_ODDS_TABLE = "running_event_odds"


def landed_events(
    inputs: Inputs, kickoffs_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events from the landed listings that are close to a kickoff or an extra probe."""
    probes_df = events.build_probes(kickoffs_df, inputs.read("extra_probes"), settings)
    listings_df = events.current_listings(
        events.parse_listings(inputs.landed("event_responses"))
    )
    return events.find_events(probes_df, materialize(listings_df), settings)


def build_bronze(
    inputs: Inputs, store: Store, settings: Settings = DEFAULTS
) -> History:
    """Write bronze scores, events and odds from the landed files and return them as a History."""

    def write_scores_and_events() -> dict[str, DataFrame]:
        parsed_df = scores.team_scores(inputs.landed("score_pages"), settings)
        scores_df = store.save("bronze_scores", parsed_df, inputs.sports)
        events_df = store.save(
            "bronze_events", landed_events(inputs, scores_df, settings), inputs.sports
        )
        return {"team_scores": scores_df, "feed_events": events_df}

    def write_quotes() -> dict[str, DataFrame]:
        parsed_df = odds.quotes(
            odds.parse_odds_responses(inputs.landed("odds_responses"), settings)
        )
        return {"odds_quotes": store.save("bronze_odds", parsed_df, inputs.sports)}

    result_tables, odds_tables = run_concurrently(
        store.spark, [write_scores_and_events, write_quotes]
    )
    return History(inputs, settings, result_tables | odds_tables)


def build_silver(history: History, store: Store) -> None:
    """Write the silver event lookup, event scores and wide odds tables."""
    write_odds = partial(
        store.save, "silver_event_odds", history.event_odds, history.inputs.sports
    )
    run_concurrently(store.spark, [partial(build_results, history, store), write_odds])


def build_results(history: History, store: Store) -> None:
    """Write the silver event lookup and event scores tables."""
    lookup_df = store.save(
        "silver_events_lookup", history.lookup, history.inputs.sports
    )
    event_scores_df = matching.event_scores(
        history["team_scores"], lookup_df, history.settings
    )
    store.save("silver_event_scores", event_scores_df, history.inputs.sports)


def build_all(inputs: Inputs, store: Store, settings: Settings = DEFAULTS) -> list[str]:
    """Write every bronze and silver table from the landed files and return their names.

    If ``inputs`` is filtered to specific sports, only rows for those sports are overwritten.
    """
    if inputs.sports is not None:
        _validate_sports(inputs.read("team_crosswalk"), inputs.sports)
    # Read without the sport filter: responses that list the sports belong to no single sport.
    responses_df = Inputs(inputs.spark, inputs.folder).read("catalog_responses")
    reference_tables = {
        "bronze_sports": catalog.sports(responses_df),
        "bronze_participants": catalog.participants(responses_df),
        "silver_teams": catalog.teams(inputs.read("team_crosswalk")),
    }
    run_concurrently(
        store.spark,
        [
            lambda: build_silver(build_bronze(inputs, store, settings), store),
            lambda: store.save_all(reference_tables, inputs.sports),
        ],
    )
    return [*reference_tables, *BRONZE_TABLES.values(), *SILVER_TABLES]


def _validate_sports(crosswalk_df: DataFrame, sports: Sequence[str]) -> None:
    if not sports:
        raise ValueError("Name at least one sport, or pass None for all")
    known_sports = (
        crosswalk_df.where(col("sport").isin(*sports))
        .select("sport")
        .distinct()
        .collect()
    )
    unknown_sports = sorted(set(sports) - {row.sport for row in known_sports})
    if unknown_sports:
        raise ValueError(f"The team crosswalk has no sport {', '.join(unknown_sports)}")


def init_bronze_table(inputs: Inputs, store: Store, source: str) -> Table:
    """Return the bronze table for ``source``, seeding it from that input if it does not exist."""
    table = store.table(BRONZE_TABLES[source])
    if not table.exists():
        table.replace(inputs.read(source))
    return table


def merge_scores(
    inputs: Inputs, store: Store, content: str, settings: Settings = DEFAULTS
) -> Delivery:
    """Upsert the landed score pages, identified by ``content``, by team and season."""
    table = init_bronze_table(inputs, store, "team_scores")
    delivery = _resolve_delivery(table, content)
    if not table.has_taken(delivery):
        parsed_df = scores.team_scores(inputs.landed("score_pages"), settings)
        table.upsert(
            store.admit("bronze_scores", parsed_df, delivery),
            scores.TEAM_SEASON_KEY,
            delivery,
        )
    return delivery


def merge_events(
    inputs: Inputs,
    store: Store,
    scores_delivery: Delivery,
    content: str,
    settings: Settings = DEFAULTS,
) -> Delivery:
    """Upsert events near the kickoffs in ``scores_delivery``, as returned by ``merge_scores``."""
    table = init_bronze_table(inputs, store, "feed_events")
    delivery = _resolve_delivery(table, content)
    if not table.has_taken(delivery):
        events_df = landed_events(
            inputs, store.table("bronze_scores").delivered(scores_delivery), settings
        )
        table.upsert(events_df, events.FEED_EVENT_KEY, delivery)
    return delivery


def merge_odds(
    inputs: Inputs, store: Store, content: str, settings: Settings = DEFAULTS
) -> Delivery:
    """Upsert the landed odds responses, identified by ``content``, by request key."""
    table = init_bronze_table(inputs, store, "odds_quotes")
    delivery = _resolve_delivery(table, content)
    if not table.has_taken(delivery):
        responses_df = odds.parse_odds_responses(
            inputs.landed("odds_responses"), settings
        )
        # Once a request has odds it always has some, so including superseded rows is safe.
        replacements_df = odds.select_replacement_quotes(
            responses_df, table.read_with_superseded()
        )
        table.upsert(
            store.admit("bronze_odds", replacements_df, delivery),
            odds.REQUEST_KEY,
            delivery,
        )
    return delivery


def _resolve_delivery(table: Table, content: str) -> Delivery:
    """Return a delivery that counts as processed only if ``content`` was the last one merged.

    The delivery number is the table revision it is merged into. Reruns are therefore idempotent,
    while content redelivered after another delivery is merged again and takes precedence.
    """
    last_merged = table.last_taken(content)
    return Delivery(
        content, last_merged if last_merged + 1 == table.revision else table.revision
    )


def append_odds(
    inputs: Inputs, store: Store, settings: Settings = DEFAULTS
) -> Delivery:
    """Append quotes from unprocessed responses and merge them into the running wide odds.

    Responses are deduplicated against the appended quotes, so each counts once even if a delivery
    was touched, copied or extended. Returns the last batch merged into the wide odds.
    """
    quotes_table = store.table("appended_odds")
    wide_table = store.table(RUNNING_ODDS_TABLE)
    if not wide_table.exists():
        wide_table.replace(
            wide_odds.running_odds(inputs.read("odds_quotes"), settings=settings)
        )
    delivery = inputs.delivery("odds_responses")
    if not quotes_table.has_taken(delivery):
        responses_df = inputs.landed("odds_responses")
        join_keys = ["response_id", *odds.REQUEST_KEY]
        if quotes_table.exists():
            processed_df = sieved(
                quotes_table.read().select(join_keys), responses_df, join_keys
            )
            responses_df = responses_df.join(
                processed_df.distinct(), join_keys, "left_anti"
            )
        parsed_df = odds.quotes(odds.parse_odds_responses(responses_df, settings))
        batch_df = parsed_df.with_column("batch_no", lit(quotes_table.revision + 1))
        quotes_table.append(store.admit("appended_odds", batch_df, delivery), delivery)
    batch = Delivery("appended", quotes_table.revision)
    if not wide_table.has_taken(batch):
        new_quotes_df = quotes_table.read().where(
            col("batch_no") > wide_table.last_taken(batch.source)
        )
        existing_df = wide_table.read(
            thinned=partial(sieved, wanted=new_quotes_df, keys=odds.EVENT_KEY)
        )
        wide_table.upsert(
            wide_odds.running_odds(new_quotes_df, existing_df, settings),
            odds.EVENT_KEY,
            batch,
        )
    return batch


def graded_games(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute graded games from the store's silver tables."""
    return games.team_games(*map(store.read, SILVER_TABLES), settings)


def published_games(version: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Read a version's gold table, or compute it from the silver tables if it does not exist."""
    gold_table = version.table(GOLD_TABLE)
    return gold_table.read() if gold_table.exists() else graded_games(version, settings)


def _matchups(store: Store, settings: Settings) -> DataFrame:
    form_df = materialize(features.with_form(graded_games(store, settings), settings))
    return features.matchups(form_df, settings)


NAMED_QUERIES: dict[str, Callable[[Store, Settings], DataFrame]] = {
    "training": graded_games,
    "matchups": _matchups,
}


def latest_version(store: Store, settings: Settings = DEFAULTS) -> str | None:
    """Return the latest complete refresh or restore, or else the base data version if complete.

    The base version holds the history, so it counts as oldest regardless of its publish time.
    """
    base_version = settings.data_version
    versions = store.versions()
    successors = filter(
        re.compile(f"{re.escape(base_version)}-[0-9a-f]{{16}}").fullmatch,
        versions[::-1],
    )
    return next(successors, base_version if base_version in versions else None)


def resolve_version(store: Store, version: str, settings: Settings = DEFAULTS) -> Store:
    """Return a store scoped to the given version, or to the latest one for ``LATEST``.

    Unknown or partially written versions are rejected.
    """
    latest = latest_version(store, settings) if version == LATEST else None
    return store.version(latest or version)


def latest_silver(store: Store, settings: Settings = DEFAULTS) -> Store | None:
    """Return the store holding the data version's latest silver tables, or None.

    This is the last published or refreshed version, or else the store itself after ``build_all``.
    """
    if version := latest_version(store, settings):
        return store.version(version)
    return store if set(SILVER_TABLES) <= set(store.table_names()) else None


def run_query(
    store: Store, query: str, settings: Settings = DEFAULTS, version: str | None = None
) -> DataFrame:
    """Run a named query, or a SQL query over named queries and stored tables.

    With a ``version`` (which may be ``LATEST``), only that version's immutable tables are visible.
    Otherwise, the latest version's tables and the store's working tables are visible.
    """
    if version is not None:
        store = resolve_version(store, version, settings)
    current_store = latest_silver(store, settings) or store
    if len(query.split()) <= 1:
        if query not in NAMED_QUERIES:
            raise ValueError(
                f"No query is named {query!r}; there are {', '.join(NAMED_QUERIES)}"
            )
        return NAMED_QUERIES[query](current_store, settings).orderBy(*games.GAME_ORDER)
    tokens = set(re.findall(r"\w+", query.lower()))
    store_by_table = {
        name: source
        for source in (store, current_store)
        for name in source.table_names()
    }
    views = {
        name: source.read(name)
        for name, source in store_by_table.items()
        if name.lower() in query.lower()
    }
    views |= {
        name: NAMED_QUERIES[name](current_store, settings)
        for name in tokens & set(NAMED_QUERIES)
    }
    if not views:
        return store.spark.sql(query)
    # CTEs scope the names to this query and leave the session's views untouched.
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{t{n}}})" for n, name in enumerate(views)
    )
    body = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    tables = {f"t{n}": df for n, df in enumerate(views.values())}
    return store.spark.sql(f"WITH {ctes} (\n{body}\n)", **tables)
