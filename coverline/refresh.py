"""Scheduled refresh: merge an input batch and publish a version, updating only affected events."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from queue import SimpleQueue
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coverline import warehouse
from coverline.functions.times import format_iso
from coverline.operators.sieve import (
    key_range_predicate,
    sieved,
    build_key_prefilter,
    with_keys_in,
)
from coverline.plans import catalog, games, matching, wide_odds
from coverline.plans.history import History
from coverline.plans.odds import EVENT_KEY
from coverline.plans.scores import TEAM_SEASON_KEY
from coverline.runtime import materialize, run_concurrently
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs
from coverline.sources.store import Store
from coverline.sources.tables import Delivery, Table
from coverline.warehouse import BRONZE_TABLES, GOLD_TABLE, SILVER_TABLES

T = TypeVar("T")

LANDED_TABLES = ("score_pages", "extra_probes", "event_responses", "odds_responses")
# Manually maintained and loaded in full. Each version stores a snapshot so the next can diff it.
MATCHING_TABLES = ("team_crosswalk", "event_overrides")
DELIVERED_TABLES = (*LANDED_TABLES, *MATCHING_TABLES)

# The action that created a version.
PUBLISHED = "published"
REFRESHED = "refreshed"
RESTORED = "restored"

_PROBE_KEY = ("sport", "query_date")


def refresh(
    inputs: Inputs,
    store: Store,
    settings: Settings = DEFAULTS,
    write_history_odds: Callable[[Table], None] | None = None,
) -> str:
    """Merge an input batch into bronze, publish silver and gold, and return the version name.

    The name is derived from the batch content and the parent (previous latest) version. Rerunning
    the latest version's batch is a no-op. Resubmitting older content creates a new version, so
    reverted edits are visible to readers. After an interruption, a rerun skips completed merges.
    A store without bronze tables is bootstrapped from a copy of the history in ``inputs``.

    The refresh is incremental: it starts from the parent and matches, grades and writes only the
    changed events. It falls back to a full rebuild if the parent was not created by a refresh,
    used different data rules, or a bronze table has since been modified other than by a merge.

    A caller that also needs the historical wide odds can avoid computing them twice by passing
    ``write_history_odds``, which writes them to the given table. It is called only if the store
    has no bronze odds.
    """
    fingerprints = inputs.fingerprints(*DELIVERED_TABLES)
    rules = settings.data_rules()

    def hash_inputs(*names: str) -> str:
        return _digest(rules, *map(fingerprints.get, names))

    parent = warehouse.latest_version(store, settings)
    batch_hash = hash_inputs(*DELIVERED_TABLES)
    metadata = store.notes(parent) if parent else {}
    if metadata.get("content") == batch_hash and metadata["revisions"] == _revisions(
        store
    ):
        return parent
    merges: dict[str, Delivery] = {}

    def merge_results() -> None:
        pages = warehouse.merge_scores(
            inputs, store, hash_inputs("score_pages"), settings
        )
        event_hash = hash_inputs("score_pages", "extra_probes", "event_responses")
        merges["bronze_scores"] = pages
        merges["bronze_events"] = warehouse.merge_events(
            inputs, store, pages, event_hash, settings
        )

    def merge_odds() -> None:
        odds_hash = hash_inputs("odds_responses")
        merges["bronze_odds"] = warehouse.merge_odds(inputs, store, odds_hash, settings)

    def build_results(draft: Store) -> None:
        merge_results()
        tables = {
            name: store.read(BRONZE_TABLES[name])
            for name in ("team_scores", "feed_events")
        }
        warehouse.build_results(History(inputs, settings, tables), draft)

    def build_odds(draft: Store) -> None:
        # New quotes are upserted into the wide odds afterwards, so both writes can run in parallel.
        bronze_odds = store.table("bronze_odds")
        silver_odds = draft.table("silver_event_odds")
        base_revision = max(bronze_odds.revision, 1)
        if write_history_odds and not bronze_odds.exists():
            write_base_odds = partial(write_history_odds, silver_odds)
        else:
            base_df = (
                bronze_odds.read()
                if bronze_odds.exists()
                else inputs.read("odds_quotes")
            )
            write_base_odds = partial(
                silver_odds.replace, wide_odds.event_odds(base_df, settings)
            )
        run_concurrently(store.spark, [merge_odds, write_base_odds])
        updates_df = bronze_odds.read_since(base_revision)
        silver_odds.upsert(
            wide_odds.apply_replacement_quotes(
                silver_odds.read(), updates_df, settings
            ),
            EVENT_KEY,
        )

    def build_version(draft: Store) -> dict:
        save_copies = partial(
            draft.save_all, {name: inputs.read(name) for name in MATCHING_TABLES}
        )
        if metadata.get("rules") == rules and _has_only_upserts_since(metadata, store):
            run_concurrently(store.spark, [merge_results, merge_odds, save_copies])
            _apply_incremental_changes(
                History(inputs, settings), _Changes.since(parent, store), draft
            )
        else:
            build_steps = [partial(build_results, draft), partial(build_odds, draft)]
            run_concurrently(store.spark, [*build_steps, save_copies])
            draft.save(GOLD_TABLE, warehouse.graded_games(draft, settings))
        state = {"revisions": _revisions(store), "merges": merges}
        return {"action": REFRESHED, "content": batch_hash, "rules": rules, **state}

    return _publish_child_version(parent, batch_hash, build_version, store, settings)


def refresh_concurrently(
    job: Callable[[History], T],
    inputs: Inputs,
    store: Store,
    settings: Settings = DEFAULTS,
) -> tuple[str, T]:
    """Run ``job`` on the history in ``inputs`` during a refresh; return the version and job result.

    An initial refresh writes the wide odds for that history, and ``job`` reuses the written table.
    """
    history_queue: SimpleQueue[History] = SimpleQueue()

    def write_odds(table: Table) -> None:
        table.replace(History(inputs, settings).event_odds)
        history_queue.put(History(inputs, settings, {"event_odds": table.read()}))

    def run_refresh() -> str:
        try:
            return refresh(inputs, store, settings, write_odds)
        finally:
            history_queue.put(History(inputs, settings))

    version, result = run_concurrently(
        store.spark, [run_refresh, lambda: job(history_queue.get())]
    )
    return version, result


def restore(store: Store, version: str, settings: Settings = DEFAULTS) -> str:
    """Republish an earlier version's data as the latest version and return the new name.

    Merges only insert and update, so this is the only way to remove rows added by a bad batch. The
    bronze tables are rolled back too, and the next refresh does a full rebuild from them. No rows
    are copied and existing versions are unchanged. Rerunning the same restore is a no-op.
    """
    snapshot = store.version(version)
    parent = warehouse.latest_version(store, settings)
    metadata = store.notes(parent) if parent else {}
    if metadata.get("restored") == version and metadata["revisions"] == _revisions(
        store
    ):
        return parent

    def build_version(draft: Store) -> dict:
        # A version not created by a refresh maps to the initial history, i.e. bronze revision 1.
        target_revisions = store.notes(version).get("revisions", {})
        existing_names = (
            name for name, revision in _revisions(store).items() if revision
        )
        targets = [
            (store.table(name), target_revisions.get(name) or 1)
            for name in existing_names
        ]
        # Open every revision first, to fail before any change if its folders have been deleted.
        for table, revision in targets:
            table.read(revision)
        for table, revision in targets:
            table.start_as(table, revision)
        for name in snapshot.table_names():
            draft.table(name).start_as(snapshot.table(name))
        return {"action": RESTORED, "restored": version, "revisions": _revisions(store)}

    return _publish_child_version(parent, version, build_version, store, settings)


def get_pre_refresh_version(store: Store, settings: Settings = DEFAULTS) -> str:
    """Return the parent version of the most recent refresh."""
    for version in store.lineage(warehouse.latest_version(store, settings)):
        if store.notes(version).get("action") == REFRESHED and store.parent(version):
            return store.parent(version)
    raise FileNotFoundError(f"No refresh in {store.root} has a version before it")


def _publish_child_version(
    parent: str | None,
    change_id: str,
    build_version: Callable[[Store], dict],
    store: Store,
    settings: Settings,
) -> str:
    version = f"{settings.data_version}-{_digest(parent or '', change_id)}"
    store.publish(version, build_version, parent)
    return version


def _digest(*parts: str) -> str:
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()[:16]


def _revisions(store: Store) -> dict[str, int]:
    return {name: store.table(name).revision for name in BRONZE_TABLES.values()}


def _has_only_upserts_since(metadata: Mapping, store: Store) -> bool:
    """Return whether the bronze tables have had only upserts since the version in ``metadata``."""
    return all(
        store.table(name).settled <= metadata["revisions"][name]
        and store.table(name).last_taken(source) == batch_id
        for name, (source, batch_id) in metadata["merges"].items()
    )


@dataclass(frozen=True)
class _Changes:
    """A store, its previous version, and the rows merged into each bronze table since then."""

    store: Store
    earlier: Store
    scores: DataFrame
    events: DataFrame
    quotes: DataFrame

    @classmethod
    def since(cls, version: str, store: Store) -> _Changes:
        revisions = store.notes(version)["revisions"]
        deltas = (
            store.table(name).read_since(revisions[name])
            for name in BRONZE_TABLES.values()
        )
        return cls(store, store.version(version), *deltas)


def _apply_incremental_changes(
    history: History, changes: _Changes, draft: Store
) -> None:
    """Update silver and gold incrementally, shuffling and writing only the affected rows.

    Stored tables are prefiltered at scan time, and row groups outside the range of the changed
    sports, seasons or dates are skipped.
    """
    settings = history.settings
    affected_df = materialize(_affected_events(history, changes))
    for name in (*SILVER_TABLES, GOLD_TABLE):
        draft.table(name).start_as(changes.earlier.table(name))

    def replace_affected_rows(name: str, df: DataFrame) -> DataFrame:
        table = draft.table(name)
        tombstones_df = affected_df.withColumn("_deleted", lit(True))
        staged = table.stage(df.unionByName(tombstones_df, allowMissingColumns=True))
        table.upsert(staged, EVENT_KEY)
        return staged.read(draft.spark).where("_deleted IS NULL").drop("_deleted")

    def update_results() -> tuple[DataFrame, DataFrame]:
        filtered_history = _filter_history_to_events(
            history, changes.store, affected_df
        )
        lookup_df = replace_affected_rows(
            "silver_events_lookup", filtered_history.lookup
        )
        scores_df = matching.event_scores(
            filtered_history["team_scores"], lookup_df, settings
        )
        return lookup_df, replace_affected_rows("silver_event_scores", scores_df)

    def update_odds() -> DataFrame:
        table = draft.table("silver_event_odds")
        prefilter = build_key_prefilter(affected_df, EVENT_KEY)
        existing_df = table.read(thinned=prefilter)
        table.upsert(
            wide_odds.apply_replacement_quotes(existing_df, changes.quotes, settings),
            EVENT_KEY,
        )
        return table.read(thinned=prefilter)

    result_dfs, wide_odds_df = run_concurrently(
        draft.spark, [update_results, update_odds]
    )
    replace_affected_rows(
        GOLD_TABLE, games.team_games(*result_dfs, wide_odds_df, settings)
    )


def _affected_events(history: History, changes: _Changes) -> DataFrame:
    """Return the keys of the events that need to be recomputed.

    These have new listings, odds or overrides, or were or now are matched to a changed game.
    """

    def symmetric_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return old_df.subtract(new_df).union(new_df.subtract(old_df))

    previous = changes.earlier
    team_names_df = catalog.team_names(history["team_crosswalk"])
    renamed_df = symmetric_diff(
        catalog.team_names(previous.read("team_crosswalk")), team_names_df
    )
    team_prefilter = partial(sieved, wanted=renamed_df, keys=games.TEAM_KEY)
    renamed_scores_df = changes.store.table("bronze_scores").read(
        thinned=team_prefilter
    )
    changed_games_df = materialize(
        changes.scores.unionByName(renamed_scores_df).select(*matching.TEAM_GAME_KEY)
    )
    named_games_df = matching.games_by_team_name(
        changed_games_df, team_names_df, history.settings
    )
    kickoff_prefilter = build_key_prefilter(
        _with_query_date(changed_games_df), _PROBE_KEY
    )
    candidates_df = changes.store.table("bronze_events").read(thinned=kickoff_prefilter)
    event_dfs = [
        changes.events.withColumnRenamed("id", "event_id"),
        changes.quotes,
        symmetric_diff(previous.read("event_overrides"), history["event_overrides"]),
        previous.table("silver_events_lookup").read(
            thinned=build_key_prefilter(changed_games_df, TEAM_SEASON_KEY)
        ),
        matching.match_games_to_events(
            named_games_df, matching.events_by_team_name(candidates_df)
        ),
    ]
    return reduce(
        DataFrame.union, [df.select(*EVENT_KEY) for df in event_dfs]
    ).distinct()


def _filter_history_to_events(
    history: History, store: Store, affected_df: DataFrame
) -> History:
    """Return the subset of the stored history that the affected events depend on."""
    keys_df = affected_df.withColumnRenamed("event_id", "id")
    event_filter = partial(with_keys_in, wanted=keys_df, keys=keys_df.columns)
    bronze_events = store.table("bronze_events")
    in_range = key_range_predicate(keys_df, keys_df.columns)
    events_df = materialize(
        bronze_events.read(keys_where=in_range, thinned=event_filter)
    )
    overrides_df = with_keys_in(history["event_overrides"], affected_df, EVENT_KEY)
    kickoffs_df = events_df.select(*_PROBE_KEY).union(
        overrides_df.select("sport", format_iso(col("event_start")))
    )

    def prefilter_by_kickoff(df: DataFrame) -> DataFrame:
        return (
            _with_query_date(df)
            .transform(build_key_prefilter(kickoffs_df, _PROBE_KEY))
            .drop("query_date")
        )

    scores_df = materialize(
        store.table("bronze_scores").read(thinned=prefilter_by_kickoff)
    )
    tables = {
        "team_scores": scores_df,
        "feed_events": events_df,
        "event_overrides": overrides_df,
    }
    return History(history.inputs, history.settings, tables)


def _with_query_date(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("query_date", format_iso(col("kickoff_datetime")))
