"""The table dependency graph, from the five source tables to the training examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from coverline.plans import features, games, markets, matching, wide_odds
from coverline.runtime import materialize
from coverline.settings import DEFAULTS, Settings
from coverline.sources.inputs import Inputs


class History:
    """Provide the source results and odds tables, and all tables derived from them.

    Source tables are read lazily from ``inputs``, unless ``instead`` supplies an override with the
    same table name.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULTS,
        instead: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.inputs = inputs
        self.settings = settings
        self._tables = dict(instead or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.inputs.read(name)
        return self._tables[name]

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup table mapping each team's game to its feed event."""
        return matching.events_lookup(
            self["team_scores"],
            self["team_crosswalk"],
            self["feed_events"],
            self["event_overrides"],
            self.settings,
        )

    @cached_property
    def event_scores(self) -> DataFrame:
        """The result of each event."""
        return matching.event_scores(self["team_scores"], self.lookup, self.settings)

    @cached_property
    def event_odds(self) -> DataFrame:
        """Wide-format odds with one row per event, taken from ``instead`` if supplied."""
        if "event_odds" in self._tables:
            return self._tables["event_odds"]
        return wide_odds.event_odds(self["odds_quotes"], self.settings)

    @cached_property
    def team_games(self) -> DataFrame:
        """The graded games."""
        return games.team_games(
            self.lookup, self.event_scores, self.event_odds, self.settings
        )

    @cached_property
    def form(self) -> DataFrame:
        """The graded games with each team's pre-game form, materialized on first access."""
        return materialize(features.with_form(self.team_games, self.settings))

    @cached_property
    def matchups(self) -> DataFrame:
        """One row per game with both teams' form."""
        return features.matchups(self.form, self.settings)

    def examples(
        self, feature_names: Sequence[str], label: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Build model examples from complete matchups, materializing only the required form."""
        form = features.with_required_form(
            self.team_games, [*feature_names, label, *carry], self.settings
        )
        matchups = features.matchups(materialize(form), self.settings)
        return features.examples(matchups, feature_names, label, self.settings, carry)

    @cached_property
    def market_forecasts(self) -> DataFrame:
        """The market-implied home win probability and actual result of each game."""
        results = games.home_results(self.lookup, self.event_scores, self.settings)
        return markets.market_forecasts(results, self["odds_quotes"])
