"""Configuration that varies by league, feed and modelling run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Reserved alias for the newest complete data version; not allowed as a version name.
LATEST = "latest"

_DATA_RULES = """site_time_zone next_year_months playoff_weeks neutral_final_weeks
    odds_history_start bookmakers markets main_bookmaker_key main_bookmaker_title lookback_days
    closing_days narrow_band_minutes wide_band_minutes""".split()


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs. The defaults are for American football in the US."""

    # Default league for single-sport jobs.
    main_sport: str = "gridiron_national"

    # Results site: time zone, season calendar and postseason week labels.
    site_time_zone: str = "America/New_York"
    next_year_months: tuple[int, ...] = (1, 2)
    first_season: int = 2015
    current_season: int = 2025
    playoff_weeks: tuple[str, ...] = (
        "Wild Card",
        "Division",
        "Conf. Champ.",
        "SuperBowl",
    )
    neutral_final_weeks: tuple[str, ...] = ("SuperBowl",)

    # Odds feed: start of the available history, filters and query parameters.
    odds_history_start: str = "2020-06-06 00:00:00"
    bookmakers: tuple[str, ...] = ("draftkings", "fanduel")
    markets: tuple[str, ...] = ("h2h", "spreads", "totals")
    main_bookmaker_key: str = "draftkings"
    main_bookmaker_title: str = "DraftKings"
    lookback_days: tuple[int, ...] = (0, 1, 3, 7)
    closing_days: tuple[int, ...] = (0, 1)
    narrow_band_minutes: int = 10
    wide_band_minutes: int = 100

    # Modelling: rolling window sizes for team form, the holdout season and the grid of C values.
    form_windows: tuple[int, ...] = (3, 5, 7)
    cover_windows: tuple[int, ...] = (3, 7)
    # Any candidate features profiled by feature_screen; None uses the features for cover_windows.
    cover_features: tuple[str, ...] | None = None
    # Named feature sets to compare with the model's own; None tries all candidates and wins only.
    feature_sets: Mapping[str, Sequence[str]] | None = field(default=None, hash=False)
    holdout_season: int = 2024
    penalties: tuple[float, ...] = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)
    # Cover model loss: "hinge" for a soft-margin classifier, "logistic" for logistic regression.
    cover_loss: str = "hinge"
    # If false, a matchup joins any away row of its event, ignoring the results site's team name.
    find_visitor_by_name: bool = True

    # Version names under which tables and models are published.
    data_version: str = "v1"
    model_version: str = "v0"

    def __post_init__(self) -> None:
        if not self.closing_days or not set(self.closing_days) <= set(
            self.lookback_days
        ):
            raise ValueError("closing_days must name one or more of lookback_days")
        if not self.cover_windows or not set(self.cover_windows) <= set(
            self.form_windows
        ):
            raise ValueError("cover_windows must name one or more of form_windows")
        if self.cover_features is not None and not self.cover_features:
            raise ValueError(
                "cover_features must name one or more features, or be None"
            )
        if not 0 <= self.narrow_band_minutes <= self.wide_band_minutes:
            raise ValueError(
                "narrow_band_minutes must lie between 0 and wide_band_minutes"
            )
        if self.cover_loss not in ("hinge", "logistic"):
            raise ValueError("cover_loss must be 'hinge' or 'logistic'")
        if not self.penalties or min(self.penalties) <= 0:
            raise ValueError("penalties must hold one or more positive numbers")
        if self.data_version == LATEST:
            raise ValueError(f"data_version cannot be {LATEST!r}")

    def data_rules(self) -> str:
        """Return the settings that affect the bronze, silver and gold tables, as JSON."""
        return json.dumps({name: getattr(self, name) for name in _DATA_RULES})

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using the defaults for missing fields."""
        fields = json.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        )


DEFAULTS = Settings()
