"""Sports results and bookmaker odds on Spark: ingest, reconcile, grade, model and backtest."""

from coverline.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
