"""Registry of a store's saved cover models and the current serving version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.functions import lit

from coverline.models.cover import CoverModel
from coverline.runtime import create_small_dataframe
from coverline.sources.store import Store
from coverline.sources.tables import Table

# Reserved alias for the most recently promoted model; not allowed as a version name.
SERVING = "serving"


@dataclass(frozen=True)
class ModelRegistry:
    """Stores each model version as a single-row table that is written atomically."""

    store: Store

    def save(self, version: str, model: CoverModel, **lineage: str) -> None:
        """Save a model with ``lineage`` columns that identify its training data."""
        if version == SERVING:
            raise ValueError(f"A model version cannot be named {SERVING!r}")
        lineage_cols = [lit(value).alias(name) for name, value in lineage.items()]
        self._table(version).replace(
            model.to_frame(self.store.spark).select("*", *lineage_cols)
        )

    def load(self, version: str = SERVING, **lineage: str) -> CoverModel | None:
        """Load a saved model, or return None if it is missing or its ``lineage`` does not match.

        The serving model is pinned to the promoted revision, even if its version is overwritten.
        """
        version, revision = self._resolved(version)
        if not revision:
            return None
        model_df = self._table(version).read(revision)
        if lineage and not lineage.items() <= model_df.first().asDict().items():
            return None
        return CoverModel.from_frame(model_df)

    def name_of(self, version: str = SERVING) -> str:
        """Return the version name, resolving ``SERVING`` to the promoted version if one exists."""
        return self._resolved(version)[0]

    def promote(self, version: str) -> None:
        """Promote a fully saved model version to serving."""
        promoted = self._resolved(version)
        if not promoted[1]:
            raise FileNotFoundError(
                f"No cover model {version} has been saved in {self.store.root}"
            )
        if promoted != self._resolved(SERVING):
            record = create_small_dataframe(
                self.store.spark, [promoted], "model_version string, revision int"
            )
            self.store.table("serving_cover_model").replace(record)

    def _resolved(self, version: str) -> tuple[str, int]:
        serving = self.store.table("serving_cover_model")
        if version == SERVING and serving.exists():
            return tuple(serving.read().first())
        return version, self._table(version).revision

    def _table(self, version: str) -> Table:
        return self.store.table(f"cover_model_{version}")
