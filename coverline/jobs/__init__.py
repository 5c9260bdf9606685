"""Job entry points: one function per table or report, taking a session and an input folder.

Every public function in these modules is a job that ``python -m coverline`` can run by name.
Jobs that write tables take a ``store_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Each returns its result as a DataFrame.

``sql/`` contains plain SQL reference implementations of the exact results; tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coverline.jobs import (
    bronze,
    forecasts,
    gold,
    modelling,
    silver,
    streams,
    teams,
    upkeep,
)

JOB_MODULES = (bronze, silver, gold, upkeep, teams, forecasts, modelling, streams)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
