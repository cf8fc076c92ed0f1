"""Registry of jobs and services, keyed by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from paysieve.plans import (
    archive,
    dashboard,
    detection,
    evaluation,
    ingest,
    live,
    modelling,
    preparation,
    streams,
)

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(member).parameters)) == "spark"
    }


JOBS = _discover_jobs(
    ingest, archive, detection, preparation, modelling, evaluation, streams, dashboard
)
SERVICES = _discover_jobs(live)
