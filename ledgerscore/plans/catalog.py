"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerscore.plans import (
    behaviour,
    exports,
    ledger,
    links,
    models,
    positions,
    reports,
    scores,
    stages,
    streams,
    variants,
)

MODULES = (
    exports,
    ledger,
    scores,
    variants,
    reports,
    behaviour,
    positions,
    links,
    models,
    streams,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
