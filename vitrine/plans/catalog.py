"""Registry of jobs by name. Every public function defined in a job module is registered."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitrine.plans import (
    decisions,
    evaluation,
    experiments,
    features,
    ingestion,
    models,
    pairing,
    purchases,
    serving,
    training,
)

_MODULES = (
    ingestion,
    pairing,
    purchases,
    features,
    serving,
    decisions,
    training,
    models,
    evaluation,
    experiments,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
