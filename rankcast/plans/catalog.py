"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rankcast.plans import (
    categories,
    estimates,
    features,
    files,
    forecasting,
    incremental,
    labelling,
    logged_runs,
    merging,
    preparation,
    profiles,
    standings,
    training,
)

# Listed in pipeline order.
_MODULES = (
    files,
    profiles,
    preparation,
    merging,
    standings,
    features,
    labelling,
    categories,
    training,
    forecasting,
    logged_runs,
    incremental,
    estimates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
