"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobmart.plans import (
    dashboard,
    history,
    ingestion,
    market,
    predictions,
    recommendations,
    seekers,
    streams,
)

_MODULES = (
    ingestion,
    dashboard,
    history,
    market,
    seekers,
    recommendations,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
