"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from billfold.queries import (
    conversion,
    documents,
    extraction,
    flows,
    intake,
    invoices,
    models,
    quality,
    replies,
    stages,
    streams,
)

_QUERY_MODULES = (
    flows,
    stages,
    intake,
    conversion,
    documents,
    extraction,
    replies,
    invoices,
    quality,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
