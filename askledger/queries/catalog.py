"""Registry of snapshot queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from askledger.queries import (
    agents,
    alerts,
    archiving,
    audits,
    classifiers,
    content,
    conversations,
    dashboard,
    labelling,
    latency,
    live,
    maintenance,
    safety,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    usage,
    safety,
    agents,
    latency,
    conversations,
    content,
    dashboard,
    alerts,
    live,
    archiving,
    maintenance,
    labelling,
    classifiers,
    streams,
    audits,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
