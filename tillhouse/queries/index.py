"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    branches,
    checks,
    learning,
    mart,
    reports,
    restore,
    sampling,
    streams,
    warehouse,
)

QUERY_MODULES = (
    warehouse,
    mart,
    restore,
    branches,
    checks,
    sampling,
    reports,
    streams,
    learning,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
