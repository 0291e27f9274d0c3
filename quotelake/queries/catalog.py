"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.queries import (
    audits,
    dashboards,
    gold,
    ingestion,
    models,
    operations,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingestion, operations, gold, audits, upkeep, dashboards, streams, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for `query`, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
