"""Discovery of named queries for the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    customers,
    dimensions,
    files,
    jobs,
    listings,
    models,
    products,
    profiles,
    sales,
    streams,
    tables,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    files,
    tables,
    profiles,
    listings,
    sales,
    trends,
    customers,
    products,
    dimensions,
    streams,
    models,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
