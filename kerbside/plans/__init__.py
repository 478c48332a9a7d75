"""Predefined queries over a data folder, each a function of ``(spark, folder)``.

They run the library's jobs and operators on the tables of a
:class:`~kerbside.sources.dataset.Dataset` with standard parameters. All writes go to a new
scratch folder, so the data folder is never modified.

Where a result can be expressed in plain SQL, a constant next to the query holds a DuckDB reference
implementation. It favours clarity over scalability, and the tests compare the query against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries.update(
            inspect.getmembers(importlib.import_module(module.name), _is_query)
        )
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.startswith(f"{__name__}.")
        and list(inspect.signature(member).parameters) == ["spark", "folder"]
    )
