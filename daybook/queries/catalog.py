"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "feeds",
    "prices",
    "forecasts",
    "session_loads",
    "session_history",
    "audience",
    "streams",
    "operations",
    "steps.reading",
    "steps.shaping",
    "steps.values",
    "steps.tables",
    "steps.checks",
    "steps.forecasting",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_area_queries(area: str) -> dict[str, Query]:
    return get_public_functions(import_module(f"daybook.queries.{area}"))


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL, or None for approximate queries and iteratively fitted models."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
