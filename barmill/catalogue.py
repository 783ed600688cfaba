"""Registry of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmill.models import queries as model_queries
from barmill.operators import queries as operator_queries
from barmill.plans import queries as plan_queries
from barmill.quality import queries as quality_queries
from barmill.research import queries as research_queries
from barmill.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plan_queries,
    operator_queries,
    quality_queries,
    research_queries,
    model_queries,
    streaming_queries,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the registered ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
