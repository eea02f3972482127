"""Predefined queries over a folder of tables. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write also take an ``output_dir``, which defaults to a new folder in the shared
checkpoint folder. Queries expressible in SQL have an equivalent DuckDB SQL constant, and the
tests check that both return the same result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codeassay.queries import (
    analysis,
    artifacts,
    collection,
    curation,
    features,
    models,
    reports,
    reviews,
    terms,
)

_MODULES = (
    collection,
    curation,
    analysis,
    reviews,
    terms,
    features,
    models,
    reports,
    artifacts,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in this package's modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
