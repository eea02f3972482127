"""Build literal columns from Python lists and dictionaries."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given type, even if the value is empty.

    ``F.lit`` needs one JVM call and one plan node per element. This needs one of each for the
    whole value, and Catalyst constant-folds it into a literal.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return constant(list(values), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles without loss of precision."""
    return constant([float(value) for value in values], "array<double>")
