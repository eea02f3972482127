"""Accessors for AST excerpts: syntax nodes extracted with two levels of descendants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from codeassay.functions.arrays import count_where


def children(node: Column, field: str) -> Column:
    """Return the child nodes in ``field``, or null if the node type has no such field."""
    return node["children"][field]


def first_child(node: Column, field: str) -> Column:
    """Return the first child node in ``field``, or null if there is none."""
    return F.get(children(node, field), 0)


def count_starred(nodes: Column) -> Column:
    """Count the ``Starred`` nodes in an array."""
    return count_where(nodes, lambda node: node["kind"] == "Starred")
