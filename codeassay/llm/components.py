"""Connected components, computed over an edge DataFrame or in memory within a single task."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeassay.llm.documents import salt_column
from codeassay.sources.storage import materialize, scratch_folder, write_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where a component's root is its smallest node.

    ``edge_list`` has two node columns. Each iteration points a node at its grandparent and connects
    its other smaller neighbours to its parent, halving path lengths until only stars remain.
    Neighbours are aggregated with ``min`` and never collected. Each iteration is materialized to
    truncate the lineage.
    """
    edges = _orient_edges(edge_list.toDF("one", "other"))
    with scratch_folder(edge_list.sparkSession, "components") as folder:
        edges = write_table(edges.distinct(), f"{folder}/0")
        for iteration in count(1):
            updated_edges = write_table(
                _propagate_roots(edges), f"{folder}/{iteration}"
            )
            edges = updated_edges.select("node", "root")
            if updated_edges.where("changed").isEmpty():
                return materialize(edges, "roots")


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "root"
    )
    return edges.where(F.col("one") != F.col("other")).select(
        *endpoints, *extra_columns
    )


def _propagate_roots(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    # The centre of a star is a skewed join key, so salt it and look up its parent once per salt.
    salted = edges.join(parents, "node").withColumn("salt", salt_column("node"))
    root_parents = (
        edges.select("root", salt_column("node").alias("salt"))
        .distinct()
        .join(parents.toDF("root", "above"), "root")
    )
    is_parent_edge = F.col("root") == F.col("parent")
    updated_edges = salted.join(root_parents, ["root", "salt"], "left").select(
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")).alias("one"),
        F.coalesce("above", "root").alias("other"),
        (~is_parent_edge | F.col("above").isNotNull()).alias("changed"),
    )
    grouped_edges = _orient_edges(updated_edges, "changed").groupBy("node", "root")
    return grouped_edges.agg(F.max("changed").alias("changed"))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
