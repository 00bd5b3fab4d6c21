"""Connected components of a graph whose links are spread over many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.llm.corpus import saved


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each node with the smallest node it can reach.

    Lets a task report a dense group of n nodes with n - 1 links.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a and b, never null), as (node, root).

    Nodes of one component share a root, which is one of them.  In each pass
    every node joins the neighbour that comes first in a random order (of
    hashed ids), and links are redrawn between what has joined.  Chains in such
    an order are short, so a few passes do.  Each pass is written to the
    shared folder.  A node with very many links is aggregated before the
    shuffle and then only stands in joins, which Spark splits.
    """
    order = lambda c: F.struct(F.xxhash64(F.lit("component order"), c).alias("at"), c.alias("node"))
    links = saved(links.select("a", "b").where("a != b").distinct(), "links")
    joined: DataFrame | None = None
    while not links.isEmpty():
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min(order(F.col("b"))).alias("near"))
        step = saved(near.select(F.col("a").alias("node"), F.least(order(F.col("a")), "near")["node"].alias("root")),
                     "component-step")
        left = step.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        links = saved(links.join(left, "a").join(right, "b").where("new_a != new_b")
                      .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if joined is None:
            joined = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
            joined = joined.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return joined if joined is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
