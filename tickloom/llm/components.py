"""Connected components for distributed edge tables and small in-memory adjacency matrices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.hot_keys import HOT_KEY_ROWS, salted_join
from tickloom.sources.scratch import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, component) for each endpoint of the (node, other) edges.

    Each component is identified by its smallest node ID.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014). Each step is an aggregation and a salted join, so adjacency lists are never collected.
    A step only rewires the edges of nodes that are not yet part of a star, and never adds an edge.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("least")
    low = F.least(node, other)
    high = F.greatest(node, other)
    symmetric_edges = F.array(
        F.struct(node, other), F.struct(other.alias("node"), node.alias("other"))
    )
    needs_update = (min_node < node) & (min_node < F.col("greatest"))
    is_hot_key = F.col("degree") > HOT_KEY_ROWS.get(edges_df.sparkSession)
    # Many edges may converge to the same endpoints, so salt them by their original endpoints.
    edges_df = edges_df.filter(node != other).select(
        node, other, F.hash(node, other).alias("origin")
    )
    is_large_star = True
    while True:
        nodes_df = (
            edges_df.select(F.inline(symmetric_edges))
            .groupBy("node")
            .agg(F.min(low), F.max(other), F.count("*"))
            .toDF("node", "least", "greatest", "degree")
        )
        pivots_df = workspace.store(nodes_df.filter(needs_update | is_hot_key))
        if pivots_df.filter(needs_update).isEmpty():
            return nodes_df.select("node", min_node.alias("component"))
        endpoints = (low, high) if is_large_star else (high, low)
        oriented_df = edges_df.select(*endpoints, "origin").toDF(
            "node", "other", "origin"
        )
        joined_df = salted_join(
            oriented_df, pivots_df, ["node"], "degree", ["origin"], "left"
        )
        new_node = F.when(min_node != other, min_node).otherwise(node)
        edges_df = workspace.store(
            joined_df.select(new_node.alias("node"), other, "origin")
        )
        is_large_star = not is_large_star


def label_local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with its component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        new_labels = np.minimum(new_labels, labels)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
