"""Connected components by iterative graph contraction.

In each iteration, every node is labelled with the minimum-hash node it is known to be connected
to, and nodes with the same label are merged. Using only direct neighbours already removes a
constant fraction of the nodes per iteration on any graph (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). This implementation uses all nodes reachable within a batch
of edges, so few iterations are needed. No step requires all edges of a node or component to be in
one task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from curbledger.operators.joins import lookup_join
from curbledger.storage.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_min_component_labels(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's minimum reachable node id, given a 2 x n edge array of 0-based ids."""
    parent = np.arange(num_nodes)
    while (parent[edges[0]] != parent[edges[1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in batches:
        codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]))
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        edge_index = np.argsort(hash_order)[codes].reshape(2, -1)
        labels = hash_order[compute_min_component_labels(len(nodes), edge_index)]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "label": nodes[labels], "hash": hashes[labels]}
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node in an edge list of two non-null columns.

    ``component`` is an arbitrary representative node of the component.
    """
    edges = materialize(edges.toDF("a", "b").distinct())
    label_history = []
    node_type = edges.schema["a"].dataType.simpleString()
    while not label_history or not edges.isEmpty():
        seed = len(label_history)
        labels = materialize(
            edges.orderBy("a", "b")
            .selectExpr(
                "*", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
            )
            .mapInPandas(
                _label_batches, f"node {node_type}, label {node_type}, hash BIGINT"
            )
            .groupBy("node")
            .agg(expr("min_by(label, hash) AS component"))
        )
        label_history.append(labels)
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels).where("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    components = label_history.pop()
    for labels in reversed(label_history):
        components = materialize(_relabel(labels, "component", components))
    return components
