"""Batched point-to-point shortest paths on arbitrarily large road networks.

The graph is partitioned into overlapping blocks of bounded size. In each superstep, a task runs
Dijkstra's algorithm for a batch of searches in one block. A search that leaves the block resumes
in the next superstep, in the home block of its exit node. The number of supersteps therefore
depends on blocks crossed, not edges (Tian et al., "From 'think like a vertex' to 'think like a
graph'", 2013).
"""

import heapq
import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from curbledger.functions.geometry import z_order
from curbledger.operators.blocking import CrowdedKeys, HierarchicalGrid
from curbledger.operators.joins import into_lanes, lookup_join
from curbledger.operators.ranking import first_per_key, with_global_row_number
from curbledger.storage.scratch import materialize

# Pickle this module by value so executors can run the UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STARTS_PER_TASK = 10_000

_SEARCH_COLUMNS = ["search_id", "target", "label", "on_label", "max_length"]
_FRONTIER_COLUMNS = [*_SEARCH_COLUMNS, "node", "length"]


@dataclass(frozen=True)
class TilingConfig:
    """Graph partitioning settings. Blocks are square tiles plus a margin, split if oversized.

    A search that stays within the margin takes one superstep. These settings affect only
    performance, not results.
    """

    width: float = 10_000.0
    margin: float = 3_000.0
    max_arcs: int = 200_000


def _search_block(starts: pd.DataFrame, arcs: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra in one block, returning each search's target and exit nodes settled before it."""
    adjacency = defaultdict(list)
    queues = defaultdict(list)
    frontier_rows = []
    for *search, length, node in starts[
        [*_SEARCH_COLUMNS, "length", "node"]
    ].itertuples(index=False):
        heapq.heappush(queues[tuple(search)], (length, node))
    for node, *arc in arcs[["node", "next", "length", "label"]].itertuples(index=False):
        adjacency[node].append(arc)
    degrees = zip(arcs["node"], arcs["degree"])
    interior_nodes = {
        node for node, degree in degrees if len(adjacency[node]) == degree
    }
    for search, queue in queues.items():
        _, target, label, on_label, max_length = search
        settled = set()
        while queue and target not in settled:
            length, node = heapq.heappop(queue)
            if node in settled:
                continue
            settled.add(node)
            if node == target or node not in interior_nodes:
                frontier_rows.append((*search, node, length))
            for neighbor, arc_length, arc_label in adjacency[node]:
                is_allowed = (
                    arc_label == label
                ) == on_label and length + arc_length <= max_length
                if is_allowed and neighbor not in settled:
                    heapq.heappush(queue, (length + arc_length, neighbor))
    return pd.DataFrame(frontier_rows, columns=_FRONTIER_COLUMNS)


def _assign_arcs_to_blocks(arcs: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Replicate each arc to every block covering its node; ``is_home`` is true in exactly one.

    Oversized tiles are split along a Z-order curve. Arcs at the same location, such as all those
    without geometry, are clustered by label.
    """
    grid = HierarchicalGrid(tiling.width)
    bounds = (
        (f"({axis} - {tiling.margin})", f"({axis} + {tiling.margin})") for axis in "xy"
    )
    degrees_df = arcs.groupBy("node").agg(expr("count(*) AS degree"))
    replicated_df = materialize(
        lookup_join(arcs, degrees_df, ["node"])
        .selectExpr("*", f"explode({grid.blocks_of_box(*bounds)}) AS block")
        .selectExpr(
            "*", f"array_contains({grid.blocks_of_point('x', 'y')}, block) AS is_home"
        )
    )
    oversized_blocks = CrowdedKeys.of(replicated_df, ["block"], tiling.max_arcs)
    if oversized_blocks:
        z_index = expr(z_order("x", "y", tiling.width / 2**16))
        sort_columns = ["block", "curve", "label", "node", "next"]
        numbered_df = with_global_row_number(
            oversized_blocks.among(replicated_df).withColumn("curve", z_index),
            sort_columns,
        )
        sub_block_id = expr(f"xxhash64(block, (position - 1) DIV {tiling.max_arcs})")
        sub_blocks_df = numbered_df.withColumn("block", sub_block_id).select(
            replicated_df.columns
        )
        replicated_df = materialize(
            oversized_blocks.others(replicated_df).unionByName(sub_blocks_df)
        )
    return replicated_df.drop("x", "y")


def compute_shortest_path_lengths(
    arcs: DataFrame, searches_df: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one ``(search_id, length)`` row for each search whose target is reachable.

    Each arc runs from ``node``, located at approximately ``x`` and ``y``, to ``next``, and has a
    positive ``length`` and a ``label``. Each search has a unique ``search_id``, a ``source``, a
    ``target``, a ``max_length`` and a ``label``. It uses only arcs with that label if
    ``on_label`` is true, and excludes them otherwise. All columns must be non-null.
    """
    arcs = _assign_arcs_to_blocks(arcs, tiling)
    home_blocks_df = arcs.where("is_home").select("node", "block").distinct()

    def with_home_block(frontier_df: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(
                frontier_df.select(_FRONTIER_COLUMNS), home_blocks_df, ["node"], "inner"
            )
        )

    starts = with_home_block(
        searches_df.selectExpr("*", "source AS node", "0D AS length")
    )
    visited_df = starts.select(_FRONTIER_COLUMNS)
    arrival_dfs = []
    while not arrival_dfs or not starts.isEmpty():
        active_arcs_df = lookup_join(
            arcs, starts.select("block").distinct(), ["block"], "left_semi"
        )
        salted_dfs = into_lanes(
            starts, active_arcs_df, ["block"], ["search_id"], STARTS_PER_TASK
        )
        # Both sides share lineage with the arcs; re-alias the columns to disambiguate the cogroup.
        grouped_starts, grouped_arcs = (
            df.toDF(*df.columns).groupBy("block", "_lane") for df in salted_dfs
        )
        reached_df = grouped_starts.cogroup(grouped_arcs).applyInPandas(
            _search_block, visited_df.schema
        )
        combined_df = visited_df.selectExpr("*", "false AS is_new").union(
            reached_df.selectExpr("*", "true")
        )
        shortest_df = materialize(
            first_per_key(combined_df, ["search_id", "node"], ["length", "is_new"])
        )
        arrival_dfs.append(
            shortest_df.where("node = target").selectExpr(
                "search_id", "length AS arrival"
            )
        )
        starts = with_home_block(
            lookup_join(
                shortest_df.where("is_new AND node != target"),
                arrival_dfs[-1],
                ["search_id"],
            )
            .withColumn("max_length", least("max_length", "arrival"))
            .where("length < max_length")
        )
        active_searches_df = starts.select("search_id").distinct()
        visited_df = lookup_join(
            shortest_df, active_searches_df, ["search_id"], "left_semi"
        ).select(_FRONTIER_COLUMNS)
    all_arrivals_df = reduce(DataFrame.union, arrival_dfs)
    return all_arrivals_df.groupBy("search_id").agg(expr("min(arrival) AS length"))
