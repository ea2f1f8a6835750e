"""Distributed suffix array construction and repeat detection over document symbol sequences.

A symbol that occurs only once cannot be part of a repeat, so sequences are split at such symbols
and only the segments between them (``stretch``) are indexed. A suffix runs from a position to the
end of its segment.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Throughout, ``slot`` is the first
array index of a group of suffixes that are tied so far, and ``equals`` is the group size. A suffix
with a unique rank therefore keeps its slot, and segments leave the loop as soon as they are sorted.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
)

from curbledger.llm.corpus import DOC_KEY
from curbledger.operators.joins import lookup_join
from curbledger.operators.ranking import first_per_key
from curbledger.operators.scans import with_running_total
from curbledger.session import get_shuffle_partitions
from curbledger.storage.scratch import materialize

POSITION_KEY = (*DOC_KEY, "place")

# Number of slots scanned per task, and number of blocks merged at each subsequent level.
BLOCK_SLOTS = 2**16
BLOCK_MERGE_FACTOR = 64


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    counts = (
        symbols.groupBy("symbol").agg(count("*").alias("equals")).filter("equals > 1")
    )
    # Any alphabet order is valid; hashing distributes the symbols evenly across chunks.
    chunk = f"pmod(hash(symbol), {4 * get_shuffle_partitions(symbols.sparkSession)})"
    alphabet = with_running_total(
        counts, "equals", "through", group=[], chunk=chunk, order="symbol"
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    return (
        lookup_join(symbols, alphabet, ["symbol"], "inner")
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .withColumn("slot", expr("through - equals"))
        .select(
            *POSITION_KEY,
            "stretch",
            "slot",
            "equals",
            array("slot").alias("ranks"),
            count("*").over(segment_window).alias("stretch_length"),
            (F.max("place").over(segment_window) - col("place") + 1).alias("length"),
        )
    )


def _prefix_doubling_step(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Refine ranks from ``prefix_length`` symbols to twice as many. Exhausted suffixes sort first."""
    segment_window = Window.partitionBy(*DOC_KEY, "stretch").orderBy("place")
    paired = suffixes.withColumn(
        "next", lead("slot", prefix_length, -1).over(segment_window)
    )
    pair_counts = (
        paired.filter("next >= 0")
        .groupBy("slot", "next")
        .agg(count("*").alias("members"))
    )
    reverse_totals = with_running_total(
        pair_counts.withColumn("back", -col("next")),
        "members",
        "behind",
        group=["slot"],
        chunk=f"back div {BLOCK_SLOTS * BLOCK_MERGE_FACTOR}",
        order="back",
    )
    slot = expr("coalesce(slot + equals - behind, slot)")
    updated_columns = {
        "slot": slot,
        "equals": coalesce("members", "equals"),
        "ranks": array_append("ranks", slot),
    }
    joined = lookup_join(paired, reverse_totals, ["slot", "next"])
    return joined.withColumns(updated_columns).select(*suffixes.columns)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build the suffix array ``(*POSITION_KEY, length, slot, ranks)`` of ``(*POSITION_KEY, symbol)``.

    Identical suffixes share their first slot. ``ranks[k]`` is the slot when sorted by the first
    2^k symbols.
    """
    suffixes = materialize(_rank_by_first_symbol(symbols))
    finished = []
    prefix_length = 1
    while not suffixes.filter(f"equals > 1 AND length > {prefix_length}").isEmpty():
        finished.append(suffixes.filter(f"stretch_length <= {prefix_length}"))
        suffixes = materialize(
            _prefix_doubling_step(
                suffixes.filter(f"stretch_length > {prefix_length}"), prefix_length
            )
        )
        prefix_length *= 2
    all_suffixes = reduce(DataFrame.unionByName, finished, suffixes)
    return all_suffixes.select(*POSITION_KEY, "length", "slot", "ranks")


def _compute_lcp(entries: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return ``(slot, common)``, the LCP length of each distinct suffix and its predecessor.

    The ranks of two adjacent suffixes give the largest power of two that fits in their longest
    common prefix (LCP). Both then advance by that many symbols and are compared again, which
    resolves one bit of the result per iteration.
    """
    pair_members = entries.withColumns(
        {"slot": explode(array("slot", "next_slot")), "common": lit(0)}
    )
    matching_ranks = (
        "filter(zip_with(pair[0].ranks, pair[1].ranks, (a, b) -> a = b), same -> same)"
    )
    can_extend = "step > 1 AND step < least(pair[0].length, pair[1].length)"
    results = []
    while True:
        compared = materialize(
            pair_members.groupBy("slot", "common")
            .agg(collect_list(struct(*POSITION_KEY, "length", "ranks")).alias("pair"))
            .filter("size(pair) = 2")
            .withColumn(
                "step", expr(f"shiftright(shiftleft(1, size({matching_ranks})), 1)")
            )
            .selectExpr(
                "slot",
                "common + step AS common",
                "step",
                f"if({can_extend}, pair, null)",
            )
            .toDF("slot", "common", "step", "pair")
        )
        results.append(compared.filter("pair IS NULL").select("slot", "common"))
        pending = compared.selectExpr("slot", "common", "step", "inline(pair)")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, results)
        advanced = pending.selectExpr(
            "slot", "common", *DOC_KEY, "place + step AS place"
        )
        pair_members = advanced.join(suffixes.drop("slot"), list(POSITION_KEY))


def _lcp_with_previous_smaller(
    position_ranks: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Return each entry's LCP length with the nearest preceding entry of smaller position rank.

    ``lcp[i]`` is the LCP length of entries ``i - 1`` and ``i``.
    """
    match_lengths, stack = [], []
    for position, depth in zip(position_ranks.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        match_lengths.append(depth if stack else 0)
        stack.append((position, depth))
    return np.array(match_lengths, dtype=np.int32)


def _scan_block(block: pa.Table) -> pa.Table:
    """For each entry, find the deepest LCP interval that contains an earlier position.

    An entry stays ``open`` only if it is the earliest in an interval that may cross the block
    boundary. Open entries represent the block at the next level; ``before`` and ``after`` hold
    the minimum LCP over the skipped entries on either side.
    """
    block = block.sort_by("slot")
    before = block["before"].to_numpy()
    after = block["after"].to_numpy()
    lcp = np.concatenate([before[:1], np.minimum(after[:-1], before[1:]), after[-1:]])
    position_ranks = np.lexsort(
        [block[name].to_numpy() for name in reversed(POSITION_KEY)]
    ).argsort()
    repeat_lengths = np.maximum.reduce(
        [
            block["repeat"].to_numpy(),
            _lcp_with_previous_smaller(position_ranks, lcp),
            _lcp_with_previous_smaller(position_ranks[::-1], lcp[::-1])[::-1],
        ]
    )
    lcp_to_start = np.minimum.accumulate(lcp)[:-1]
    lcp_to_end = np.minimum.accumulate(lcp[::-1])[-2::-1]
    is_open = np.maximum(lcp_to_start, lcp_to_end) > repeat_lengths
    skipped_lcp = np.minimum.reduceat(
        lcp, np.concatenate([[0], np.flatnonzero(is_open) + 1])
    )
    before = np.zeros_like(before)
    after = np.zeros_like(after)
    before[is_open], after[is_open] = skipped_lcp[:-1], skipped_lcp[1:]
    result_columns = {
        "before": before,
        "after": after,
        "repeat": repeat_lengths,
        "open": is_open,
    }
    return pa.table(
        {name: block[name] for name in (*POSITION_KEY, "slot")} | result_columns
    )


def find_longest_previous_factors(
    symbols: DataFrame, block_slots: int = BLOCK_SLOTS
) -> DataFrame:
    """Return ``(*POSITION_KEY, repeat)``, the longest previous factor length at each position.

    This is the longest substring starting at the position that also starts at an earlier one.
    Positions without a match are omitted. Each task processes at most one block of the array,
    even if a single LCP interval spans a third of the array.
    """
    suffixes = build_suffix_array(symbols)
    next_slots = suffixes.groupBy("slot").agg(expr("slot + count(*) AS next_slot"))
    entries = materialize(
        first_per_key(suffixes, ["slot"], POSITION_KEY).join(next_slots, "slot")
    )
    duplicate_suffixes = suffixes.join(entries, list(POSITION_KEY), "anti")
    results = [duplicate_suffixes.selectExpr(*POSITION_KEY, "length AS repeat")]
    pending = entries.join(_compute_lcp(entries, suffixes), "slot", "left").selectExpr(
        *POSITION_KEY,
        "slot",
        "coalesce(common, 0) AS before",
        "length AS after",
        "0 AS repeat",
        "true AS open",
    )
    num_slots = entries.agg(F.max("next_slot")).first()[0] or 0
    while True:
        blocks = pending.withColumn("block", expr(f"slot div {block_slots}")).groupBy(
            "block"
        )
        scanned = materialize(
            blocks.applyInArrow(_scan_block, pending.schema.toNullable())
        )
        if block_slots >= num_slots:
            final_level = scanned.select(*POSITION_KEY, "repeat")
            return reduce(DataFrame.unionByName, results, final_level).filter(
                "repeat > 0"
            )
        results.append(scanned.filter("NOT open").select(*POSITION_KEY, "repeat"))
        pending = scanned.filter("open")
        block_slots = block_slots * BLOCK_MERGE_FACTOR
