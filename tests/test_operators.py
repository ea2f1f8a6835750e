"""Test the generic operators against brute-force results on skewed, multi-partition inputs."""

import math
import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, desc, expr

from curbledger.operators import shortest_paths
from curbledger.operators.blocking import CrowdedKeys, HierarchicalGrid
from curbledger.operators.box_tree import (
    find_nearest_candidates,
    find_nearest_unbounded,
)
from curbledger.operators.components import connected_components
from curbledger.operators.containment import contains_any, fuzzy_contains_any
from curbledger.operators.joins import (
    MAX_HOT_KEYS,
    into_lanes,
    lookup_join,
    salted_join,
)
from curbledger.operators.proximity import (
    split_into_bounding_boxes,
    join_within_distance,
)
from curbledger.operators.ranking import first_per_key, with_global_row_number
from curbledger.operators.scans import with_adjacent_value, with_running_total
from curbledger.operators.shortest_paths import (
    TilingConfig,
    compute_shortest_path_lengths,
)
from curbledger.operators.similarity import generate_candidate_pairs, edit_distance_join
from tests.rows import values


@pytest.fixture
def table(spark, configure):
    """Return a factory that builds DataFrames from named columns, with AQE coalescing disabled."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(3)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_per_key_applies_limit_before_shuffle(table):
    df = table(key=[1, 1, 1, None, None], value=[3, None, 2, 5, 4])
    first_df = first_per_key(df, ["key"], ["value NULLS LAST"])
    assert values(first_df, "key", "value") == [(None, 4), (1, 2)]
    assert "1, Partial" in get_executed_plan(first_df)


def test_global_row_number_is_ordered_across_partitions(table):
    numbers = random.Random(0).choices([1] * 30 + list(range(60)), k=300)
    numbered_df = with_global_row_number(table(n=numbers), [desc("n")]).select(
        "position", "n"
    )
    assert numbered_df.collect() == list(
        enumerate(sorted(numbers, reverse=True), start=1)
    )
    assert with_global_row_number(table(n=numbers).filter("n < 0"), ["n"]).isEmpty()


def test_running_total_lag_and_lead_span_chunk_boundaries(table):
    rng = random.Random(0)
    positions = {"hot": sorted(rng.sample(range(-200, 200), 70)), "cold": [7]}
    df = table(
        g=[g for g in positions for _ in positions[g]],
        place=sum(positions.values(), []),
    )
    window_args = {"group": ["g"], "chunk": "floor(place / 10)", "order": "place"}
    result_df = with_running_total(df, "place", "total", **window_args)
    result_df = with_adjacent_value(result_df, "place", "before", **window_args)
    result_df = with_adjacent_value(
        result_df, "place", "after", following=True, **window_args
    )
    expected = [
        (group, *row)
        for group, series in sorted(positions.items())
        for row in zip(series, accumulate(series), [None, *series], [*series[1:], None])
    ]
    assert values(result_df, "g", "place", "total", "before", "after") == expected


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS k"
    )
    counts_df = spark.range(999).selectExpr("id AS k").groupBy("k").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(joined_df.groupBy("k").agg(expr("sum(id * count)")))

    assert "skew=true" not in get_aggregation_plan(df.join(counts_df, "k", "left"))
    assert "skew=true" in get_aggregation_plan(lookup_join(df, counts_df, ["k"]))


def test_salted_join_distributes_hot_key_and_matches_plain_join(table):
    keys = [0] * 400 + [1, 2, 2, 3, None]
    left_df = table(k=keys, id=range(len(keys)))
    right_df = table(k=[0, 0, 2, 4, None], partner=list("abcde"))
    joined_df = salted_join(left_df, right_df, ["k"], ["id"], rows_per_lane=50)
    assert values(joined_df, "id", "partner") == values(
        left_df.join(right_df, "k"), "id", "partner"
    )
    salted_df, replicated_df = into_lanes(
        left_df, right_df, ["k"], ["id"], rows_per_lane=50
    )
    assert max(Counter(values(salted_df, "k", "_lane")).values()) < 80
    assert replicated_df.filter("k != 0").count() == 2


def test_box_of_any_size_shares_block_with_contained_points(table):
    rng = random.Random(0)
    grid = HierarchicalGrid(finest_width=10)
    sizes = [0.0, 1e300, *(10 ** rng.uniform(-1, 12) for _ in range(300))]
    df = table(size=sizes, x=[rng.uniform(-1e4, 1e4) for _ in sizes])
    blocks_expr = grid.blocks_of_box(
        ("(x - size)", "(x + size / 3)"), ("(-x)", "(size - x)")
    )
    overlap_expr = f"arrays_overlap({blocks_expr}, {grid.blocks_of_point('x', '(-x)')})"
    assert set(values(df, overlap_expr, f"size({blocks_expr}) <= 81")) == {(True, True)}


def test_only_hot_keys_are_split_into_blocks(table):
    df = table(k=["long"] * 1000 + ["short"] * 3, n=[*range(1000), 0, 500, 999])
    hot_keys = CrowdedKeys.of(df, ["k"])
    grid = HierarchicalGrid(finest_width=4)
    points_df = hot_keys.with_blocks(df, grid.blocks_of_point("n"))
    ranges_df = hot_keys.with_blocks(
        df.toDF("k", "low"), grid.blocks_of_box(("low", "(low + 1)"))
    )
    pair_counts = Counter(values(points_df.join(ranges_df, ["k", "_block"]), "k"))
    assert pair_counts["short"] == 9 and pair_counts["long"] < 6 * 1000


def test_hot_key_detection_is_not_capped_by_max_hot_keys(spark):
    df = spark.range(2 * MAX_HOT_KEYS + 101).selectExpr("id DIV 2 AS k")
    assert CrowdedKeys.of(df, ["k"], above=1).others(df).count() == 1


def test_nearest_line_search_is_exact_with_few_candidates_for_outliers(table):
    rng = random.Random(0)
    line_starts = [(rng.uniform(1e5, 3e5), rng.uniform(6e5, 8e5)) for _ in range(1000)]
    outliers = [(rng.uniform(34, 35), rng.uniform(31, 33)) for _ in line_starts]

    def make_join_args(points, line_count):
        edges = [
            [{"x1": x, "y1": y, "x2": x + 90, "y2": y}]
            for x, y in line_starts[:line_count]
        ]
        xs, ys = zip(*points)
        lines_df = table(k=[1] * line_count, line=range(line_count), edges=edges)
        return table(k=[1] * len(xs), x_coord=xs, y_coord=ys), lines_df, ["line"], ["k"]

    half_count, full_count = (
        find_nearest_candidates(*make_join_args(outliers[:n], n)).count()
        for n in (500, 1000)
    )
    assert full_count < 3 * half_count and full_count < 60 * len(outliers)
    points = sorted(
        [*outliers[:20], *((x + 500, y - 700) for x, y in line_starts[:80])]
    )
    distances = (
        [math.hypot(max(x1 - x, x - x1 - 90, 0), y1 - y) for x1, y1 in line_starts]
        for x, y in points
    )
    actual = values(
        find_nearest_unbounded(*make_join_args(points, 1000)), "x_coord", "line"
    )
    assert [line for _, line in actual] == [row.index(min(row)) for row in distances]


def test_line_with_outlier_vertex_is_covered_by_small_bounding_boxes(table):
    rng = random.Random(0)
    line_df = table(edges=[[{"x1": 1e5, "y1": 1e5, "x2": 0.0, "y2": 0.0}], None])
    area_expr = "sum((_box.x2 - _box.x1) * (_box.y2 - _box.y1))"
    assert (
        values(split_into_bounding_boxes(line_df, size=500), area_expr)[0] < 1e10 / 200
    )
    xs = [rng.uniform(100, 99_900) for _ in range(500)]
    offsets = [rng.uniform(-140, 140) for _ in xs]
    points_df = table(
        x_coord=xs, y_coord=[x + offset for x, offset in zip(xs, offsets)]
    )
    expected = {x for x, offset in zip(xs, offsets) if abs(offset) / math.sqrt(2) <= 50}
    assert (
        set(values(join_within_distance(points_df, line_df, radius=50), "x_coord"))
        == expected
    )


def test_contains_any_matches_literally_and_rejects_too_many_substrings(spark, table):
    expected = {
        None: False,
        "": False,
        "City": False,
        "a 5%_\"' b": True,
        "the City of X": True,
    }
    substrings_df = table(needle=["City of", "5%_\"'", None])
    flagged_df = table(name=list(expected)).select(
        "name", contains_any("name", substrings_df)
    )
    assert dict(flagged_df.collect()) == expected
    with pytest.raises(ValueError, match="to look for"):
        contains_any("name", spark.range(5000).selectExpr("string(id)"))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize(("edits", "crowded_above"), [(1, 64), (2, 64), (2, 1)])
def test_edit_distance_join_matches_brute_force(table, edits, crowded_above):
    rng, alphabet = random.Random(0), "אבג 1"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [*range(1, 7), *range(45, 54)] * 2
    references = sorted(
        {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    )
    queries = sorted({apply_random_edits(text) for text in references * 6})
    distances = ((a, b, edit_distance(a, b)) for a, b in product(queries, references))
    pairs_df = edit_distance_join(
        table(text=queries), table(text=references), edits, crowded_above
    )
    assert values(pairs_df, *pairs_df.columns) == [
        pair for pair in distances if pair[2] <= edits
    ]


def test_shared_prefix_does_not_cause_quadratic_candidate_pairs(table):
    rng = random.Random(0)
    references = ["x" * 20 + "".join(rng.choices("abcdefgh", k=40)) for _ in range(600)]
    queries = [f"{name[:30]}z{name[31:50]}z{name[51:]}" for name in references]
    half_pairs, full_pairs = (
        generate_candidate_pairs(
            table(text=queries[:count]), table(text=references[:count]), 2
        ).collect()
        for count in (300, 600)
    )
    assert len(full_pairs) < 3 * len(half_pairs)
    assert set(full_pairs) == set(zip(queries, references))


def test_fuzzy_contains_any_allows_at_most_one_edit(table):
    rng = random.Random(0)
    substrings = ["ab.a😀", "b\n\nb"]
    texts = {"".join(rng.choices("aab.😀\n", k=rng.randint(0, 8))) for _ in range(500)}
    expected = {
        text: any(
            edit_distance(text[start:stop], substring) <= 1
            for start, stop, substring in product(range(9), range(9), substrings)
        )
        for text in texts
    }
    is_fuzzy_match = fuzzy_contains_any("name", table(needle=substrings))
    actual = table(name=[*texts, None]).select("name", is_fuzzy_match).collect()
    assert dict(actual) == expected | {None: False}


def test_connected_components_handles_path_star_self_loop_and_reversed_edge(
    table, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    path = [f"p{n}" for n in random.Random(0).sample(range(300), 300)]
    star = [("hub", f"s{n}") for n in range(150)]
    edges = [*zip(path, path[1:]), *star, ("loop", "loop"), ("x", "y"), ("y", "x")]
    src, dst = zip(*edges)
    components_df = (
        connected_components(table(a=src, b=dst))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    expected = [path, ["hub", *(leaf for _, leaf in star)], ["loop"], ["x", "y"]]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_shortest_path_lengths_across_tiles_match_floyd_warshall(table):
    rng = random.Random(0)
    nodes = [f"n{n}" for n in range(14)]
    edges = [
        (*rng.sample(nodes, 2), float(rng.randint(1, 9)), n % 2) for n in range(30)
    ]
    arcs = [
        (node, next_node, length, label, float(nodes.index(node)), 0.0)
        for u, v, length, label in edges
        for node, next_node in [(u, v), (v, u)]
    ]
    expected, searches = {}, []
    for on_label, max_length in [(True, math.inf), (False, 12.0)]:
        dist = dict.fromkeys(product(nodes, nodes), math.inf)
        for u, v, weight, _ in (edge for edge in edges if (edge[3] == 1) == on_label):
            dist[u, v] = dist[v, u] = min(dist[u, v], weight)
        for via, u, v in product(nodes, repeat=3):
            dist[u, v] = min(dist[u, v], dist[u, via] + dist[via, v])
        for u, v in product([*nodes[:6], "nowhere"], nodes[6:]):
            searches.append((f"{u} {v} {on_label}", u, v, 1, on_label, max_length))
            if dist.get((u, v), math.inf) <= min(max_length, 1e9):
                expected[searches[-1][0]] = dist[u, v]
    search_columns = [
        "search_id",
        "source",
        "target",
        "label",
        "on_label",
        "max_length",
    ]
    result_df = compute_shortest_path_lengths(
        table(**dict(zip(["node", "next", "length", "label", "x", "y"], zip(*arcs)))),
        table(**dict(zip(search_columns, zip(*searches)))),
        TilingConfig(width=4, margin=1, max_arcs=22),
    )
    assert dict(result_df.collect()) == expected


@pytest.fixture
def shipped_arcs(monkeypatch):
    """Record the number of arcs sent to tasks in each iteration of a shortest-path search."""
    arc_counts = []

    def spy_into_lanes(frontier_df, arcs_df, *args):
        arc_counts.append(arcs_df.count())
        return into_lanes(frontier_df, arcs_df, *args)

    monkeypatch.setattr(shortest_paths, "into_lanes", spy_into_lanes)
    return arc_counts


@pytest.mark.parametrize("spacing", [1.0, 0.0], ids=["dense tile", "no geometry"])
def test_oversized_tile_search_bounds_iterations_and_shuffled_arcs(
    table, shipped_arcs, spacing
):
    arcs = [
        (
            f"{x},{y}",
            f"{x + dx},{y + dy}",
            1.0,
            y if dx else 100 + x,
            x * spacing,
            y * spacing,
        )
        for x, y in product(range(32), repeat=2)
        for dx, dy in [(1, 0), (-1, 0), (0, 1), (0, -1)]
    ]
    arcs_df = table(
        **dict(zip(["node", "next", "length", "label", "x", "y"], zip(*arcs)))
    )
    search = {
        "search_id": "s",
        "source": "2,5",
        "target": "14,5",
        "label": 5,
        "on_label": True,
    }
    searches_df = table(
        **{name: [value] for name, value in search.items()}, max_length=[math.inf]
    )
    result_df = compute_shortest_path_lengths(
        arcs_df, searches_df, TilingConfig(width=64, margin=0, max_arcs=512)
    )
    assert values(result_df, "length") == [12.0]
    assert len(shipped_arcs) <= 3 and max(shipped_arcs) <= 0.7 * len(arcs)
