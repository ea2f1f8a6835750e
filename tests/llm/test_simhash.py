"""Test SimHash fingerprints, pivot filtering and near-duplicate groups against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from curbledger.llm.simhash import (
    partition_into_cells,
    drop_near_duplicates,
    find_near_duplicate_groups,
    filter_pairs_by_pivots,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    words_in,
)


def compute_reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_in(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(a: int, b: int) -> int:
    return ((int(a) ^ int(b)) % 2**64).bit_count()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = generate_text(5, 300).split()
    edit_chain = []
    for n in range(90):
        words[rng.randrange(300)] = f"edit{n}"
        edit_chain.append((500 - n, " ".join(words)))
    duplicates = [
        (600 + n, generate_text(6, 40).upper() if n % 2 else generate_text(6, 40))
        for n in range(60)
    ]
    return [
        *edit_chain,
        *duplicates,
        *((n, generate_text(100 + n, 30)) for n in range(30)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return each row's id, its fingerprint and the smallest id in its connected component."""
    simhashes = [compute_reference_simhash(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if distance(simhashes[a], simhashes[b]) <= 4 and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    component_ids = [min((rows[n][0] for n in group), key=id_order) for group in groups]
    return [
        (doc_id, simhash, component_id)
        for (doc_id, _), simhash, component_id in zip(rows, simhashes, component_ids)
    ]


@pytest.fixture(scope="module")
def fingerprints():
    """Return a dense cluster of fingerprints followed by random ones."""
    rng = random.Random(4)
    cluster = {
        sum(1 << bit for bit in rng.sample(range(40, 64), 3)) for _ in range(150)
    }
    unsigned = [*cluster, *(rng.getrandbits(64) for _ in range(300))]
    return np.array(unsigned, np.uint64).view(np.int64)


def test_groups_match_brute_force_when_cells_overflow(spark, rows, expected):
    result = find_near_duplicate_groups(documents(spark, rows), cell_rows=32).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result
    ) == Counter(expected)


def test_keeps_exactly_one_row_per_group(spark, rows, expected):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    result = deduped_df.collect()
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component_id in expected
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, compute_reference_simhash(row.text)) for row in result
    ) == Counter(representatives)
    assert deduped_df.columns == docs_df.columns
    assert_extra_columns_preserved(result)


def test_pivot_filter_keeps_all_near_pairs_and_prunes_distant_pairs(fingerprints):
    candidate_pairs = set(
        map(tuple, filter_pairs_by_pivots(fingerprints, 4).T.tolist())
    )
    distances = {
        (a, b): distance(fingerprints[a], fingerprints[b])
        for a, b in combinations(range(len(fingerprints)), 2)
    }
    assert {pair for pair, bits in distances.items() if bits <= 4} <= candidate_pairs
    assert sum(distances[pair] > 16 for pair in candidate_pairs) < 10


def test_cell_size_is_bounded_and_near_pairs_share_a_cell(spark, fingerprints):
    fingerprints_df = spark.createDataFrame(
        zip(fingerprints.tolist()), "fingerprint long"
    )
    assignments = partition_into_cells(fingerprints_df, 4, cell_rows=64).collect()
    cells = defaultdict(set)
    for cell, fingerprint in assignments:
        cells[fingerprint].add(cell)
    assert max(Counter(cell for cell, _ in assignments).values()) <= 64
    assert all(
        cells[a] & cells[b] for a, b in combinations(cells, 2) if distance(a, b) <= 4
    )
