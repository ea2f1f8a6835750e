"""Tests for Sainte-Lague apportionment and for corpus mixing targets and shard quotas."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from curbledger.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from curbledger.llm.mixing import MixPlan, MixSettings
from curbledger.llm.queries import weigh_in_turn
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    count_row_values,
    words_in,
)

SETTINGS = MixSettings(block_words=10, shard_blocks=40)

# With weights 5, 2, 1 and 5, source A is capped at 3 x 200 words, and the others share 4,400.
SOURCE_SIZES = {"A": 200, "Z": 1000, "a": 2800, None: 1000}
TARGETS = {"A": 600, "Z": 1100, "a": 550, None: 2750}


@pytest.fixture(scope="module")
def rows():
    doc_sizes = [
        (source, size)
        for source, total in SOURCE_SIZES.items()
        for size in [13, 87] * (total // 100)
    ]
    return [
        (doc_id, generate_text(doc_id, size), None, source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return MixPlan(documents(spark, rows), weigh_in_turn, SETTINGS)


@pytest.mark.parametrize("seed", range(5))
def test_apportionment_matches_sequential_highest_quotient_method(seed):
    rng = np.random.default_rng(seed)
    votes = rng.choice([0, 1, 3, 5, 9, 50], 7)
    caps = rng.integers(0, 60, 7)
    expected_seats = [0] * 7
    for total_seats in range(150):
        assert (
            apportion_sainte_lague(votes.astype(float), total_seats, caps).tolist()
            == expected_seats
        )
        eligible = [i for i in range(7) if votes[i] and expected_seats[i] < caps[i]]
        if eligible:
            expected_seats[
                max(
                    eligible,
                    key=lambda i: Fraction(int(votes[i]), 2 * expected_seats[i] + 1),
                )
            ] += 1


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        np.array([5.0, 2, 1, 1]), 100, np.array([10, 30, 500, 0])
    )
    assert shares.tolist() == [10, 30, 60, 0]


def test_sources_reach_targets_with_documents_repeated_evenly(mix, rows):
    report = mix.report().collect()
    sampled_words = Counter()
    partial_doc_counts = Counter()
    for row in report:
        source = rows[row.doc_id][3]
        assert (row.source_size, row.target) == (SOURCE_SIZES[source], TARGETS[source])
        assert abs(row.taken / row.size - row.target / row.source_size) < 1
        sampled_words[source] += row.taken
        partial_doc_counts[source] += row.taken % row.size > 0
    assert len(report) == len(rows)
    assert sampled_words == TARGETS
    assert max(partial_doc_counts.values()) <= 1


def test_shard_word_counts_match_quotas(mix):
    quotas = {
        (row.shard, row.source): 10 * row.blocks for row in mix.quotas().collect()
    }
    word_counts = Counter()
    for piece in mix.pieces().collect():
        word_counts[piece.shard, piece.source] += piece.words
    assert word_counts == quotas
    for shard in range(mix.shards - 1):
        assert sum(quotas[shard, source] for source in TARGETS) == 400
        assert all(
            abs(quotas[shard, s] - 400 * TARGETS[s] / 5000) <= 15 for s in TARGETS
        )


def test_mixed_corpus_matches_report_regardless_of_partitioning(spark, mix, rows):
    mixed_rows = (
        MixPlan(documents(spark, rows[::-1], 5), weigh_in_turn, SETTINGS)
        .documents()
        .collect()
    )
    word_counts = Counter()
    for row in mixed_rows:
        assert row.text == rows[row.doc_id][1]
        word_counts[row.doc_id] += len(words_in(row.text))
    report = count_row_values(mix.report(), "doc_id", "size", "taken")
    assert word_counts == Counter(
        {doc_id: size * int(taken / size + 0.5) for doc_id, size, taken in report}
    )
    assert_extra_columns_preserved(mixed_rows)


@pytest.mark.parametrize(
    "due, uses", [(140, [1]), (150, [1, 1]), (240, [1, 1]), (260, [1, 2])]
)
def test_rounds_last_partial_document_to_nearest_whole(spark, due, uses):
    rows = [(doc_id, generate_text(doc_id, 100), None, "only") for doc_id in range(2)]
    mix = MixPlan(
        documents(spark, rows),
        weigh_in_turn,
        MixSettings(share=due / 200, block_words=10),
    )
    doc_counts = count_row_values(mix.documents(), "doc_id", "text")
    assert set(doc_counts) <= {row[:2] for row in rows}
    assert sorted(doc_counts.values()) == uses


def test_report_includes_all_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, None, None, "wordless"),
        (2, generate_text(2, 100), None, "small"),
    ]
    report = MixPlan(documents(spark, rows), weigh_in_turn).report().collect()
    assert Counter((r.doc_id, r.size) for r in report) == Counter(
        (row[0], len(words_in(row[1]))) for row in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in report)
    assert [(r.target, r.taken) for r in report if r.doc_id == 2] == [(300, 300)]
    assert abs(sum(row.taken - row.size for row in report)) <= 64
