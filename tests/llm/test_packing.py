"""Test tokenization and both packing strategies with round trips and reference implementations."""

import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from curbledger.llm.cutting_stock import (
    solve_cutting_stock,
    price_patterns,
    solve_relaxation,
)
from curbledger.llm.packing import pack_by_patterns
from curbledger.llm.token_matrices import (
    best_fit_decreasing,
    from_npy,
    read_token_pieces,
    write_token_matrices,
)
from curbledger.llm.tokens import ID, Vocabulary, tokenize_into_pieces
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    count_row_values,
)

SEQUENCE_LENGTH = 256
CHUNK_COLUMNS = ("doc_id", "start", "length", "ids", "doc_tokens")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.word_bpe(end_id=2)


@pytest.fixture(scope="module")
def rows():
    edge_case_text = "It's é ́x ΟΔΟΣ   a<|endoftext|>b <|startoftext|> 12.5%  "
    edge_case_text += "".join(
        random.Random(0).choices([*map(chr, range(1120)), *"aÉ. " * 500], k=3000)
    )
    boundary_rows = [(400 + n, "a " * (SEQUENCE_LENGTH - 2 + n)) for n in range(3)]
    return [
        *((n, generate_text(n, n % 130)) for n in range(300)),
        (399, edge_case_text),
        *boundary_rows,
        *make_edge_case_rows(),
    ]


def compute_expected_chunks(rows: list[tuple], vocabulary: Vocabulary) -> Counter:
    tokenizer, chunks = vocabulary.load(), Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for start in range(0, len(ids), SEQUENCE_LENGTH):
            chunk_ids = np.array(ids[start : start + SEQUENCE_LENGTH], ID)
            chunks[doc_id, start, len(chunk_ids), chunk_ids.tobytes(), len(ids)] += 1
    return chunks


def test_whitespace_preserving_tokenizer_receives_unsplit_text(spark, rows):
    byte_level_vocab = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256
    )
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), byte_level_vocab, SEQUENCE_LENGTH
    )
    assert count_row_values(chunks_df, *CHUNK_COLUMNS) == compute_expected_chunks(
        rows, byte_level_vocab
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=300)
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
    sequences = best_fit_decreasing(lengths, capacity)
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(300)
    )
    assert sorted(
        capacity - sum(lengths[n] for n in sequence) for sequence in sequences
    ) == sorted(free_spaces)


def test_token_matrices_round_trip_with_segment_boundaries(
    spark, rows, vocabulary, folder
):
    path = str(folder / "matrices")
    write_token_matrices(
        documents(spark, rows),
        path,
        vocabulary,
        SEQUENCE_LENGTH,
        shard_text_bytes=200_000,
    )
    chunks_df = read_token_pieces(spark, path)
    assert count_row_values(chunks_df, *CHUNK_COLUMNS) == compute_expected_chunks(
        rows, vocabulary
    )
    matrices = spark.read.parquet(path).collect()
    total_slots = 0
    for row in matrices:
        ids, positions, boundaries = map(
            from_npy, (row.input_ids, row.position_ids, row.cu_seqlens)
        )
        assert (ids.dtype, ids.shape[1], positions.shape) == (
            np.uint16,
            SEQUENCE_LENGTH,
            ids.shape,
        )
        assert set(range(0, ids.size + 1, SEQUENCE_LENGTH)) <= set(boundaries.tolist())
        assert positions.ravel().tolist() == [
            n for size in np.diff(boundaries) for n in range(size)
        ]
        total_slots += ids.size
    assert {row.shard for row in matrices} == {0, 1}
    assert chunks_df.groupBy().sum("length").first()[0] > 0.98 * total_slots


def test_knapsack_finds_best_pattern_containing_each_size():
    prices = np.random.default_rng(0).uniform(-0.1, 1, 7)
    patterns = np.array(list(product(*(range(7 // size + 1) for size in range(1, 8)))))
    patterns = patterns[patterns @ np.arange(1, 8) <= 7]
    best_values = [
        (patterns[patterns[:, item] > 0] @ prices).max() for item in range(7)
    ]
    assert price_patterns(prices) @ prices == pytest.approx(best_values)


def test_column_generation_beats_greedy_packing_on_its_worst_case():
    demand = np.zeros(100, dtype=np.int64)
    demand[[50, 26, 25, 22]] = [600, 600, 600, 1200]
    assert (
        len(best_fit_decreasing(np.repeat(np.arange(1, 101), demand).tolist(), 100))
        == 1100
    )
    assert sum(bins for _, bins in solve_cutting_stock(demand)) == 900


@pytest.mark.parametrize("most", [3, 1000, 10**10])
def test_rounded_plan_meets_demand_exactly_and_stays_near_lp_bound(most):
    rng = np.random.default_rng(most)
    demand = rng.integers(0, most, 60) * (rng.random(60) < 0.6)
    plan = solve_cutting_stock(demand)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
    assert all(pattern @ np.arange(1, 61) <= 60 for pattern, _ in plan)
    assert (
        sum(bins for _, bins in plan)
        <= solve_relaxation(demand)[1].sum() * (1 + 1e-5) + 3
    )


@pytest.mark.parametrize("classes", [256, 100])
def test_pattern_packing_places_every_chunk_without_gaps(
    spark, rows, vocabulary, classes
):
    chunks_df = tokenize_into_pieces(
        documents(spark, rows), vocabulary, SEQUENCE_LENGTH
    )
    packed_df = pack_by_patterns(
        chunks_df.selectExpr("*", "0 AS piece", "-1 AS offset"),
        SEQUENCE_LENGTH,
        classes,
    )
    packed_rows = packed_df.orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    for row in packed_rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert Counter(
        row[: len(CHUNK_COLUMNS)] for row in packed_rows
    ) == compute_expected_chunks(rows, vocabulary)
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= SEQUENCE_LENGTH
    assert sum(sequence_lengths.values()) > 0.985 * SEQUENCE_LENGTH * len(
        sequence_lengths
    )


@pytest.mark.parametrize("length", ["null", "0", "257"])
def test_invalid_chunk_length_raises(spark, length):
    chunks_df = spark.range(1).selectExpr(
        "id AS doc_id", "0 AS start", f"bigint({length}) AS length"
    )
    with pytest.raises(ValueError, match="no length from 1 to 256"):
        pack_by_patterns(chunks_df, SEQUENCE_LENGTH)
