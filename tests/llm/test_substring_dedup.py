"""Test cross-document substring deduplication against brute force."""

import random
from collections import Counter

import pytest

from curbledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    words_in,
)


def find_duplicate_window_starts(rows: list[tuple], length: int) -> list[list[int]]:
    """Return, per row, the start offsets of windows that also occur in a row with a smaller id."""
    windows = [
        [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in (words_in(text) for _, text in rows)
    ]
    min_id_by_window = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for window in doc_windows:
            min_id_by_window[window] = min(
                min_id_by_window.get(window, id_order(None)), id_order(doc_id)
            )
    return [
        [
            start
            for start, window in enumerate(doc_windows)
            if min_id_by_window[window] < id_order(doc_id)
        ]
        for (doc_id, _), doc_windows in zip(rows, windows)
    ]


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    longest_copies, window_length = [0] * len(rows), length
    while any(duplicate_starts := find_duplicate_window_starts(rows, window_length)):
        longest_copies = [
            window_length if starts else previous
            for starts, previous in zip(duplicate_starts, longest_copies)
        ]
        window_length *= 2
    outcomes = Counter()
    for (doc_id, text), starts, longest_copy in zip(
        rows, find_duplicate_window_starts(rows, length), longest_copies
    ):
        words, removed_positions = words_in(text), {
            start + offset for start in starts for offset in range(length)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        outcomes[
            doc_id, deduped_text, len(words), len(removed_positions), longest_copy
        ] += 1
    return outcomes


def count_outcomes(result: list) -> Counter:
    return Counter(
        (r.doc_id, r.text, r.n_words, r.n_removed, r.longest_copy) for r in result
    )


def test_removes_duplicate_passages_of_at_least_fifty_words_and_handles_edge_cases(
    spark,
):
    passages = {size: generate_text(size, size) for size in (49, 50, 51, 130, 210)}
    rows = [
        (
            10 * copy + n,
            f"{generate_text(300 + copy, 4 * copy)} a{copy} {passage}\nz{copy}",
        )
        for n, passage in enumerate(passages.values())
        for copy in range(3)
    ]
    rows += [
        (100 + n, f"{generate_text(400 + n, 20)}\t{passages[51]}") for n in range(40)
    ]
    rows += [
        (200, "again " * 160),
        (201, "again " * 55),
        (None, passages[50]),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert count_outcomes(result) == brute_force_dedup(rows, 50)
    spans = {row.doc_id: list(map(tuple, row.removed_spans)) for row in result}
    assert [spans[n] for n in (1, 10, 11, 23, 200)] == [
        [],
        [],
        [(5, 50)],
        [(9, 130)],
        [],
    ]
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("length", [1, 7])
def test_dense_overlapping_repeats_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 3 * length))))
        for n in range(40)
    ]
    result = remove_repeated_passages(documents(spark, rows), length).collect()
    assert count_outcomes(result) == brute_force_dedup(rows, length)
