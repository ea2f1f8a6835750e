"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pytest

from curbledger.llm import queries
from curbledger.llm.line_dedup import remove_repeated_lines
from curbledger.llm.suffix_array import (
    find_longest_previous_factors,
    build_suffix_array,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    id_order,
    make_edge_case_rows,
)


def find_longest_previous_matches(sequences: list[list]) -> dict[tuple[int, int], int]:
    """Map each (sequence, offset) to the length of its longest match at an earlier position."""
    suffixes = [
        ((seq_id, offset), seq[offset:])
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]
    return {
        position: max(
            (len(commonprefix([suffix, other])) for _, other in suffixes[:i]), default=0
        )
        for i, (position, suffix) in enumerate(suffixes)
    }


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(1)
    base = rng.choices("abc", k=15)
    mutated = [base[:i] + ["d"] + base[i + 1 :] for i in (3, 7, 11, 14)]
    random_sequences = [rng.choices("aabcd", k=rng.randint(1, 12)) for _ in range(40)]
    return [
        *random_sequences,
        base,
        *mutated,
        base,
        list("a" * 14),
        list("abXab"),
        list("ab" * 7),
    ]


def make_symbols_df(spark, sequences):
    rows = [
        (seq_id, 0, offset, symbol)
        for seq_id, seq in enumerate(sequences)
        for offset, symbol in enumerate(seq)
    ]
    return spark.createDataFrame(
        rows, "id long, variant long, place int, symbol string"
    )


def test_suffixes_with_common_prefix_are_adjacent(spark):
    sequences = [list("abab"), list("baa"), list("abb"), list("ab")]
    rows = build_suffix_array(make_symbols_df(spark, sequences)).collect()
    symbol_ranks = {sequences[row.id][row.place]: row.ranks[0] for row in rows}
    suffixes = [
        [symbol_ranks[s] for s in sequences[row.id][row.place :]] for row in rows
    ]
    assert [row.slot for row in rows] == [
        sorted(suffixes).index(suffix) for suffix in suffixes
    ]


def test_longest_previous_factors_are_exact_when_intervals_span_many_blocks(
    spark, sequences
):
    actual = find_longest_previous_factors(
        make_symbols_df(spark, sequences), block_slots=3
    ).collect()
    expected = {
        position: length
        for position, length in find_longest_previous_matches(sequences).items()
        if length
    }
    assert len(actual) == len(expected)
    assert {(row.id, row.place): row.repeat for row in actual} == expected


def test_removes_later_occurrences_of_repeated_runs(spark):
    footer = "This footer is long enough to count as a run on its own."
    verse = "the first half of a verse,\n\nand then the second half of it"
    rows = [
        (1, f"Yes.\n{verse}\n{footer}"),
        (2, f"Own words.\n{verse}\nMore words.\nYes."),
        (3, f"{footer}\nOther words.\n{footer}"),
        (4, f"Yes.\n{verse}\n{footer}"),
    ]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [
        (row.text, row.n_removed, list(map(tuple, row.removed_runs))) for row in result
    ] == [
        (rows[0][1], 0, []),
        ("Own words.\nMore words.", 4, [(1, 3), (5, 1)]),
        ("Other words.", 2, [(0, 1), (2, 1)]),
        ("", 5, [(0, 5)]),
    ]


def test_removes_short_duplicates_but_keeps_blank_only_runs(spark, folder):
    first_text = "One.\n\n \t\nAll rights reserved.\nx"
    expected_by_input = {
        first_text: first_text,
        "Two.\nAll rights reserved.": "Two.",
        "x\nThree.\n\n \t\nFour.\nThree.": "Three.\n\n \t\nFour.",
        "Five.\n \t\nAll rights reserved.": "Five.",
    }
    documents(spark, list(enumerate(expected_by_input))).write.parquet(
        f"{folder}/documents.parquet"
    )
    result = queries.line_dedup(spark, str(folder)).toArrow().sort_by("doc_id")
    expected_digests = [
        sha256(text.encode()).hexdigest() for text in expected_by_input.values()
    ]
    assert result["kept_sha256"].to_pylist() == expected_digests
    assert_matches_sql(result, "line_dedup", str(folder))


def test_edge_cases_and_skewed_lines_match_brute_force(spark):
    rng = random.Random(2)
    lines = ["", "hot", "hot", "hot", "é\r", "other"]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=4))) for doc_id in range(60)]
    rows += [*make_edge_case_rows(), rows[0], (None, rows[1][1])]
    distinct_rows = sorted(
        {row for row in rows if row[1]}, key=lambda row: id_order(row[0])
    )
    sequences = [text.split("\n") for _, text in distinct_rows]
    removed_positions = {
        (seq_id, offset)
        for (seq_id, start), length in find_longest_previous_matches(sequences).items()
        if length >= 3 and len("".join(sequences[seq_id][start : start + length])) >= 7
        for offset in range(start, start + length)
    }
    expected_lines = {
        row: [
            line
            for offset, line in enumerate(sequences[seq_id])
            if (seq_id, offset) not in removed_positions
        ]
        for seq_id, row in enumerate(distinct_rows)
    }
    result = remove_repeated_lines(
        documents(spark, rows), min_lines=3, min_chars=7
    ).collect()
    assert removed_positions
    assert Counter(
        (r.doc_id, r.text, r.n_lines - r.n_removed) for r in result
    ) == Counter(
        (
            (row[0], "\n".join(expected_lines[row]), len(expected_lines[row]))
            if row[1]
            else (*row, 0)
        )
        for row in rows
    )
    assert_extra_columns_preserved(result)
