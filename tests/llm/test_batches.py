"""Tests for batch slicing and word tokenization."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbledger.llm.batches import Words, lengths_to_offsets, iter_bounded_slices
from tests.llm.corpora import words_in

TEXTS = st.lists(st.text(" \t\n\x0b\x0c\r\x1c aé😀", max_size=12), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_word_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary, indices = words.dictionary()
    tokens = [word[:-1].decode() for word in vocabulary.take(indices).to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_in, texts)
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = list(
        iter_bounded_slices(
            lengths_to_offsets(np.array([3, 3, 50, 0, 0, 0, 4, 4])), 8, most_rows=3
        )
    )
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 8)]
