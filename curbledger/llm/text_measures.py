"""Counts that tell prose from junk, computed from whole texts with built-in functions only."""

from pyspark.sql import DataFrame

from curbledger.llm.corpus import WORD_PATTERN
from curbledger.operators.columns import with_columns_evaluated_once

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_CHARS = 3

SYMBOL_PATTERN = "[#*$%&|<>]"
LETTERS_AND_SPACES_PATTERN = r"[\p{L}\p{M}\s]+"
SENTENCE_END_PATTERN = r"(?s)^.*[.!?…。؟।][\x22\x27”’»)]?\s*\z"


def _split_words(text: str) -> str:
    """SQL for the words of a text. Splitting at one character needs no regular expression."""
    for code in range(ord("\t"), ord("\r") + 1):
        text = f"replace({text}, chr({code}), ' ')"
    return f"array_remove(split({text}, ' '), '')"


def _filter_adjacent_duplicates(values: str, part: str) -> str:
    """SQL for the elements of a sorted array that agree with a neighbour in some part."""
    own, before, after = map(
        part.format, ["v", f"get({values}, n - 1)", f"get({values}, n + 1)"]
    )
    return f"filter({values}, (v, n) -> {own} = {before} OR {own} = {after})"


def _with_repeated_starts(rows: DataFrame) -> DataFrame:
    """Add ``starts``: in order, those of the windows that occur more than once among ``words``.

    A window's hash and start share one number, so that a cheap sort finds the suspects. Only
    those are spelled out and compared exactly.
    """
    window_hash = " ^ ".join(
        f"shiftleft(get(hashes, n + {k}), {k})" for k in range(REPEAT_WINDOW_WORDS)
    )
    windows = f"slice(hashes, 1, greatest(size(hashes) - {REPEAT_WINDOW_WORDS - 1}, 0))"
    start = f"int(key & {2**32 - 1}L)"
    phrase = f"concat_ws(' ', slice(words, {start} + 1, {REPEAT_WINDOW_WORDS}))"
    steps = {
        "hashes": "transform(words, word -> xxhash64(word))",
        "keys": f"transform({windows}, (h, n) -> coalesce(({window_hash}) & {-(2**32)}L, 0L) | n)",
        "sorted_keys": "sort_array(keys)",
        "suspects": (
            f"sort_array(transform({_filter_adjacent_duplicates('sorted_keys', 'shiftright({}, 32)')}, "
            f"key -> struct({phrase} AS phrase, {start} AS start)))"
        ),
        "starts": f"sort_array({_filter_adjacent_duplicates('suspects', '{}.phrase')}.start)",
    }
    for name, sql in steps.items():
        rows = with_columns_evaluated_once(rows, **{name: sql})
    return rows


def compute_text_metrics(rows: DataFrame) -> DataFrame:
    """For rows of ``doc_id`` and a non-null ``text``, that id and the text's counts.

    Only lines that hold a word count as lines. ``n_repeat_words`` is the number of words in
    windows of ``REPEAT_WINDOW`` that the text has more than once, first occurrences included.
    """
    split = with_columns_evaluated_once(
        rows,
        words=_split_words("text"),
        lines=f"filter(split(text, chr(10)), line -> line RLIKE r'{WORD_PATTERN}')",
        marks=f"regexp_replace(text, r'{LETTERS_AND_SPACES_PATTERN}', '')",
    )
    newly_covered = f"transform(starts, (at, n) -> least(at - get(starts, n - 1), {REPEAT_WINDOW_WORDS}))"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(marks, r'{SYMBOL_PATTERN}')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_ended_lines": f"size(filter(lines, line -> line RLIKE r'{SENTENCE_END_PATTERN}'))",
        "n_non_letters": "length(marks)",
        "n_short_words": f"size(filter(words, word -> length(word) <= {SHORT_WORD_CHARS}))",
    }
    return _with_repeated_starts(split).selectExpr(
        "doc_id", *(f"bigint({sql}) AS {name}" for name, sql in counts.items())
    )
