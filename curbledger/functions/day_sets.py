"""Sets of days within one calendar year, stored as fixed-size bitmaps.

A set is an array of six longs with 61 days each. Merging supports partial aggregation, so jobs
that only need the distinct days shuffle 48 bytes per key instead of up to 366 rows.
"""

from collections.abc import Iterable

DAYS_PER_WORD = 61
WORD_INDEXES = range(6)


def _sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _word_and_bit(day: str) -> tuple[str, str]:
    offset = f"(dayofyear({day}) - 1)"
    return f"int({offset} DIV {DAYS_PER_WORD})", f"{offset} % {DAYS_PER_WORD}"


def year_start(year: int) -> str:
    """Return a date literal for the first day of the year."""
    return f"DATE '{year:04d}-01-01'"


def year_end(year: int) -> str:
    """Return a date literal for the last day of the year."""
    return f"DATE '{year:04d}-12-31'"


def collect(day: str) -> str:
    """Aggregate a group's dates into a set. All dates must fall in the same year."""
    word, bit = _word_and_bit(day)
    return _sql_array(
        f"bit_or(IF({word} = {w}, shiftleft(1L, {bit}), 0L))" for w in WORD_INDEXES
    )


def merge(days: str) -> str:
    """Aggregate a group's sets into their union, treating null as the empty set."""
    return _sql_array(f"coalesce(bit_or({days}[{w}]), 0L)" for w in WORD_INDEXES)


def common(left: str, right: str) -> str:
    """Return the intersection of two sets."""
    return _sql_array(f"{left}[{w}] & {right}[{w}]" for w in WORD_INDEXES)


def set_difference(left: str, right: str) -> str:
    """Return the days in ``left`` that are not in ``right``. A null ``right`` is treated as empty."""
    return _sql_array(
        f"{left}[{w}] & ~coalesce({right}[{w}], 0L)" for w in WORD_INDEXES
    )


def between(start_day: str, end_day: str, year: int) -> str:
    """Return the set of the year's days in ``[start_day, end_day)``. ``end_day`` must be later."""

    def boundary_bit(day: str, word: int) -> str:
        offset = f"datediff({day}, {year_start(year)}) - {word * DAYS_PER_WORD}"
        return f"shiftleft(1L, greatest(0, least({DAYS_PER_WORD}, {offset})))"

    return _sql_array(
        f"{boundary_bit(end_day, w)} - {boundary_bit(start_day, w)}"
        for w in WORD_INDEXES
    )


def count(days: str) -> str:
    """Return the number of days in a set, or 0 if it is null."""
    return f"bigint(coalesce({' + '.join(f'bit_count({days}[{w}])' for w in WORD_INDEXES)}, 0))"


def earliest_date(days: str, year: int) -> str:
    """Return the earliest date in a set, or null if it is empty."""
    branches = " ".join(
        f"WHEN {days}[{w}] != 0 "
        f"THEN {w * DAYS_PER_WORD} + bit_count(~{days}[{w}] & ({days}[{w}] - 1))"
        for w in WORD_INDEXES
    )
    return f"date_add({year_start(year)}, CASE {branches} END)"


def to_date_array(days: str, year: int) -> str:
    """Convert a set to an array of dates in ascending order."""
    set_bits = f"filter(sequence(0, {DAYS_PER_WORD - 1}), b -> getbit(word, b) = 1)"
    word_dates = f"transform({set_bits}, b -> date_add({year_start(year)}, w * {DAYS_PER_WORD} + b))"
    return (
        f"flatten(transform({days}, (word, w) -> IF(word = 0, array(), {word_dates})))"
    )
