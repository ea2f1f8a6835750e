"""Vectorized NumPy and Arrow helpers for text batches that avoid per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays use tens of bytes per byte of text, so tasks process their texts in slices.
MAX_SLICE_BYTES = 2**21
MAX_SLICE_ROWS = 2048


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fibonacci_hash(values: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit values to ``2 ** bits`` buckets using Fibonacci hashing."""
    return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(
        np.int64
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_bounded_slices(
    offsets: np.ndarray, max_size: int, most_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_size``; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, most_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within ``MAX_SLICE_BYTES``; an oversized text gets its own slice."""
    return iter_bounded_slices(utf8_bytes(texts)[1], MAX_SLICE_BYTES, most_rows)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in ``data`` with one space after each.

    Word ``i`` starts at byte ``starts[i]``. Text ``t`` has words ``bounds[t]`` to ``bounds[t+1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace."""
        data, text_offsets = utf8_bytes(texts)
        data = np.insert(data, text_offsets[1:], ord(" "))
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_word_end = is_space & ~np.concatenate([[True], is_space[:-1]])
        data[is_space] = ord(" ")
        normalized = data[~is_space | is_word_end]
        starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])
        text_starts = text_offsets + np.arange(len(text_offsets))
        return cls(
            normalized.tobytes(),
            starts,
            np.flatnonzero(is_word_end).searchsorted(text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes, with trailing spaces, and each word's index in them."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> Iterator[bytes]:
        """Yield each non-empty word range ``[start, stop)`` as bytes joined by single spaces."""
        byte_starts = self.starts[word_starts].tolist()
        byte_ends = (self.starts[word_stops] - 1).tolist()
        data = self.data
        return (data[start:end] for start, end in zip(byte_starts, byte_ends))
