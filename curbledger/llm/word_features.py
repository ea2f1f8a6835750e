"""Input features for text models: whole words and bags of character n-grams."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbledger.llm.batches import (
    Words,
    lengths_to_offsets,
    fibonacci_hash,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    utf8_bytes,
)

FEATURE_KINDS = ("words", "characters")
NGRAM_LENGTHS = (4, 5, 6, 8)

FILTER_BITS = 20

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded words of lowercased texts, with ASCII punctuation replaced by spaces.

    ``places`` holds each token's index in the list of distinct words, and text ``t`` spans tokens
    ``bounds[t]`` to ``bounds[t + 1]``. ``points`` holds the code points of the distinct words, with
    a space before and after each.
    """

    places: np.ndarray
    bounds: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize non-null texts."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        normalized = pa.py_buffer(data.tobytes().translate(PUNCTUATION_TO_SPACE))
        buffers = [None, pa.py_buffer(offsets), normalized]
        words = Words.of(pa.Array.from_buffers(pa.large_binary(), len(texts), buffers))
        distinct_words, word_ids = words.dictionary()
        joined_words = " " + utf8_bytes(distinct_words)[0].tobytes().decode()
        return cls(
            word_ids,
            words.bounds,
            np.frombuffer(joined_words.encode("utf-32-le"), "<u4"),
        )

    def features(self, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of ``(feature hashes, word ids)`` covering all features of the given kind."""
        is_space = self.points == ord(" ")
        word_ids = np.cumsum(is_space) - 1
        space_positions = np.flatnonzero(is_space)
        hashes = char_hashes = mix64(self.points.astype(np.uint64))
        if kind == "words":
            offsets = (np.arange(len(char_hashes)) - space_positions[word_ids]).view(
                np.uint64
            )
            yield np.add.reduceat(mix64(char_hashes + offsets), space_positions)[
                :-1
            ], word_ids[space_positions[:-1]]
            return
        remaining_chars = (
            np.append(space_positions[word_ids[:-1] + 1], 0)
            - np.arange(len(char_hashes))
            + 1
        )
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = hashes[:-1] * np.uint64(1_000_003) + char_hashes[length - 1 :]
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(remaining_chars >= length)
                yield hashes[valid_starts], word_ids[valid_starts]

    @property
    def different_words(self) -> int:
        """The number of distinct words."""
        return int(np.count_nonzero(self.points == ord(" "))) - 1


@dataclass(frozen=True)
class Bags:
    """Per-word feature ids in CSR layout: word ``w`` has ``members[bounds[w] : bounds[w + 1]]``."""

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, kind: str, vocabulary: np.ndarray) -> "Bags":
        """Look up each distinct word's features in sorted hashes; append an empty padding bag."""
        bloom_filter = np.zeros(2**FILTER_BITS, dtype=bool)
        bloom_filter[fibonacci_hash(vocabulary, FILTER_BITS)] = True
        matches = []
        for hashes, word_ids in tokens.features(kind):
            candidates = np.flatnonzero(
                bloom_filter[fibonacci_hash(hashes, FILTER_BITS)]
            )
            feature_ids = vocabulary.searchsorted(hashes[candidates], side="right") - 1
            in_vocabulary = vocabulary[feature_ids] == hashes[candidates]
            matches.append(
                (feature_ids[in_vocabulary], word_ids[candidates[in_vocabulary]])
            )
        feature_ids, word_ids = np.hstack(matches)
        sizes = np.bincount(word_ids, minlength=tokens.different_words + 1)
        return cls(
            feature_ids[word_ids.argsort(kind="stable")], lengths_to_offsets(sizes)
        )

    def take(self, word_ids: np.ndarray) -> "Bags":
        """Return the bags of the given words."""
        sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return Bags(
            self.members[concat_ranges(self.bounds[word_ids], sizes)],
            lengths_to_offsets(sizes),
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Sum each bag's columns of the embedding table, divided by the square root of its size."""
        sizes = np.diff(self.bounds)
        bag_indices = lengths_to_parent_indices(sizes)
        scaled_embeddings = table[:, self.members] / np.sqrt(sizes[bag_indices])
        return np.array(
            [np.bincount(bag_indices, row, len(sizes)) for row in scaled_embeddings],
            table.dtype,
        )

    def table_gradient(self, d_embedded: np.ndarray, vocab_size: int) -> np.ndarray:
        """Backpropagate the gradient of the ``embed`` output to the embedding table."""
        sizes = np.diff(self.bounds)
        bag_indices = lengths_to_parent_indices(sizes)
        scaled_gradients = d_embedded[:, bag_indices] / np.sqrt(sizes[bag_indices])
        return np.array(
            [np.bincount(self.members, row, vocab_size) for row in scaled_gradients]
        )


def count_distinct_contexts(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """For labels 0 and 1, return the minimum of each word's distinct left and right neighbour counts.

    Unlike raw frequencies, these counts barely grow with duplicate texts or repeated words.
    """
    num_words = tokens.different_words
    token_labels = np.repeat(labels, np.diff(tokens.bounds))
    bigrams = tokens.places.astype(np.int64) * num_words + np.roll(tokens.places, -1)
    counts = []
    for label in (0, 1):
        label_bigrams = np.sort(bigrams[token_labels == label])
        bigram_word_ids = np.divmod(
            label_bigrams[run_start_mask(label_bigrams)], num_words
        )
        counts.append(
            np.minimum(
                *(
                    np.bincount(word_ids, minlength=num_words)
                    for word_ids in bigram_word_ids
                )
            )
        )
    return np.array(counts)


def select_vocabulary(
    tokens: Tokens,
    kind: str,
    word_counts: np.ndarray,
    max_discriminative: int,
    num_common: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed and return their sorted hashes and log odds of label 1.

    Keeps the ``num_common`` most frequent features, plus up to ``max_discriminative`` whose
    frequency differs significantly between labels after correcting for multiple comparisons (the
    G-test of Dunning, 1993). Dropping the rest keeps the network from overfitting its small
    training set.
    """
    hashes, counts = [], []
    for chunk_hashes, word_ids in tokens.features(kind):
        unique_hashes, inverse = np.unique(chunk_hashes, return_inverse=True)
        hashes.append(unique_hashes)
        counts.append(
            [
                np.bincount(inverse, row[word_ids], len(unique_hashes))
                for row in word_counts
            ]
        )
    hashes = np.concatenate(hashes)
    counts = np.hstack(counts)
    label_priors = (word_counts.sum(axis=1, keepdims=True) + 1) / (
        word_counts.sum() + 2
    )
    log_lift = np.log(
        (counts + label_priors) / (label_priors * (counts.sum(axis=0) + 1))
    )
    g_statistic = 2 * (counts * log_lift).sum(axis=0)
    threshold = 2 * np.log(len(hashes) + 2)
    significant = np.flatnonzero(g_statistic > threshold)
    significant = significant[
        np.argsort(-g_statistic[significant], kind="stable")[:max_discriminative]
    ]
    selected = np.union1d(
        significant, np.argsort(-counts.sum(axis=0), kind="stable")[:num_common]
    )
    selected = selected[hashes[selected].argsort()]
    shrinkage_factor = 1 - threshold / np.maximum(g_statistic[selected], threshold)
    return hashes[selected], shrinkage_factor * (log_lift[1] - log_lift[0])[selected]
