"""Tokenize documents into pieces of token ids that each fit in one training sequence."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from curbledger.llm.batches import (
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
    utf8_bytes,
)
from curbledger.llm.corpus import text_or_empty

ID = np.dtype("<u4")
TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"

# Plain words: preprocessing for an end-of-word BPE only lowercases them and splits off punctuation.
PUNCTUATION_PATTERN = '[-.,:;!?()#$%&*"]'
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿА-я]+{PUNCTUATION_PATTERN}* $"

# Encoding more text slices per call deduplicates more words but uses more memory.
PARTS_PER_CALL = 8
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` file and the EOS token id appended to every document.

    ``by_word`` declares an end-of-word BPE: one that ignores case, drops whitespace, splits letters
    from punctuation and marks the last token of each pre-token with a suffix. Each distinct word is
    then encoded only once across thousands of texts, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    @classmethod
    def word_bpe(cls, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Return the lowercase word BPE (49,408 tokens) from ``directory`` or ``TOKENIZER_DIR``."""
        path = os.path.join(
            directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
        )
        return cls(path, end_id, by_word=True)

    def read(self) -> str:
        """Read the tokenizer's JSON definition."""
        return Path(self.path).read_text(encoding="utf-8")

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        return _load_tokenizer(self.read())


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids_per_text = (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
    return pa.array([np.array(ids, ID) for ids in ids_per_text], TOKEN_IDS_TYPE)


def _dictionary_encode_words(
    text_slices: list[pa.Array],
) -> tuple[pa.Array, list[pa.Array]]:
    """Return the distinct words of all slices, and each slice's texts as lists of word indices.

    Words are materialized for only one slice at a time.
    """
    words_per_slice = map(Words.of, text_slices)
    dictionaries, indices, offsets = zip(
        *((*words.dictionary(), words.bounds) for words in words_per_slice)
    )
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    dictionary_starts = lengths_to_offsets(
        [len(dictionary) for dictionary in dictionaries]
    )
    return merged.dictionary.view(pa.large_string()), [
        pa.LargeListArray.from_arrays(
            slice_offsets, merged.indices[start:].take(slice_indices)
        )
        for start, slice_indices, slice_offsets in zip(
            dictionary_starts, indices, offsets
        )
    ]


def _encode_by_word(
    text_slices: list[pa.Array], encode: Callable
) -> Iterator[pa.Array]:
    """Yield each slice's token ids, calling ``encode`` on the distinct words of a group of slices."""
    for slice_group in batched(text_slices, PARTS_PER_CALL):
        words, indexed_slices = _dictionary_encode_words(slice_group)
        ids_by_word = encode(words)
        pa.default_memory_pool().release_unused()
        for word_indices in indexed_slices:
            ids = ids_by_word.take(word_indices.values)
            yield pa.LargeListArray.from_arrays(
                ids.offsets.take(word_indices.offsets), ids.values
            )


class _WordEndEncoder:
    """Word encoder that sends plain words straight to the BPE model, skipping slow normalization."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.CharDelimiterSplit(" "),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = tokenizer.model.end_of_word_suffix
        self.end_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]

    def __call__(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.filter(is_plain)), f"{PUNCTUATION_PATTERN}+", r" \0"
        )
        fallback_ids = _encode(self.tokenizer, words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [fallback_ids, *_encode_by_word([normalized], self._encode_parts)]
        )
        return all_ids.take(is_plain.argsort(kind="stable").argsort())

    def _encode_parts(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(pre_tokens)
        chunks = (
            chunk.tobytes().decode()
            for chunk in np.split(data, offsets[::WORDS_PER_CALL])
        )
        encodings = (self.bare.encode_batch_fast([chunk])[0] for chunk in chunks)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID
        )
        end_offsets = np.flatnonzero(np.isin(ids, self.end_ids)) + 1
        return pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // max_length)
    doc_indices = lengths_to_parent_indices(piece_counts)
    starts = max_length * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    pieces = np.split(ids, (offsets[doc_indices] + starts)[1:])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.minimum(doc_tokens[doc_indices] - starts, max_length),
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
            "doc_tokens": doc_tokens[doc_indices],
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    """Tokenize each row, append the EOS token, and split only rows that exceed ``sequence_length``.

    Each piece has its ``doc_id``, its token offset in the document as ``start``, its ``length``,
    ``ids`` as little-endian uint32 values, and ``doc_tokens``. A null or empty text yields only the
    EOS token. A null ``doc_id`` stays null, duplicate rows are each tokenized, and other columns
    are ignored. Only the driver needs access to the vocabulary file.
    """
    # Safe to broadcast: a vocabulary is a few megabytes regardless of corpus size.
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(vocabulary.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; the library would otherwise start one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = _load_tokenizer(tokenizer_json.value)
        for batch in batches:
            sub_batches = [
                batch[row_slice] for row_slice in iter_text_slices(batch["text"])
            ]
            text_slices = [sub_batch["text"] for sub_batch in sub_batches]
            if vocabulary.by_word:
                encoded = _encode_by_word(text_slices, _WordEndEncoder(tokenizer))
            else:
                encoded = (_encode(tokenizer, text_slice) for text_slice in text_slices)
            for sub_batch, ids in zip(sub_batches, encoded):
                offsets = ids.offsets.to_numpy()
                ids_with_eos = np.insert(
                    ids.values.to_numpy(), offsets[1:], vocabulary.end_id
                )
                yield _split_into_pieces(
                    sub_batch["doc_id"],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    sequence_length,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(tokenize, PIECES_SCHEMA)
