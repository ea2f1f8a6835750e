"""Cross-document substring deduplication by level-wise window doubling.

Two documents can share a window of words only if they share its parts. Each level therefore finds
the shared windows of one length, and only those are extended to twice that length:

1. Match seeds, which are half the minimum passage length. Only the seed with the minimum hash in
   each full window is looked up. Identical windows select identical seeds, so no match is missed
   (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
2. Match the full windows around shared seeds. These determine which words are removed.
3. Combine adjacent shared windows into candidates of twice the length, until no match remains.
   This distinguishes quoted paragraphs from copied chapters.

There is one window per word, so windows are shuffled as packed binary records, grouped into rows
by bucket. A second hash assigns each window to a bucket of bounded size, within which windows are
compared by a 64-bit hash. This keeps the false match probability below 1e-13 per window regardless
of corpus size.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, octet_length

from curbledger.llm.batches import (
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    slice_batches,
    iter_text_slices,
    iter_bounded_slices,
    utf8_bytes,
)
from curbledger.llm.corpus import (
    DOC_KEY,
    nest_with_doc_key,
    text_or_empty,
    unnest_with_results,
)
from curbledger.operators.joins import lookup_join
from curbledger.session import get_shuffle_partitions
from curbledger.storage.scratch import materialize, releasing_shuffles

WINDOWS_PER_BUCKET = 400_000

WINDOW_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("status", "u1"),
        ("start", "<i4"),
        ("name", "<u8"),
    ]
)
# Window status: found in no other document, only in later documents, or in an earlier document.
ALONE, ORIGINAL, COPY = 0, 1, 2

PACKED_WINDOWS_SCHEMA = "bucket long, windows binary"
SHARED_WINDOWS_SCHEMA = "id long, variant long, n_windows long, starts array<int>, names array<long>, copies array<int>"
SPANS_TYPE = "array<struct<start: int, length: int>>"

# Window records for a batch of documents, and the second hash that assigns each to a bucket.
Candidates = tuple[np.ndarray, np.ndarray]


def _word_hashes(words: Words) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as a 2 x n array."""
    unique_words, indices = words.dictionary()
    digests = b"".join(map(xxhash.xxh3_128_digest, unique_words.to_pylist()))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T[:, indices]


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values. ``combine`` may see a value more than once."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right


def _build_window_records(
    batch: pa.RecordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
):
    windows = np.zeros(len(doc_indices), WINDOW_DTYPE)
    windows["start"], windows["name"] = starts, hashes
    for column in DOC_KEY:
        windows[column] = batch[column].to_numpy()[doc_indices]
    return windows


def _compute_window_seeds(
    words: Words, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, first word offset and seed hash of every full window."""
    seed_length = (length + 1) // 2
    seeds = _rolling_reduce(hashes, seed_length, _combine_hashes)
    min_seeds = _rolling_reduce(seeds, length - seed_length + 1, np.minimum)
    window_counts = np.maximum(words.counts - length + 1, 0)
    offsets = concat_ranges(words.bounds[:-1], window_counts)
    return lengths_to_parent_indices(window_counts), offsets, min_seeds[offsets]


def _iter_seed_candidates(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Candidates]:
    """Yield batches with one record per run of consecutive full windows that select the same seed."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        doc_indices, offsets, seeds = _compute_window_seeds(
            words, _word_hashes(words)[0], length
        )
        is_run_start = run_start_mask(doc_indices, seeds)
        doc_indices = doc_indices[is_run_start]
        offsets = offsets[is_run_start]
        seeds = seeds[is_run_start]
        yield _build_window_records(
            batch, doc_indices, offsets - words.bounds[doc_indices], seeds
        ), seeds


def _iter_shared_seed_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Candidates]:
    """Yield the full windows whose seed also occurs in another document."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        hashes = _word_hashes(words)
        doc_indices, offsets, seeds = _compute_window_seeds(words, hashes[0], length)
        is_shared = np.zeros(words.bounds[-1], dtype=bool)
        seed_doc_indices = lengths_to_parent_indices(batch["n_windows"].to_numpy())
        is_shared[
            words.bounds[seed_doc_indices] + batch["starts"].flatten().to_numpy()
        ] = True
        is_run_start = run_start_mask(doc_indices, seeds)
        has_shared_seed = is_shared[offsets[is_run_start]][np.cumsum(is_run_start) - 1]
        doc_indices, offsets = doc_indices[has_shared_seed], offsets[has_shared_seed]
        window_hashes, bucket_hashes = (
            _rolling_reduce(row, length, _combine_hashes)[offsets] for row in hashes
        )
        yield _build_window_records(
            batch, doc_indices, offsets - words.bounds[doc_indices], window_hashes
        ), bucket_hashes


def _iter_doubled_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Candidates]:
    """Yield the windows of ``2 * length`` words whose halves are both shared."""
    for full_batch in batches:
        offsets = lengths_to_offsets(full_batch["n_windows"].to_numpy())
        for row_slice in iter_bounded_slices(offsets, WINDOWS_PER_BUCKET):
            batch = full_batch[row_slice]
            doc_indices = lengths_to_parent_indices(batch["n_windows"].to_numpy())
            starts = batch["starts"].flatten().to_numpy()
            hashes = batch["names"].flatten().to_numpy().view(np.uint64)
            positions = (doc_indices << 32) + starts
            right_indices = np.minimum(
                positions.searchsorted(positions + length), len(positions) - 1
            )
            matched = positions[right_indices] == positions + length
            left = hashes[matched]
            right = hashes[right_indices[matched]]
            windows = _build_window_records(
                batch,
                doc_indices[matched],
                starts[matched],
                _combine_hashes(left, right),
            )
            yield windows, _combine_hashes(right, left)


def _classify_windows(windows: np.ndarray) -> np.ndarray:
    """Return each window's status, updated by comparing document ids among windows with its hash."""
    order = np.argsort(windows["name"])
    ids = windows["id"][order]
    is_group_start = run_start_mask(windows["name"][order])
    group_indices = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    min_ids, max_ids = (
        ufunc.reduceat(ids, group_starts)[group_indices]
        for ufunc in (np.minimum, np.maximum)
    )
    status = np.empty(len(windows), np.uint8)
    status[order] = np.select([ids > min_ids, ids < max_ids], [COPY, ORIGINAL], ALONE)
    return np.maximum(status, windows["status"])


def _serialize_windows(
    windows: np.ndarray, bucket_hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = (bucket_hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    packed = [
        chunk.tobytes() for chunk in np.split(windows.take(order), bucket_starts)[1:]
    ]
    columns = [
        pa.array(bucket_ids[order[bucket_starts]], pa.int64()),
        pa.array(packed, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "windows"])


def _deserialize_windows(bucket: pa.Table) -> np.ndarray:
    return np.concatenate(
        [utf8_bytes(chunk)[0] for chunk in bucket["windows"].chunks]
    ).view(WINDOW_DTYPE)


def _document_hash(windows: np.ndarray) -> np.ndarray:
    return mix64((windows["id"] ^ windows["variant"]).view(np.uint64))


def _group_by_document(bucket: pa.Table) -> pa.Table:
    windows = _deserialize_windows(bucket)
    windows = windows.take(
        np.lexsort([windows["start"], windows["variant"], windows["id"]])
    )
    doc_starts = np.flatnonzero(run_start_mask(windows["id"], windows["variant"]))
    offsets = np.append(doc_starts, len(windows))
    is_copy = windows["status"] == COPY
    return pa.table(
        {
            **{column: windows[column][doc_starts] for column in DOC_KEY},
            "n_windows": np.diff(offsets),
            "starts": pa.ListArray.from_arrays(offsets, windows["start"].copy()),
            "names": pa.ListArray.from_arrays(
                offsets, windows["name"].astype(np.int64)
            ),
            "copies": pa.ListArray.from_arrays(
                lengths_to_offsets(is_copy)[offsets], windows["start"][is_copy]
            ),
        }
    )


def _find_shared_windows(
    df: DataFrame, iter_candidates: Callable, expected_windows: int
) -> tuple[DataFrame, int]:
    """Run one level: return each document's candidates found in other documents, and the total count.

    Windows are first classified map-side. Known copies cannot change status or affect that of other
    windows, so they are bucketed by document instead of by content. This prevents a frequently
    repeated passage from skewing one bucket.
    """
    num_buckets = max(
        expected_windows // WINDOWS_PER_BUCKET + 1,
        get_shuffle_partitions(df.sparkSession),
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, bucket_hashes in iter_candidates(batches):
            windows["status"] = _classify_windows(windows)
            bucket_hashes = np.where(
                windows["status"] == COPY, _document_hash(windows), mix64(bucket_hashes)
            )
            yield _serialize_windows(windows, bucket_hashes, num_buckets)

    def filter_shared(bucket: pa.Table) -> pa.Table:
        windows = _deserialize_windows(bucket)
        windows["status"] = _classify_windows(windows)
        windows = windows.compress(windows["status"] != ALONE)
        return pa.table(
            _serialize_windows(windows, _document_hash(windows), num_buckets)
        )

    classified_df = (
        df.mapInArrow(assign_buckets, PACKED_WINDOWS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared, PACKED_WINDOWS_SCHEMA)
    )
    shared_df = materialize(
        classified_df.groupBy("bucket").applyInArrow(
            _group_by_document, SHARED_WINDOWS_SCHEMA
        )
    )
    return shared_df, shared_df.agg(F.sum("n_windows")).first()[0] or 0


def _iter_doubling_levels(
    texts: DataFrame, length: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length and its shared windows, doubling from ``length`` until none remain."""
    # Estimate the seed count from about six bytes per word and one new seed per quarter window.
    seed_gap = length // 4 + 1
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    seeds_df, count = _find_shared_windows(
        texts, partial(_iter_seed_candidates, length), text_bytes // (6 * seed_gap)
    )
    seeded_texts = lookup_join(
        texts, seeds_df.select(*DOC_KEY, "n_windows", "starts"), DOC_KEY, "inner"
    )
    shared_df, count = _find_shared_windows(
        seeded_texts, partial(_iter_shared_seed_windows, length), count * seed_gap
    )
    yield length, shared_df
    while count:
        shared_df, count = _find_shared_windows(
            shared_df.drop("copies"), partial(_iter_doubled_windows, length), count
        )
        length *= 2
        yield length, shared_df


def _remove_duplicate_spans(
    texts: pa.Array, copy_starts: pa.Array, length: int
) -> pa.StructArray:
    """Remove the windows at ``copy_starts``, returning each text, its input word count and removed spans."""
    words = Words.of(texts)
    doc_indices = lengths_to_parent_indices(
        copy_starts.value_lengths().fill_null(0).to_numpy()
    )
    starts = copy_starts.flatten().to_numpy()
    is_span_start = run_start_mask(doc_indices) | (np.diff(starts, prepend=0) > length)
    span_lengths = starts[np.roll(is_span_start, -1)] + length - starts[is_span_start]
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    keep_mask = np.ones(words.bounds[-1], dtype=bool)
    keep_mask[concat_ranges(words.bounds[doc_indices] + starts, span_lengths)] = False
    word_bytes = np.diff(words.starts)
    data = np.frombuffer(words.data, np.uint8)[np.repeat(keep_mask, word_bytes)]
    doc_buffers = np.split(
        data, lengths_to_offsets(word_bytes * keep_mask)[words.bounds[1:-1]]
    )
    spans = pa.StructArray.from_arrays([starts, span_lengths], ["start", "length"])
    columns = {
        "text": pa.array(
            [buffer[:-1].tobytes() for buffer in doc_buffers], pa.binary()
        ).view(pa.string()),
        "n_words": pa.array(words.counts),
        "spans": pa.ListArray.from_arrays(
            doc_indices.searchsorted(np.arange(len(texts) + 1)), spans
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Repeats within a document, or between rows with
    the same id, are retained. Every row is returned with ``text`` (the remaining words joined by
    single spaces, or empty for null text), ``n_words``, ``n_removed``, ``removed_spans`` as
    ``(start, length)`` in words with zero-based starts, and ``longest_copy``: the largest window
    length ``window_words * 2**k`` at which it matches an earlier document, or 0. See ``corpus``
    for other edge cases.
    """

    @arrow_udf(f"text string, n_words long, spans {SPANS_TYPE}")
    def remove_spans(texts: pa.Array, copy_starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(texts[s], copy_starts[s], window_words)
                for s in iter_text_slices(texts)
            ]
        )

    keyed_docs = nest_with_doc_key(docs)
    text = text_or_empty("row.text")
    with releasing_shuffles(docs.sparkSession):
        levels = [
            shared_df.filter("size(copies) > 0").select(
                *DOC_KEY, "copies", lit(length).alias("length")
            )
            for length, shared_df in _iter_doubling_levels(
                keyed_docs.select(*DOC_KEY, text.alias("text")), window_words
            )
        ]
        max_lengths_df = (
            reduce(DataFrame.union, levels)
            .groupBy(*DOC_KEY)
            .agg(F.max("length").alias("most"))
        )
        duplicates_df = materialize(
            levels[0].select(*DOC_KEY, "copies").join(max_lengths_df, list(DOC_KEY))
        )
    return unnest_with_results(
        lookup_join(keyed_docs, duplicates_df, DOC_KEY).withColumn(
            "cut", remove_spans(text, "copies")
        ),
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=expr(
            "aggregate(cut.spans, 0L, (words, span) -> words + span.length)"
        ),
        removed_spans=col("cut.spans"),
        longest_copy=coalesce("most", lit(0)).cast("long"),
    )
