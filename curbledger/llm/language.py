"""Language identification using string kernels (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that a text's kernel with itself is 1. One ridge regression per language
is fitted on the kernel values against a small set of landmark texts (the Nyström method of
Williams and Seeger, 2001). N-grams are matched against the landmarks' n-grams by 64-bit hash, so
kernel values stay exact for texts of any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, row_number, when

from curbledger.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    iter_text_slices,
    utf8_bytes,
)
from curbledger.llm.corpus import nest_with_doc_key, text_or_empty, unnest_with_results
from curbledger.llm.sampling import stratified_sample
from curbledger.storage.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
TEXTS_PER_SLICE = 32

NUM_TRAINING_TASKS = 8

# Hash of the empty string. Must be nonzero, or leading NUL characters would not affect the hash.
INITIAL_HASH = np.uint64(0x9E3779B97F4A7C15)


def _ngram_hashes(texts: pa.Array) -> list[np.ndarray]:
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" ", lowered, " ", "")
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    ends = np.cumsum(lengths)
    in_bounds = np.ones(len(code_points), dtype=bool)
    hashes = np.full(len(code_points), INITIAL_HASH)
    ngrams = np.empty((len(code_points), MAX_NGRAM_LENGTH), np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        np.copyto(
            hashes, mix64(hashes + np.roll(code_points, 1 - length)), where=in_bounds
        )
        ngrams[:, length - 1] = hashes
        # Longer n-grams at these positions would cross into the next text, so they reuse this hash.
        in_bounds[ends - np.minimum(length, lengths)] = False
    return np.split(ngrams.ravel(), ends[:-1] * MAX_NGRAM_LENGTH)


def iter_ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes (the spectrum) of each non-null text."""
    for text_slice in iter_text_slices(texts, TEXTS_PER_SLICE):
        for hashes in _ngram_hashes(texts[text_slice]):
            hashes.sort()
            yield hashes[run_start_mask(hashes)]


def _find_ngram_indices(vocabulary: np.ndarray, spectrum: np.ndarray) -> np.ndarray:
    """Return the indices of the n-grams in the sorted ``vocabulary`` that occur in ``spectrum``."""
    indices = vocabulary.searchsorted(spectrum)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == spectrum[: len(indices)]]


@dataclass(frozen=True)
class Landmarks:
    """Landmark spectra stored as a sparse matrix.

    ``places`` holds indices into ``ngrams``, row by row; row ``i`` has ``sizes[i]`` entries.
    """

    ngrams: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: list[np.ndarray]) -> "Landmarks":
        """Build the sparse matrix from one or more spectra."""
        ngrams, indices = np.unique(np.concatenate(spectra), return_inverse=True)
        return cls(ngrams, indices, np.int64([len(spectrum) for spectrum in spectra]))

    def kernels(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute the kernel between a text's spectrum and each landmark."""
        present = np.zeros(len(self.ngrams), dtype=bool)
        present[_find_ngram_indices(self.ngrams, spectrum)] = True
        shared_counts = np.add.reduceat(
            present[self.places], lengths_to_offsets(self.sizes)[:-1], dtype=np.int64
        )
        return shared_counts / np.sqrt(self.sizes * len(spectrum))

    def weighted_sum(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the per-n-gram sum of the L2-normalized spectra, weighted by ``coefficients``."""
        return np.bincount(
            self.places, np.repeat(coefficients / np.sqrt(self.sizes), self.sizes)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear model whose ``weights`` have one row per n-gram and one column per language.

    Languages are sorted by code point. The weights are the product of the landmark spectra and
    their coefficients. Precomputing it gives the same outputs as evaluating every text's kernels
    against the landmarks, at a much lower cost.
    """

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray

    def outputs(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute a text's regression output for each language."""
        matched_weights = self.weights.take(
            _find_ngram_indices(self.ngrams, spectrum), axis=0
        )
        return matched_weights.sum(axis=0, dtype=float) / np.sqrt(len(spectrum))


def _has_letter(column: str) -> Column:
    return col(column).rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 4000,
    landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on about ``sample_rows`` untruncated texts, sampled equally per ``lang`` value.

    Rows with no id, no language or no letters are excluded from training. Tasks compute partial
    sums of the normal equations, so only those and the landmark spectra are collected to the
    driver. There must be at least as many landmarks as languages.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label"))
    distinct_labels = (
        labelled.select("label").dropna().distinct().limit(landmarks + 1).collect()
    )
    if len(distinct_labels) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    rows_per_language = max(sample_rows // max(len(distinct_labels), 1), 1)
    sample = materialize(
        stratified_sample(labelled.filter(_has_letter("text")), rows_per_language, seed)
    )
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel(
            [UNDETERMINED], np.zeros(0, np.uint64), np.zeros((0, 1), np.float32)
        )

    @arrow_udf("binary")
    def serialize_spectra(texts: pa.Array) -> pa.Array:
        return pa.array([spectrum.tobytes() for spectrum in iter_ngram_sets(texts)])

    rank_in_label = row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    landmark_docs = (
        sample.withColumn("turn", rank_in_label)
        .orderBy("turn", "label")
        .limit(landmarks)
    )
    serialized = sorted(
        row[0] for row in landmark_docs.select(serialize_spectra("text")).collect()
    )
    landmark_spectra = [np.frombuffer(spectrum, np.uint64) for spectrum in serialized]
    basis = Landmarks.of(landmark_spectra)

    def compute_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernels = np.array(
                [basis.kernels(spectrum) for spectrum in iter_ngram_sets(batch["text"])]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages))
            ]
            yield pa.record_batch(
                {"sums": [(kernels.T @ np.hstack([targets, kernels])).tobytes()]}
            )

    partial_sums = (
        sample.repartition(NUM_TRAINING_TASKS)
        .mapInArrow(compute_normal_equations, "sums binary")
        .collect()
    )
    landmark_kernels = np.array(
        [basis.kernels(spectrum) for spectrum in landmark_spectra]
    )
    sums = sum(np.frombuffer(partial.sums) for partial in partial_sums).reshape(
        len(landmark_kernels), -1
    )
    rhs, gram_matrix = np.split(sums, [len(languages)], axis=1)
    # Diagonal jitter keeps the system nonsingular when there are duplicate landmarks.
    penalty = ridge * (landmark_kernels + 1e-3 * np.eye(len(landmark_kernels)))
    coefficients = np.linalg.solve(gram_matrix + penalty, rhs)
    weights = [
        basis.weighted_sum(column).astype(np.float32) for column in coefficients.T
    ]
    return LanguageModel(languages, basis.ngrams, np.column_stack(weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its share of the positive regression outputs.

    Ties go to the first language. Texts that are null or contain no letters get ``und`` with score
    0, as do all texts if the model had no training data. See ``corpus`` for other edge cases.
    """

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        outputs = np.array(
            [model.outputs(spectrum) for spectrum in iter_ngram_sets(texts)]
        )
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        labels = pa.array(model.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    prediction = when(_has_letter("row.text"), predict(text_or_empty("row.text")))
    return unnest_with_results(
        nest_with_doc_key(docs).withColumn("prediction", prediction),
        lang_pred=coalesce("prediction.lang", lit(UNDETERMINED)),
        lang_score=coalesce("prediction.score", lit(0.0)),
    )
