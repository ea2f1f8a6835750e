"""Score documents for toxicity with a recurrent network over sliding windows of words.

A document's score is the maximum over its windows, so one toxic sentence counts regardless of text
length. Labels are document-level, so training alternates between sampling the highest-scoring
windows and fitting them to their document's label (multiple-instance learning).
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, octet_length

from curbledger.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from curbledger.llm.corpus import nest_with_doc_key, text_or_empty, unnest_with_results
from curbledger.llm.recurrent import Adam, Pass, Weights, init_weights, sigmoid
from curbledger.llm.sampling import stratified_sample
from curbledger.llm.word_features import (
    FEATURE_KINDS,
    Bags,
    Tokens,
    select_vocabulary,
    count_distinct_contexts,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
WINDOWS_PER_PASS = 512

EMBEDDING_SIZE = 8
HIDDEN_UNITS = 12
MAX_DISCRIMINATIVE_FEATURES = 8192
COMMON_FEATURE_COUNTS = {"words": 32, "characters": 0}

# Each learning rate gets one round of window sampling and training.
LEARNING_RATES = (0.01, 0.01, 0.003)
STEPS_PER_ROUND = 90
WINDOWS_PER_STEP = 128

# Weight decay: features that only co-occur with toxic ones get no gradient and shrink at this rate.
EMBEDDING_DECAY = 1.0

# Assumed fraction of non-toxic texts mislabelled as toxic, which the network does not need to fit.
LABEL_NOISE = 0.03

SAMPLE_SCHEMA = pa.schema({"label": pa.int32(), "text": pa.string()})


@dataclass(frozen=True)
class Windows:
    """Overlapping word windows over a batch of texts. A text without words has one empty window."""

    tokens: Tokens
    bounds: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Build windows over non-null texts. Each text's last window ends at its last word."""
        tokens = Tokens.of(texts)
        word_counts = np.diff(tokens.bounds)
        last_start = np.maximum(word_counts - WINDOW_WORDS, 0)
        window_counts = -(-last_start // WINDOW_STRIDE) + 1
        text_indices = lengths_to_parent_indices(window_counts)
        window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
        starts = tokens.bounds[text_indices] + np.minimum(
            window_indices * WINDOW_STRIDE, last_start[text_indices]
        )
        return cls(
            tokens,
            lengths_to_offsets(window_counts),
            starts,
            np.minimum(word_counts, WINDOW_WORDS)[text_indices],
        )

    def words(
        self, window_indices: np.ndarray | slice, padding_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word ids, shaped (step, window), and a non-padding mask."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self.lengths[window_indices]
        word_ids = np.full(mask.shape, padding_id)
        word_ids[mask] = self.tokens.places[(self.firsts[window_indices] + steps)[mask]]
        return word_ids, mask

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum window value for each text."""
        return np.maximum.reduceat(values, self.bounds[:-1])


@dataclass(frozen=True)
class ToxicityModel:
    """The network's weights, with one vocabulary and one embedding table per feature kind."""

    vocabularies: dict[str, np.ndarray]
    weights: Weights

    def bags(self, tokens: Tokens) -> dict[str, Bags]:
        """Return the in-vocabulary features of each distinct word."""
        return {
            kind: Bags.of(tokens, kind, self.vocabularies[kind])
            for kind in FEATURE_KINDS
        }

    def embed(self, bags: dict[str, Bags]) -> np.ndarray:
        """Return one row per word, concatenating its word and character n-gram embeddings."""
        return np.vstack(
            [bags[kind].embed(self.weights[kind]) for kind in FEATURE_KINDS]
        ).T.copy()

    def read(
        self, embeddings: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
    ) -> Pass:
        """Run a forward pass over windows of word ids that index the rows of ``embeddings``."""
        return Pass.forward(
            self.weights, embeddings.take(word_ids, axis=0).mT.copy(), mask
        )

    def window_logits(self, windows: Windows, bags: dict[str, Bags]) -> np.ndarray:
        """Return the toxicity logit of each window."""
        embeddings = self.embed(bags)
        logits = np.empty(len(windows.firsts))
        for start in range(0, len(logits), WINDOWS_PER_PASS):
            batch_slice = slice(start, start + WINDOWS_PER_PASS)
            logits[batch_slice] = self.read(
                embeddings, *windows.words(batch_slice, len(embeddings) - 1)
            ).logits
        return np.where(windows.lengths > 0, logits, -np.inf)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        windows = Windows.of(texts)
        return sigmoid(
            windows.worst(self.window_logits(windows, self.bags(windows.tokens)))
        )


def _init_model(
    windows: Windows, labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize a random network, setting each embedding table's first row to scaled log odds."""
    vocabularies = {}
    context_counts = count_distinct_contexts(windows.tokens, labels)
    weights = init_weights(len(FEATURE_KINDS) * EMBEDDING_SIZE, HIDDEN_UNITS, rng)
    for kind in FEATURE_KINDS:
        vocabularies[kind], log_odds = select_vocabulary(
            windows.tokens,
            kind,
            context_counts,
            MAX_DISCRIMINATIVE_FEATURES,
            COMMON_FEATURE_COUNTS[kind],
        )
        weights[kind] = rng.normal(0, 0.01, (EMBEDDING_SIZE, len(log_odds))).astype(
            np.float32
        )
        weights[kind][0] = log_odds / 8
    return ToxicityModel(vocabularies, weights)


def _initial_window_scores(
    model: ToxicityModel, windows: Windows, bags: dict[str, Bags]
) -> np.ndarray:
    """Score each window before training, based on the highest log odds among its words."""
    word_scores = sum(
        bags[kind].embed(model.weights[kind][:1])[0] for kind in FEATURE_KINDS
    )
    max_word_scores = word_scores[
        windows.words(slice(None), len(word_scores) - 1)[0]
    ].max(axis=0)
    return sigmoid(4 * (max_word_scores.astype(float) - 1))


def _logit_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, adjusted for ``LABEL_NOISE``."""
    probs = sigmoid(logits)
    return probs - targets * probs / (probs + LABEL_NOISE * (1 - probs))


def _fit_bias_shift(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the bias shift that maximizes the likelihood of the document labels."""
    shifts = np.linspace(-8, 8, 161)
    label_probs = LABEL_NOISE + (1 - LABEL_NOISE) * sigmoid(logits + shifts[:, None])
    return shifts[
        np.log(np.where(labels, label_probs, 1 - label_probs) + 1e-12)
        .sum(axis=1)
        .argmax()
    ]


def _compute_gradients(
    model: ToxicityModel, bags: dict[str, Bags], batch: tuple, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy on a batch from ``Windows.words``."""
    word_ids, mask = batch
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    batch_bags = {kind: bags[kind].take(unique_ids) for kind in FEATURE_KINDS}
    forward = model.read(model.embed(batch_bags), inverse, mask)
    gradients, d_steps = forward.backward(
        _logit_gradients(forward.logits, targets) / len(targets)
    )
    d_words = np.array(
        [np.bincount(inverse.ravel(), d.ravel()) for d in d_steps.swapaxes(0, 1)]
    )
    for kind, d_embedded in zip(FEATURE_KINDS, np.split(d_words, len(FEATURE_KINDS))):
        gradients[kind] = batch_bags[kind].table_gradient(
            d_embedded, len(model.vocabularies[kind])
        )
    return gradients


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on non-null texts with 0/1 labels. Empty input gives a model that always scores 0."""
    rng = np.random.default_rng(seed)
    windows = Windows.of(texts)
    model = _init_model(windows, labels, rng)
    if not len(texts):
        model.weights["output_bias"][:] = -np.inf
        return model
    bags = model.bags(windows.tokens)
    optimizer = Adam(model.weights)
    text_indices = lengths_to_parent_indices(np.diff(windows.bounds))
    padding_id = windows.tokens.different_words
    targets = labels[text_indices].astype(np.float32)
    for round_index, learning_rate in enumerate(LEARNING_RATES):
        window_scores = (
            sigmoid(model.window_logits(windows, bags))
            if round_index
            else _initial_window_scores(model, windows, bags)
        )
        # Sample texts uniformly, and windows within a text in proportion to their scores.
        sampling_probs = (
            (window_scores + 1e-6)
            / np.bincount(text_indices, window_scores + 1e-6)[text_indices]
            / len(texts)
        )
        for window_indices in rng.choice(
            len(text_indices), (STEPS_PER_ROUND, WINDOWS_PER_STEP), p=sampling_probs
        ):
            batch = windows.words(window_indices, padding_id)
            optimizer.step(
                _compute_gradients(model, bags, batch, targets[window_indices]),
                learning_rate,
            )
            for kind in FEATURE_KINDS:
                model.weights[kind] *= 1 - learning_rate * EMBEDDING_DECAY
    max_logits = windows.worst(model.window_logits(windows, bags))
    model.weights["output_bias"] += _fit_bias_shift(max_logits, labels)
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 6_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to a sample of the documents labelled 0 or 1 in ``labels`` ``(doc_id, toxic)``.

    For each label, the sample holds at most ``rows_per_label`` untruncated texts and
    ``bytes_per_label`` bytes. Training runs in a single task, and only the model is collected.
    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(SAMPLE_SCHEMA) for batch in batches), SAMPLE_SCHEMA
        )
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy(), seed)
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = broadcast(stratified_sample(doc_labels, rows_per_label, seed))
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    cumulative_window = Window.partitionBy("label").orderBy("draw", "text")
    sample = (
        texts.filter(octet_length("text") <= bytes_per_label)
        .distinct()
        .withColumn("rows", count("*").over(cumulative_window))
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .filter((col("rows") <= rows_per_label) & (col("bytes") <= bytes_per_label))
        .repartition(1)
        .sortWithinPartitions("label", "rows")
        .select(SAMPLE_SCHEMA.names)
    )
    if model_rows := sample.mapInArrow(fit_sample, "model binary").collect():
        return ToxicityModel(**pickle.loads(model_rows[0].model))
    return fit(pa.array([], pa.string()), np.zeros(0, dtype=int), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column from 0 to 1, the maximum score over all windows of the text.

    A text that is null or has no words scores 0. See ``corpus`` for other edge cases.
    """

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.scores(texts[row_slice])
                    for row_slice in iter_text_slices(texts)
                ]
            )
        )

    return unnest_with_results(
        nest_with_doc_key(docs), toxicity=toxicity(text_or_empty("row.text"))
    )
