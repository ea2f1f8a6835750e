"""Queries that run each operator with production settings on the full tables of an input directory.

Large outputs, such as texts or token ids, are replaced with a hash or checksum.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from curbledger.llm.corpus import in_fold, read_corpus_table, text_or_empty
from curbledger.llm.language import identify_languages, train_language_model
from curbledger.llm.line_dedup import remove_repeated_lines
from curbledger.llm.mixing import MixPlan
from curbledger.llm.neighbours import find_nearest_neighbours
from curbledger.llm.packing import pack_by_patterns
from curbledger.llm.quality import assess_quality
from curbledger.llm.simhash import find_near_duplicate_groups
from curbledger.llm.substring_dedup import remove_repeated_passages
from curbledger.llm.token_matrices import read_token_pieces, write_token_matrices
from curbledger.llm.tokens import Vocabulary, tokenize_into_pieces
from curbledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from curbledger.storage.scratch import new_scratch_path

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)

# (fold index, number of folds) of the fold held out from training for model evaluation.
TOXICITY_FOLD = (0, 5)
LANGUAGE_FOLD = (2, 4)


def weigh_in_turn(sources: list[str | None]) -> list[float]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_FOLD)))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line deduplication counts and a hash of its remaining text."""
    deduped_df = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    run_count = size("removed_runs").cast("long").alias("n_runs")
    return deduped_df.select("doc_id", "n_lines", "n_removed", run_count, digest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0")).orderBy(
        "query_id", "rank"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words copied from earlier documents and a hash of the rest."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "longest_copy")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2, 1."""
    return MixPlan(
        read_corpus_table(spark, data_dir, "documents"), weigh_in_turn
    ).report()


def token_matrices(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the packed token id matrices, read them back and return each piece's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = path or new_scratch_path(spark, "token-matrices")
    write_token_matrices(docs, path, Vocabulary.word_bpe(EOS_TOKEN_ID), SEQUENCE_LENGTH)
    return read_token_pieces(spark, path).transform(_checksum_token_ids)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, quality probability and filter decision."""
    scored_df, _ = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 4,096-token sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, Vocabulary.word_bpe(EOS_TOKEN_ID), SEQUENCE_LENGTH
    )
    return pack_by_patterns(pieces.transform(_checksum_token_ids), SEQUENCE_LENGTH)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _checksum_token_ids(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
