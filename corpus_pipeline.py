"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input directory. All but the
last preserve the input schema and keep ``n_chars`` up to date. See ``curbledger.llm.corpus``
for how nulls, duplicate rows, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from curbledger.llm import queries
from curbledger.llm.corpus import read_corpus_table, unnest_with_results
from curbledger.llm.line_dedup import remove_repeated_lines
from curbledger.llm.mixing import MixPlan
from curbledger.llm.packing import pack_by_patterns
from curbledger.llm.simhash import drop_near_duplicates
from curbledger.llm.tokens import Vocabulary, tokenize_into_pieces
from curbledger.llm.toxicity import score_toxicity
from curbledger.storage.scratch import materialize, releasing_shuffles


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns in a struct so operators can't overwrite them."""
    row_fields = (
        lit("").alias(name) if name == "text" else f"`{name}`" for name in docs.columns
    )
    return docs.select("doc_id", "text", struct(*row_fields).alias("row"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    scored = score_toxicity(
        _nest_metadata_columns(docs), queries.toxicity_model(spark, docs, sf_dir)
    )
    non_toxic = scored.filter(col("toxicity") < queries.TOXICITY_THRESHOLD)
    return unnest_with_results(non_toxic, text=col("text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose all their lines."""
    cleaned = remove_repeated_lines(_nest_metadata_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return _recompute_n_chars(unnest_with_results(cleaned, text=col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, preserving document ids."""
    return _recompute_n_chars(MixPlan(docs, queries.weigh_in_turn).documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into sequences, with a checksum of each chunk's ``ids``."""
    chunks = tokenize_into_pieces(
        docs, Vocabulary.word_bpe(queries.EOS_TOKEN_ID), queries.SEQUENCE_LENGTH
    )
    return pack_by_patterns(chunks, queries.SEQUENCE_LENGTH).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
