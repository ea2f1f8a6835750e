"""Shared conventions for operators on a documents table with ``doc_id`` and ``text`` columns.

- Null text is treated as an empty string. Texts are never truncated.
- A null ``doc_id`` is treated as the maximum id.
- Rows with the same id and text are duplicates of one document, and each receives its result.
  Rows with the same id but different text are distinct documents.
- Other columns pass through unchanged regardless of name, unless a result column with the same
  name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Columns added by ``nest_with_doc_key`` that identify a document and define the sort order.
DOC_KEY = ("id", "variant")

MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nest_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty("text")).alias("variant"),
        struct("*").alias("row"),
    )


def unnest_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, overwriting any with the same name."""
    columns = {
        name.lower() if name.lower() in results else name: col("row").getField(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in (columns | results).items())
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false if null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)
