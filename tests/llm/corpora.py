"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbledger.llm.corpus import MAX_DOC_ID, WORD_PATTERN

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMN_NAMES = (
    "id",
    "variant",
    "row",
    "size",
    "length",
    "start",
    "words",
    "cut",
    "label",
    "draw",
    "rank",
    "slot",
    "bucket",
    "fingerprint",
    "score",
    "taken",
    "votes",
    "odd.name",
)


def words_in(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def id_order(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def generate_text(
    seed: int, num_words: int, syllables: str = "ka ri mo tu sen la vi do"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build null, empty, blank, long and Unicode texts, duplicate rows, and duplicate/null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "12 345",
        "one",
        "Ünï cödé İ 𝒳 😀\x00\x1c\x85 End",
        "  padded \t by\r\nwhite\x0bspace \n",
        generate_text(-1, 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text(1002, 70))
    return rows + [
        duplicate_row,
        duplicate_row,
        (first_id + 20, generate_text(1003, 60)),
        (None, generate_text(1004, 80)),
        (None, None),
        (-7, generate_text(1005, 12)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, lang, source]) rows, plus columns with colliding names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = spark.createDataFrame(table).repartition(num_partitions)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMN_NAMES} == {"extra"}
