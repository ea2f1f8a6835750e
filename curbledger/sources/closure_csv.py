"""Read closure notices from delivered CSV files, keeping all values as unmodified strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from curbledger.sources.tables import CLOSURE_FIELDS, build_string_schema

CSV_SCHEMA = build_string_schema(*CLOSURE_FIELDS)

# Quotes are escaped by doubling, so backslashes are treated as literal characters.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# A record ends at the next unquoted line break. Empty lines and a byte-order mark are skipped.
# The capture group holds only the schema's fields, so extra fields never reach the CSV parser.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_SCHEMA_FIELDS_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(CLOSURE_FIELDS) - 1}}}+"
)
RECORD_PATTERN = (
    rf"(?!\A\uFEFF|\r?\n|\z)({_SCHEMA_FIELDS_PATTERN})(?:,{_FIELD_PATTERN})*+"
)


def parse_staged_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse staged CSV files, stored as one file per row, into one row per record."""
    records_df = files_df.selectExpr(
        "source_url AS bronze_source_url",
        f"posexplode(regexp_extract_all(csv_text, r'{RECORD_PATTERN}', 1)) AS (record_no, record)",
    )
    return (
        records_df.filter("record_no > 0")
        .withColumn("fields", from_csv("record", CSV_SCHEMA, CSV_OPTIONS))
        .select("fields.*", "bronze_source_url")
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file at ``path`` whole and parse it, using its file path as the source URL."""
    files_df = spark.read.text(path, wholetext=True)
    return parse_staged_csv_files(
        files_df.selectExpr("value AS csv_text", "_metadata.file_path AS source_url")
    )
