"""Builders for test input rows. All names, ids and locations are synthetic."""

import csv
import io
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbledger.sources.tables import CLOSURE_FIELDS, SCHEMAS

OAK, FIG, PALM = "אלון", "תאנה", "דקל"
INELIGIBLE_USAGE = "shelter"
MUNICIPAL_MARKER = "City of"
INJECTED_FAILURE_MESSAGE = "this write fails on purpose"

LOAD_METADATA = {
    "bronze_source_url": "test",
    "bronze_ingested_at_utc": datetime(2023, 1, 1),
}
FETCH_METADATA = {"source_url": "test", "fetched_at_utc": datetime(2023, 1, 1)}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def closure(closure_id, start="01/03/2023 8:00", end=None, **overrides) -> dict:
    """Build a landed closure row, by default a one-day closure of street 1 (``OAK``)."""
    defaults = {
        "id_rechov": "1",
        "me_shem_rechov": OAK,
        "t_sug": "works",
        **LOAD_METADATA,
    }
    id_text = None if closure_id is None else str(closure_id)
    return {"id": id_text, "tr_from": start, "tr_to": end} | defaults | overrides


def business(
    business_id, at=(50, 10), loaded=datetime(2023, 1, 1), **attributes
) -> dict:
    """Build a landed business feature row, by default a shop of 20 square metres on street 1."""
    defaults = {"k_rechov": 1, "shem_rechov": OAK, "shimush": "shop", "shetach": 20}
    feature = {
        "attributes": {"id_esek": business_id} | defaults | attributes,
        "geometry": dict(zip("xy", at)) if at else None,
    }
    return LOAD_METADATA | {
        "attributes_json": json.dumps(feature["attributes"]),
        "geometry_json": json.dumps(feature["geometry"]),
        "feature_json": json.dumps(feature),
        "bronze_ingested_at_utc": loaded,
    }


def segment(segment_id, points=((0, 0), (100, 0)), **overrides) -> dict:
    """Build a landed segment row, by default a 100-metre segment of street 1."""
    defaults = {"k_rechov": 1, "t_shem_rechov": OAK, "shape_length": 100}
    geometry = {
        "paths_json": json.dumps([points]),
        "geometry_json": json.dumps({"paths": [points]}),
    }
    row = {"unique_id": segment_id} | defaults | geometry | overrides
    return {
        name: None if v is None else str(v) for name, v in row.items()
    } | LOAD_METADATA


def make_fetch(
    fetch_id: int, page_number: int, payload, result_offset: int = 0
) -> dict:
    """Build a fetched page row; ``payload`` is the raw response text or a list of features."""
    payload_json = (
        payload if isinstance(payload, str) else json.dumps({"features": payload})
    )
    pagination = {"page_number": page_number, "result_offset": result_offset}
    return (
        {"fetch_id": fetch_id, "payload_json": payload_json}
        | pagination
        | FETCH_METADATA
    )


def csv_text(closures: Sequence[dict]) -> str:
    """Serialize closure rows as the contents of a source CSV file."""
    buffer = io.StringIO()
    records = ([row.get(field) for field in CLOSURE_FIELDS] for row in closures)
    csv.writer(buffer).writerows([CLOSURE_FIELDS, *records])
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build the named input table in Arrow, numbering features and files sequentially."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    indexed_rows = [
        {"feature_index": index, "file_id": index, "page_number": 0, "result_offset": 0}
        | row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(indexed_rows, schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_city(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables; omitted tables are empty, except for the two lookup tables."""
    default_lookups = {
        "ineligible_usages": [{"usage_type": INELIGIBLE_USAGE}],
        "municipal_markers": [{"marker": MUNICIPAL_MARKER}],
    }
    output_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        rows = (default_lookups | tables).get(table_name, [])
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def inject_late_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` followed by partitions that raise ``INJECTED_FAILURE_MESSAGE`` when read."""
    return df.union(
        df.filter(
            f"isnull(raise_error('{INJECTED_FAILURE_MESSAGE} ' || {df.columns[0]}))"
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column or expression, or sorted tuples for several."""
    selected_df = df.selectExpr(*columns).toDF(
        *(f"c{index}" for index in range(len(columns)))
    )
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
