"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbledger import plain_sql


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over a directory of input tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement."""
    return run_duckdb_sql(plain_sql.render_statement(name), data_dir)


def _normalize_table(table: pa.Table, parse_json: bool) -> pa.Table:
    """Sort by all columns, floating-point ones last, and optionally canonicalize JSON columns."""
    columns = {name: table[name] for name in table.column_names}
    for name in columns:
        if parse_json and name.endswith("_json"):
            values = (json.loads(text) for text in table[name].to_pylist())
            columns[name] = pa.array(
                [json.dumps(v, sort_keys=True) for v in values], pa.string()
            )
    non_float_columns = {
        n: c for n, c in columns.items() if not pa.types.is_floating(c.type)
    }
    sort_keys = non_float_columns | {
        n: pc.round(c, 4) for n, c in columns.items() if n not in non_float_columns
    }
    sort_indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(sort_indices)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, parse_json: bool = False
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _normalize_table(actual, parse_json), _normalize_table(
        expected, parse_json
    )
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            row_pair = [
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {row_pair[0]}, expected {row_pair[1]}"
            )


def assert_matches_sql(result: pa.Table, name: str, data_dir: str) -> None:
    """Assert that a result matches the output of the named reference SQL statement."""
    assert_same_rows(
        result, run_reference_sql(name, data_dir), name.startswith("ingest_")
    )
