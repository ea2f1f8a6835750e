"""Test that streaming results match batch results across out-of-order data, restarts and replays."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from curbledger.streaming import queries
from curbledger.streaming.businesses import get_failed_fetches_table
from tests.rows import make_arrow_table, business, closure, make_fetch, values


def write_input_file(input_dir, table_name, file_index, arrow_table):
    (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, input_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
    )


def test_late_arriving_older_fetch_does_not_repopulate_emptied_page(spark, folder):
    batches = [
        [make_fetch(2, 0, [{}]), make_fetch(9, 1, [{}])],
        [make_fetch(3, 0, []), make_fetch(10, 1, "{")],
    ]
    for file_index, fetches in enumerate([*batches, [make_fetch(1, 0, [{}, {}])]]):
        write_input_file(
            folder,
            "business_pages",
            file_index,
            make_arrow_table("business_pages", fetches),
        )
        result_df = queries.stream_business_pages(
            spark, str(folder), str(folder / "job")
        )
    assert values(result_df, "page_number", "fetch_id") == [(1, 9)]
    failed_fetches_df = get_failed_fetches_table(spark, str(folder / "job")).read()
    assert values(failed_fetches_df, "fetch_id", "payload_json", "status") == [
        (10, "{", "unreadable")
    ]
