"""Test replayed, interrupted and out-of-order merges, and single-year backfills."""

from datetime import datetime

import pytest
from curbledger.revisions import backfill, merges, queries
from curbledger.rules import Policy
from curbledger.session import create_local_dataframe
from curbledger.storage.scratch import materialize
from tests.rows import (
    INJECTED_FAILURE_MESSAGE,
    business,
    closure,
    inject_late_failure,
    make_input_df,
    segment,
    values,
    write_city,
)


def test_revised_notices_extend_shorten_and_withdraw_closures(spark, folder):
    def make_notice(closure_id, last_day, month):
        dates = (
            ("01/03/2023 8:00", f"0{last_day}/03/2023 8:00")
            if last_day
            else (None, None)
        )
        return closure(
            closure_id, *dates, bronze_ingested_at_utc=datetime(2023, month, 1)
        )

    batches = {
        "first": [make_notice(n, 2, month=5) for n in range(1, 6)],
        "second": [
            make_notice(1, 3, 6),
            make_notice(2, 1, 6),
            make_notice(3, None, 6),
            make_notice(4, 1, 5),
        ],
        "late": [make_notice(3, 9, 5), make_notice(5, 9, 4)],
    }
    table = merges.get_closure_day_table(
        make_input_df(spark, "street_closures", []), str(folder)
    )
    for batch_id in [*batches, "first"]:
        merges.merge_closures(
            table, batch_id, make_input_df(spark, "street_closures", batches[batch_id])
        )
    assert table.batches() == list(batches)
    assert values(merges.read_current_closure_days(table), "closure_id") == [
        1,
        1,
        1,
        2,
        4,
        4,
        5,
        5,
    ]


def test_growing_archive_is_merged_incrementally(spark, folder):
    archive = [closure(1, bronze_ingested_at_utc=datetime(2022, 1, 1)), closure(2)]
    table = merges.get_closure_day_table(
        make_input_df(spark, "street_closures", []), str(folder)
    )
    for notices in (archive, archive, [*archive, closure(3)]):
        merges.merge_closures_by_year(
            table, make_input_df(spark, "street_closures", notices)
        )
    batch_prefixes = [batch_id.partition("@")[0] for batch_id in table.batches()]
    assert batch_prefixes == ["notices-of-2022", "notices-of-2023"]
    assert values(merges.read_current_closure_days(table), "closure_id") == [1, 2, 3]


def test_revision_with_same_row_count_is_applied_and_replay_is_skipped(spark, folder):
    table = merges.get_closure_day_table(
        make_input_df(spark, "street_closures", []), str(folder)
    )
    original = closure(1, end="03/03/2023 8:00")
    revision = closure(1, bronze_ingested_at_utc=datetime(2023, 2, 1))
    snapshots = []
    for notice in (original, revision, revision):
        merges.merge_closures_by_year(
            table, make_input_df(spark, "street_closures", [notice])
        )
        snapshots.append(
            (merges.read_current_closure_days(table).count(), table.read().inputFiles())
        )
    assert [day_count for day_count, _ in snapshots] == [3, 1, 1] and snapshots[
        1
    ] == snapshots[2]


@pytest.mark.parametrize(
    ("revised_end", "expected"),
    [("02/01/2024 8:00", [(2023, 2000.0), (2024, 40.0)]), (None, [(2023, 2000.0)])],
)
def test_single_year_backfill_overwrites_only_that_year(
    spark, folder, revised_end, expected
):
    def write_inputs(name, end):
        return write_city(
            folder / name,
            street_closures=[closure(1, "31/12/2023 8:00", end)],
            street_segments=[segment("a")],
            business_features=[business(1)],
        )

    archive_dir = str(folder / "archive")
    queries.multi_year_backfill(
        spark, write_inputs("old", "01/01/2024 8:00"), table_dir=archive_dir
    )
    archive_df = queries.multi_year_backfill(
        spark,
        write_inputs("new", revised_end),
        Policy(rate_ils=1),
        only_year=2024,
        table_dir=archive_dir,
    )
    assert (
        values(archive_df, "compensation_year", "annual_compensation_ils") == expected
    )


def test_full_backfill_supersedes_single_year_and_failure_preserves_archive(
    spark, folder
):
    def make_annual_df(amount):
        rows = [("b", 1, amount, year) for year in (2023, 2024)]
        return create_local_dataframe(spark, rows, backfill.ARCHIVE_SCHEMA)

    def read_archived_amounts():
        return values(
            backfill.read_archive(spark, str(folder)), "annual_compensation_ils"
        )

    backfill.write_archive(make_annual_df(1.0), str(folder), only_year=2023)
    assert read_archived_amounts() == [1]
    backfill.write_archive(make_annual_df(2.0), str(folder))
    failing_df = inject_late_failure(materialize(make_annual_df(3.0)))
    for only_year in (None, 2024):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            backfill.write_archive(failing_df, str(folder), only_year)
    assert read_archived_amounts() == [2, 2]
