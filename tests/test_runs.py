"""Test the output and error handling of end-to-end runs."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from curbledger.__main__ import main
from curbledger.bronze import queries as bronze
from curbledger.plans import queries
from curbledger.silver.closures import closure_days
from curbledger.sources.tables import read_table
from curbledger.storage.scratch import get_scratch_dir
from tests.rows import (
    business,
    closure,
    csv_text,
    segment,
    values,
    write_city,
)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_scratch_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cli_lists_and_runs_queries(spark, folder, capsys):
    assert (
        main(["list"]) == 0
        and "closure_notices: Every notice" in capsys.readouterr().out
    )
    input_dir = write_city(folder / "city", street_closures=[closure(" 12")])
    assert (
        main(["query", "closure_notices", input_dir, "--output", str(folder / "out")])
        == 0
    )
    assert pq.read_table(folder / "out")["closure_id"].to_pylist() == [12]
