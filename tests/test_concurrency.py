"""Tests for concurrent jobs that share a SparkSession across threads."""

import threading
from contextlib import ExitStack

import pytest

from curbledger.gold import loading
from curbledger.gold.chains import impacted_segments
from curbledger.session import job_threads
from curbledger.silver.loading import load_register
from curbledger.storage.scratch import SHUFFLE_CLEANUP_KEY, releasing_shuffles
from tests.comparing import assert_matches_sql


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, configure
):
    configure({SHUFFLE_CLEANUP_KEY: "false"})
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(releasing_shuffles(spark))
        second.enter_context(releasing_shuffles(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_failure_propagates_to_dependent_jobs(spark):
    with job_threads(spark, 1) as submit:
        failing_future = submit(lambda: 1 / 0)
        dependent_future = submit(lambda: failing_future.result() + 1)
    with pytest.raises(ZeroDivisionError):
        dependent_future.result()


def test_chain_building_does_not_block_on_register_load(
    spark, sample_city, monkeypatch
):
    chains_started = threading.Event()

    def signal_and_build_chains(*args):
        chains_started.set()
        return impacted_segments(*args)

    def wait_and_load_register(*args):
        assert chains_started.wait(timeout=300)
        return load_register(*args)

    monkeypatch.setattr(loading, "impacted_segments", signal_and_build_chains)
    monkeypatch.setattr(loading, "load_register", wait_and_load_register)
    impact = loading.load_impact(spark, sample_city, 2023)
    assert_matches_sql(impact.impacted.toArrow(), "gold_impacted_segments", sample_city)
