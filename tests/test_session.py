"""Tests for temporary session config overrides and concurrent Spark actions."""

from threading import Barrier

import pytest

from sluicebox.session import (
    SHUFFLE_PARTITIONS_CONF,
    run_concurrently,
    session_settings,
    configure_shuffle_partitions,
)


def test_settings_are_restored_after_error(spark):
    overrides = {SHUFFLE_PARTITIONS_CONF: "3", "made.up": "1"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_CONF) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS_CONF)
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_CONF) == "8192"


def test_actions_run_concurrently_and_failure_does_not_cancel_others(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def fail():
        start_barrier.wait()
        raise ConnectionError

    def count():
        start_barrier.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(ConnectionError):
        run_concurrently(spark, fail, count)
    assert counts == [5]
