"""Test that config overrides and concurrent steps leave the caller's SparkSession unaffected."""

import time
from contextlib import ExitStack

import pytest

from landfall.session import SHUFFLE_PARTITIONS, run_concurrently, tuned

CONFIG_KEY = "spark.sql.files.openCostInBytes"


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as outer_stack:
        with tuned(spark, {CONFIG_KEY: "1"}):
            outer_stack.enter_context(tuned(spark, {CONFIG_KEY: "1"}))
        assert spark.conf.get(CONFIG_KEY) == "1"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_caller_config_takes_precedence(spark):
    caller_value = spark.conf.get(SHUFFLE_PARTITIONS)
    with tuned(spark, {SHUFFLE_PARTITIONS: "999"}):
        assert spark.conf.get(SHUFFLE_PARTITIONS) == caller_value
    assert spark.conf.get(SHUFFLE_PARTITIONS) == caller_value


def test_run_concurrently_waits_for_running_steps_before_raising(spark):
    finished = []

    def slow_step():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_step])
    assert finished
