"""Test that jobs return correct results when shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from eventweir.jobs import get_all_jobs
from tests.helpers import assert_matches_sql


@contextmanager
def losing_executor_data(spark, seconds_apart):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        while not stop_event.wait(seconds_apart):
            tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["user_device_groups", "order_status_history", "silver_user_sessions"]
)
def test_lost_shuffle_output_is_recomputed(spark, odd, as_if_large, name):
    job = get_all_jobs()[name]
    with losing_executor_data(spark, seconds_apart=0.7):
        assert_matches_sql(job(spark, odd), job, odd)
