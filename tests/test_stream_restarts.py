"""Tests that streams retry on worker startup timeouts and propagate all other failures."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lakeloom.streaming import batches
from lakeloom.streaming.batches import (
    MAX_START_ATTEMPTS,
    WORKER_TIMEOUT_MESSAGE,
    run_stream,
    watch_parquet,
)


def test_stream_resumes_from_checkpoint_after_worker_timeout(spark, lake, tmp_path):
    spark.range(3).write.parquet(folder := str(tmp_path / "arriving"))
    # Simulate a worker timeout on the first write.
    failures = [OSError(WORKER_TIMEOUT_MESSAGE)]
    processed_ids = []

    def write_batch(batch_df, batch_id):
        if failures:
            raise failures.pop()
        processed_ids.extend(row.id for row in batch_df.collect())

    run_stream(lake, "numbers", watch_parquet(lake, folder, "id long"), write_batch)
    assert not failures and sorted(processed_ids) == [0, 1, 2]


@pytest.mark.parametrize(
    ("message", "starts"),
    [(WORKER_TIMEOUT_MESSAGE, MAX_START_ATTEMPTS), ("No space left on device", 1)],
)
def test_persistent_failure_is_raised(message, starts):
    run_query = mock.Mock(side_effect=StreamingQueryException(message))
    with pytest.raises(StreamingQueryException, match=message):
        batches._retry_on_worker_timeout(run_query)
    assert run_query.call_count == starts
