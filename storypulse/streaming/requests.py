"""Streaming job that deduplicates and scores incoming requests for draft posts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storypulse.jobs.scoring import SCORED, SET_ASIDE, RequestScorer
from storypulse.operators.requests import blank_requests
from storypulse.session import session_setting
from storypulse.sources import files
from storypulse.sources.schemas import MEASURED_REQUESTS
from storypulse.streaming.file_streams import (
    Pacing,
    append_batch,
    read_batches,
    read_stream,
    start_stream,
)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. The state store retains every ID, so even late redeliveries are dropped.

    Stateful deduplication has no map-side step, so each Arrow batch is deduplicated first. This stops
    a heavily redelivered request from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def read_scored_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far by :func:`start_scoring`."""
    return read_batches(spark, files.join_path(output_dir, SCORED))


def start_scoring(
    spark: SparkSession,
    models_dir: str,
    requests_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> StreamingQuery:
    """Start a stream that appends each new request to ``request_predictions``, or to ``blank_requests`` with a reason.

    Request IDs never expire, so state is stored off-heap in RocksDB unless the session configures another provider.
    Models are loaded once. A forest's trees stay on the executors, and each micro-batch's rows are sent to them.
    """
    scorer = RequestScorer.load(spark, models_dir, word_lists_dir).resident()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_batch(
                blank_requests(batch_df),
                files.join_path(output_dir, SET_ASIDE),
                batch_id,
            )
            append_batch(
                scorer.score(batch_df, "requested_at"),
                files.join_path(output_dir, SCORED),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    requests_df = _deduplicate_requests(
        read_stream(spark, requests_location, MEASURED_REQUESTS, pacing)
    )
    with session_setting(spark, _STATE_STORE_SETTING, _ROCKSDB):
        return start_stream(requests_df, write_batch, output_dir, pacing)
