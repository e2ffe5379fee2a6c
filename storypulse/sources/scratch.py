"""Intermediate results kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost machine never forces expensive work to be redone.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storypulse.session import session_setting
from storypulse.sources import files
from storypulse.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="storypulse-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join_path(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    files.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(frame: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, avoiding recomputation and allowing column pruning."""
    return write_table(
        frame,
        files.join_path(create_scratch_dir(frame.sparkSession, purpose), "rows"),
        **options,
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Intended for jobs with several large steps. Inside the context, Spark also deletes each query's shuffle
    files as soon as the query finishes, so they do not accumulate on executor disks.
    """
    workspace_dir = new_scratch_path(spark, purpose)
    cleanup = files.create_temp_dir(spark, workspace_dir)

    def store(frame: DataFrame, name: str, **options: str) -> DataFrame:
        return write_table(
            frame,
            files.join_path(workspace_dir, f"{name}-{uuid.uuid4().hex}"),
            **options,
        )

    try:
        with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            yield store
    finally:
        cleanup()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, preserving its partitioning."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
