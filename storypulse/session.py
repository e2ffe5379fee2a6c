"""SparkSession setup for the CLI and the tests."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active SparkSession or create one.

    If ``master`` is omitted, ``spark-submit`` determines it. The library's results do not depend
    on this configuration, so any other session can be used instead.
    """
    builder = (
        SparkSession.builder.appName("storypulse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Unix domain sockets speed up Python task startup, but the socket path may be too long on a cluster.
        .config(
            "spark.python.unix.domain.socket.enabled",
            os.name == "posix" and str(master).startswith("local"),
        )
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
