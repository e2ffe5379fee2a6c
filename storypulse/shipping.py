"""Distribute this package to the executors so that Python workers can import it."""

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from storypulse.sources import files
from storypulse.sources.scratch import create_scratch_dir

_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and ship them to the executors via the checkpoint directory, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        zip_path = files.join_path(
            create_scratch_dir(spark, "sources"), f"{__package__}-sources.zip"
        )
        files.write_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(sc)
