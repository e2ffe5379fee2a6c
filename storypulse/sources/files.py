"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import json
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from storypulse.errors import MissingInputError

_SUCCESS_MARKER = "_SUCCESS"
_BYTES_PER_CALL = 256 * 1024


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def require_no_overlap(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise ``ValueError`` if writing to any output directory would overwrite the input."""
    for output in outputs:
        if join_path(qualify_path(spark, source), "").startswith(
            join_path(qualify_path(spark, output), "")
        ):
            raise ValueError(
                f"The input {source} lies where an output would be written."
            )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def create_temp_dir(spark: SparkSession, folder: str) -> Callable[[], bool]:
    """Create a directory that is deleted on application exit, and return a function that deletes it earlier.

    Raises ``FileExistsError`` if the path already exists.
    """
    file_system, path = _get_fs_and_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} already exists.")
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return lambda: file_system.delete(path, True)


def create_checkpoint(rdd: RDD) -> Callable[[], None]:
    """Mark an RDD for checkpointing on its next action, and return a function that deletes the checkpoint.

    Raises ``FileExistsError`` if the RDD is already checkpointed.
    """
    if rdd.isCheckpointed():
        raise FileExistsError(f"{rdd.getCheckpointFile()} already exists.")
    rdd.checkpoint()

    def delete_checkpoint() -> None:
        if rdd.isCheckpointed():
            file_system, path = _get_fs_and_path(
                SparkSession.active(), rdd.getCheckpointFile()
            )
            file_system.delete(path, True)

    return delete_checkpoint


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all data files under ``locations`` without opening them."""
    for location in locations:
        require_input(spark, location)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(map(str, locations)))
    )
    count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, digest {digest}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing the directory, as indicated by the ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def _is_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains an uncommitted Spark write."""
    return exists(spark, join_path(folder, "_temporary")) and not is_complete(
        spark, folder
    )


def require_input(spark: SparkSession, location: str) -> None:
    """Raise ``MissingInputError`` if the input is missing, empty, or from an in-progress or aborted Spark write."""
    if is_complete(spark, location):
        return
    file_system, path = _get_fs_and_path(spark, location)
    if not (
        file_system.exists(path) and file_system.listStatusIterator(path).hasNext()
    ):
        raise MissingInputError(f"The input {location} is missing or empty.")
    if _is_incomplete(spark, location):
        raise MissingInputError(f"The input {location} was not completely written.")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        for offset in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[offset : offset + _BYTES_PER_CALL])


def read_file(spark: SparkSession, location: str, description: str) -> bytes:
    """Read a small file. ``description`` identifies the artifact being loaded in error messages."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        raise MissingInputError(f"Cannot load {description}: {location} is missing.")
    with closing(file_system.open(path)) as stream:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b""))


def write_json(spark: SparkSession, location: str, document: dict) -> None:
    """Write a JSON object. A truncated file fails to parse, so readers never load a partial document."""
    write_file(spark, location, json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, location: str, description: str) -> dict:
    """Read a JSON object written by :func:`write_json`."""
    try:
        return json.loads(read_file(spark, location, description))
    except json.JSONDecodeError as error:
        raise MissingInputError(
            f"Cannot load {description}: {location} was not completely written."
        ) from error


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites ``folder`` and writes a ``_SUCCESS`` marker on completion.

    Raises ``FileExistsError`` if the directory holds something other than Spark output, so that a
    mistyped path does not cause data loss.
    """
    spark = df.sparkSession
    if not (is_complete(spark, folder) or _is_incomplete(spark, folder)):
        unexpected_names = [
            name
            for name in list_names(spark, folder)
            if not name.startswith(("part-", "_", "."))
        ]
        if unexpected_names:
            raise FileExistsError(
                f"Refusing to replace {folder}: {unexpected_names[0]!r} is not table output."
            )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
