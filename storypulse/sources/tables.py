"""Read and write Parquet tables with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storypulse.errors import SchemaError
from storypulse.parallel import run_concurrently, rebalance_if_small
from storypulse.sources import files, schemas


def require_columns(frame: DataFrame, schema: StructType, description: str) -> None:
    """Raise ``SchemaError`` if any column in ``schema`` is missing from the DataFrame or has a different type."""
    actual_types = dict(frame.dtypes)
    mismatches = [
        (
            f"{field.name} is missing"
            if field.name not in actual_types
            else f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"Unexpected columns in {description}: {'; '.join(mismatches)}."
        )


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or directory with its stored schema, raising if it is missing or partially written."""
    files.require_input(spark, location)
    return spark.read.parquet(str(location))


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, validate it against ``schema`` and select the declared columns."""
    df = open_table(spark, location)
    require_columns(df, schema, str(location))
    return df.select(*schema.names)


def write_table(frame: DataFrame, folder: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` and read it back. ``options`` are passed to the DataFrameWriter."""
    files.create_overwrite_writer(frame, folder).options(**options).parquet(str(folder))
    return frame.sparkSession.read.schema(frame.schema).parquet(str(folder))


def write_tables(frames: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, each to ``<folder>/<name>``, and read them back."""
    write_tasks = [
        partial(write_table, frame, files.join_path(folder, name))
        for name, frame in frames.items()
    ]
    return dict(zip(frames, run_concurrently(write_tasks)))


@dataclass(frozen=True)
class Tables:
    """Accessor for a directory that stores the standard tables as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        """Return the table's path."""
        return files.join_path(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self.location(name)
        )

    def checked(self, name: str) -> DataFrame:
        """Read the table, validating its stored schema against the declared schema."""
        return read_table(
            self.spark, self.location(name), schemas.SCHEMAS_BY_TABLE[name]
        )

    def texts(self, name: str = "posts") -> DataFrame:
        """Read a table for text analysis, rebalancing it if small so that all cores are used."""
        return rebalance_if_small(self[name])
