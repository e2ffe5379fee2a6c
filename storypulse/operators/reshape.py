"""Reshaping helpers for reports: unpivoting, filling missing categories and top-N selection."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    inline,
    map_from_entries,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from storypulse.functions.arrays import literal_array


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format, with each column's name and its ``value`` as a double."""
    casted = df.select(*id_columns, *[col(column).cast("double") for column in columns])
    return casted.unpivot(list(id_columns), list(columns), name_column, "value")


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns of the same name."""
    return (
        df.drop(*df.schema[struct_column].dataType.names)
        .select("*", f"{struct_column}.*")
        .drop(struct_column)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = literal_array(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type.simpleString(),
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def fill_missing_categories(
    summary: DataFrame,
    categories: Mapping[str, Sequence],
    group_keys: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Reindex a grouped summary to exactly one row per combination of the listed categories, in the given order.

    This applies to each ``group_keys`` group present in the input. Unlisted categories are dropped. In
    added rows, the ``counts`` columns are 0 and all other measures are null.
    """
    measures = [
        column for column in summary.columns if column not in (*group_keys, *categories)
    ]
    dtypes = dict(summary.dtypes)
    domains = {
        name: literal_array(values, dtypes[name]) for name, values in categories.items()
    }
    category_key = struct(*categories)
    is_listed = reduce(
        and_, [array_contains(domain, col(name)) for name, domain in domains.items()]
    )
    measure_map = map_from_entries(
        collect_list(when(is_listed, struct(category_key, struct(*measures))))
    )
    grid = summary.groupBy(*group_keys).agg(measure_map.alias("_cells"))
    for name, domain in domains.items():
        grid = grid.withColumn(name, explode(domain))
    filled = grid.withColumn("_cell", col("_cells")[category_key]).select(
        *group_keys, *categories, "_cell.*"
    )
    return filled.fillna(0, subset=list(counts)) if counts else filled


def top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank in ``place``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their rank in ``place``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)
