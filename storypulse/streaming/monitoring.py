"""Monthly model accuracy metrics, updated incrementally from a stream of scored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storypulse.domain import TIERS
from storypulse.functions.numeric import finite_or_null
from storypulse.sources import files
from storypulse.sources.keyed_table import KeyedTable
from storypulse.sources.schemas import PREDICTIONS
from storypulse.streaming.file_streams import Pacing, read_stream, start_stream


def monthly_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the post count, tier accuracy and log-scale RMSE per publication month and actual tier."""
    residual = finite_or_null(col("log_notes")) - finite_or_null(col("pred_log_notes"))
    return (
        predictions.filter(col("dt").isNotNull() & col("tier").isin(*TIERS))
        .groupBy(trunc(col("dt").cast("date"), "month").alias("month_start"), "tier")
        .agg(
            count("*").alias("posts"),
            avg(col("correct_cls").cast("int")).alias("accuracy"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )


def open_accuracy_totals(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table maintained by :func:`start_accuracy_monitor`.

    The post count only increases, so it serves as the version column.
    """
    schema_ddl = (
        "month_start date, tier string, posts bigint, accuracy double, rmse double"
    )
    table_path = files.join_path(output_dir, "monthly_accuracy")
    return KeyedTable(
        spark,
        table_path,
        StructType.fromDDL(schema_ddl),
        ["month_start", "tier"],
        "posts",
    )


def start_accuracy_monitor(
    spark: SparkSession,
    predictions_location: str,
    output_dir: str,
    pacing: Pacing = Pacing(),
) -> StreamingQuery:
    """Start a stream that upserts the monthly metrics. State is four rows per month, so no watermark is needed."""
    table = open_accuracy_totals(spark, output_dir)
    metrics_df = monthly_accuracy(
        read_stream(spark, predictions_location, PREDICTIONS, pacing)
    )
    return start_stream(
        metrics_df,
        lambda batch_df, _: table.merge(batch_df),
        output_dir,
        pacing,
        "update",
    )
