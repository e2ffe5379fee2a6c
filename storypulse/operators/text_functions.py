"""Apply user-supplied Python functions, such as scorers or taggers, to post text."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storypulse.functions.text import text_or_empty

TextFunction = Callable[[str], Any]


def with_text_model(
    posts: DataFrame,
    output_column: str,
    load_model: Callable[[], TextFunction],
    result_type: DataType | str,
) -> DataFrame:
    """Add the output of a model that is expensive to initialise. ``load_model`` is called once per task.

    Texts are passed untruncated in Arrow batches, with nulls as empty strings. An exception in the model fails the job.
    """
    result_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array([model(text) for text in texts.to_pylist()], arrow_type)

    return posts.withColumn(output_column, apply_model(text_or_empty(col("text"))))


def with_text_function(
    posts: DataFrame,
    output_column: str,
    function: TextFunction,
    result_type: DataType | str,
) -> DataFrame:
    """Add ``function(text)`` as a column of the given type."""
    return with_text_model(posts, output_column, lambda: function, result_type)
