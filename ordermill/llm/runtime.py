"""Helpers for running NumPy in Spark tasks: model broadcasts, text UDFs and grouped-map UDFs."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermill.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Every Python worker holds its own copy of a broadcast model.
MAX_MODEL_BYTES = 128 * 1024 * 1024


class ModelTooLargeError(ValueError):
    """Raised when a model exceeds the per-worker size limit."""


def check_model_size(size: int) -> None:
    if size > MAX_MODEL_BYTES:
        raise ModelTooLargeError(
            f"The model takes {size} bytes; the limit is {MAX_MODEL_BYTES}."
        )


def broadcast_arrays(spark: SparkSession, *arrays: np.ndarray) -> Broadcast:
    """Broadcast a model's arrays after checking their total size against the limit."""
    check_model_size(sum(array.nbytes for array in arrays))
    return spark.sparkContext.broadcast(arrays)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that malformed UTF-8 cannot fail a task. Null is treated as empty."""
    return coalesce(text, lit("")).cast("binary")


def apply_text_udf(
    func: Callable, return_type: str, text: Column | str, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each row's text bytes and ``extra_cols``, returning a ``return_type`` column."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(process_batch, return_type)(to_utf8_bytes(text), *extra_cols)


def apply_per_group(
    groups: GroupedData, func: Callable, schema: str, *args
) -> DataFrame:
    """Apply ``func(*args, rows)`` to each group as an Arrow table. Group sizes must be bounded."""

    def process_group(rows: pa.Table) -> pa.Table:
        return func(*args, rows)

    ship_package(groups.session)
    return groups.applyInArrow(process_group, schema)
