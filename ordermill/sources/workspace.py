"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Order tables are mostly ids, which compress poorly with Spark's default codec, Snappy.
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="ordermill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_folder(spark)}/ordermill-{uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill_to_parquet(df: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory and read it back.

    Unlike :func:`checkpoint_rows`, this gives readers column pruning and size statistics. If
    ``only`` is given, just those columns are written and the others are read back as null.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark)
    (df.select(*only) if only else df).write.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(folder)
