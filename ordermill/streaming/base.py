"""Base class and helpers for streaming jobs with exactly-once table writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, pmod
from pyspark.sql.streaming import StreamingQuery

from ordermill.schema import DELIVERY_ID
from ordermill.session import STATE_STORE_SETTINGS, is_local
from ordermill.sources.tables import Table, Warehouse
from ordermill.streaming.sources import DEFAULT_BATCHES, FolderStreams

TableWrite = tuple[Table, Callable[[DataFrame], DataFrame]]

# Number of salt values used to spread a hot key across tasks.
SALTS = 16

_start_lock = Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the default state store settings that the session has not set itself.

    A local session also defaults to one shuffle partition per core. Spark cannot coalesce state
    store partitions, and on one machine the file I/O for the default 200 dominates the run time.
    """
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob:
    """Base class for a streaming job that maintains the warehouse table ``name``.

    Subclasses override up to four steps: :meth:`source`, :meth:`transform` for stateful stream
    processing, :meth:`digest` for micro-batch preprocessing shared by several writes, and
    :meth:`writes`. Each commit is labelled with the batch id, so a batch that Spark replays after
    a restart is written only to the tables that have not committed it yet.
    """

    name: str
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(self.name, self.key, self.bucket_by)
        self.folder = f"{warehouse.path}/streams/{self.name}"

    def source(self, streams: FolderStreams) -> DataFrame:
        return streams.updates()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def digest(self, batch: DataFrame) -> DataFrame:
        return batch

    def writes(self) -> list[TableWrite]:
        """Return the target tables in write order, each with a function computing its changes."""
        return [(self.table, lambda df: df)]

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def run(
        self, data_dir: str, batches: int = DEFAULT_BATCHES, every: str | None = None
    ) -> DataFrame:
        """Stream the input in ``data_dir``, wait for the query to end, and return the result."""
        staging_warehouse = Warehouse(self.warehouse.spark, self.folder)
        stream = self.source(FolderStreams(data_dir, staging_warehouse, batches))
        self.start(stream, every).awaitTermination()
        return self.result()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store)
            .trigger(**trigger)
        )
        with _stream_defaults(stream.sparkSession):
            return writer.start()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        pending_writes = [
            write for write in self.writes() if write[0].last_label() != label
        ]
        if not pending_writes:
            # Spark updates its state store only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        prepared_df = self.digest(batch)
        for table, compute_changes in pending_writes:
            table.add(compute_changes(prepared_df), label)


def mark_first_seen(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once per batch that contains it, with ``is_new`` true only in the first.

    This is ``dropDuplicates`` expressed as an aggregation: partial aggregation combines duplicates
    before the shuffle, so a hot key does not overload one task. In a stream, ``current_timestamp``
    is the batch timestamp, which stays the same when Spark replays a batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


def deduplicate_stream(updates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``keys`` as a stream that supports downstream aggregations and joins.

    Rows are first deduplicated within salted groups, so a hot key does not overload one task.
    """
    salted_df = updates_df.select(*keys, pmod(F.hash(DELIVERY_ID), SALTS).alias("salt"))
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()
