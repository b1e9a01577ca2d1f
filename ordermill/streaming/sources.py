"""Streaming file sources for the tables in a data folder."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.operators.staging import stack_feeds
from ordermill.schema import FEED_SCHEMA, UPDATES_SCHEMA
from ordermill.sources import files
from ordermill.sources.inputs import FEED_TABLES, UPDATES_TABLE, table_path
from ordermill.sources.tables import Warehouse

DEFAULT_BATCHES = 3
# A large backlog takes more micro-batches than requested, so an interruption loses little work.
MAX_FILES_PER_BATCH = 4096


class InputChanged(RuntimeError):
    """Raised when an input file is overwritten after a stream has started reading it."""


class FolderStreams:
    """Reads input tables as streams, splitting the backlog into about ``batches`` micro-batches.

    A table stored as a folder is read in place, and a running or restarted stream picks up files
    added later. Spark streams whole files, so a single-file table is first split into smaller
    files. The split happens once and is stored in ``work_area``.
    """

    def __init__(
        self, data_dir: str, work_area: Warehouse, batches: int = DEFAULT_BATCHES
    ):
        if batches < 1:
            raise ValueError(f"batches must be at least 1, not {batches}")
        self.spark = work_area.spark
        self.data_dir = data_dir
        self.work_area = work_area
        self.batches = batches

    def updates(self) -> DataFrame:
        return self._open(UPDATES_TABLE, UPDATES_SCHEMA)

    def feeds(self) -> DataFrame:
        """Union both raw feeds into one stream, adding a lineage tag to each row."""
        streams = {
            tag: self._open(table_name, FEED_SCHEMA)
            for tag, table_name in FEED_TABLES.items()
        }
        return stack_feeds(streams)

    def _open(self, table_name: str, schema: StructType) -> DataFrame:
        path = table_path(self.data_dir, table_name)
        folder = (
            path
            if files.is_folder(self.spark, path)
            else self._pieces(table_name, schema)
        )
        backlog = self.spark.read.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )
        files_per_batch = (
            ceil(len(backlog.inputFiles()) / self.batches) or MAX_FILES_PER_BATCH
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH))
            .parquet(folder, recursiveFileLookup=True)
        )

    def _pieces(self, table_name: str, schema: StructType) -> str:
        path = table_path(self.data_dir, table_name)
        split_table = self.work_area.table(table_name)
        version = files.get_file_version(self.spark, path)
        if not split_table.exists():
            df = self.spark.read.schema(schema).parquet(path)
            split_table.replace(
                df, version, rows_per_file=ceil(df.count() / self.batches)
            )
        elif split_table.last_label() != version:
            raise InputChanged(
                f"{path} has changed. Make it a folder and add loads as new files."
            )
        return split_table.location()
