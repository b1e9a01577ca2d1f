"""Output tables stored as plain Parquet directories with atomic commits.

Every write goes to a new subdirectory and becomes visible only once a commit marker with the same
name exists under ``_commits``. Nothing is overwritten or deleted: readers always see the last
committed version, and an incremental load writes only the rows that it changes. Each table
supports one writer at a time.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from ordermill.operators.joins import find_missing_rows, null_safe_join
from ordermill.schema import ORDER_TABLE, QUALITY_LOG
from ordermill.sources import files
from ordermill.sources.buckets import choose_bucket_count, read_bucketed, write_bucketed
from ordermill.sources.workspace import COMPRESSION, new_run_folder

log = logging.getLogger(__name__)

# Maximum number of active commits per table. Above this, the newest are compacted into one.
MAX_PARTS = 16

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
TOMBSTONE_COLUMN = "_deleted"


class Commit(NamedTuple):
    """A completed write, applied on top of commit number ``base`` (0 for an empty table).

    ``label`` is an identifier supplied by the writer, such as a run or batch number.
    """

    number: int
    kind: str
    base: int
    buckets: int
    token: str
    label: str

    @classmethod
    def from_name(cls, name: str) -> "Commit":
        number, kind, base, buckets, token, label = name.split("-", 5)
        return cls(int(number), kind, int(base), int(buckets), token, label)

    @property
    def name(self) -> str:
        return "-".join([f"{self.number:08d}", *map(str, self[1:])])


class Table:
    """A Parquet-backed table that supports upserts if it has a ``key``, and appends otherwise.

    ``bucket_by`` must name non-null, high-cardinality columns. All but the latest small commits
    are bucketed on them, so joining a load to the table shuffles little more than the load itself.
    A table with a ``leader`` shares that table's commit markers and must be written through the
    ``companions`` argument of the leader's :meth:`replace`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        leader: "Table | None" = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_by = list(bucket_by)
        self._markers = f"{(leader or self).path}/_commits"
        self._seen: dict[int, Commit] = {}
        self._schema: StructType | None = None

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first, without listing the full commit history."""
        commits, number = [], self._last_number()
        while number:
            commits.insert(0, self._commit(number))
            number = commits[0].base
        self._seen = {commit.number: commit for commit in commits}
        return commits

    def exists(self) -> bool:
        return self._commit(1) is not None

    def last_label(self) -> str | None:
        return self.commits()[-1].label if self.exists() else None

    def committed_at(self) -> int:
        latest = self.commits()[-1]
        return files.get_modification_time(
            self.spark, f"{self._marker_folder(latest.number)}/{latest.name}"
        )

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def location(self) -> str:
        """Return the path of the table's single snapshot, for a catalog or an external reader."""
        commits = self.commits()
        if [commit.kind for commit in commits] != [SNAPSHOT]:
            raise ValueError(f"{self.path} is not a single snapshot; compact it first.")
        return self.folder(commits[0])

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete while no job is running."""
        in_use = {"_commits", *(commit.name for commit in self.commits())}
        names = files.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in in_use]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit.

        ``matching`` holds a subset of the key columns. Each commit is semi-joined to it before the
        commits are merged, so the cost of the merge scales with the load rather than the table.
        """
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"No complete table at {self.path}")
        return (
            self._merged(commits, matching)
            .filter(~col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )

    def read_or_empty(
        self, like: DataFrame, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with ``like``'s schema."""
        return self.read(matching) if self.exists() else like.filter(lit(False))

    def read_or_create(self, df: DataFrame) -> DataFrame:
        """Read the table, initialising it from ``df`` if it does not exist."""
        return self.read() if self.exists() else self.replace(df)

    def replace(
        self,
        df: DataFrame,
        label: str = "0",
        check: Callable[..., object] | None = None,
        rows_per_file: int | None = None,
        companions: Mapping["Table", DataFrame] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as written.

        ``companions`` are replaced in the same atomic commit. ``check`` is called with each table's
        staged data before the commit; if it raises, the previous versions stay in place.
        """
        commit = self._next_commit(
            SNAPSHOT, 0, label, df.count() if self.bucket_by else 0
        )
        dfs_by_table = {self: df, **(companions or {})}
        for table, table_df in dfs_by_table.items():
            table._write(table_df, commit, rows_per_file)
        staged_dfs = [
            table._scan(commit, table_df.schema)
            for table, table_df in dfs_by_table.items()
        ]
        if check:
            check(*staged_dfs)
        self._publish(commit, df)
        return staged_dfs[0]

    def append(self, df: DataFrame, label: str = "0") -> None:
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert.")
        self._extend(df, APPEND, label)

    def append_missing(
        self, df: DataFrame, ids: Sequence[str], label: str = "0"
    ) -> None:
        """Idempotently append the rows whose non-null ``ids`` are not already in the table."""
        self.append(
            find_missing_rows(df, self.read(), ids) if self.exists() else df, label
        )

    def upsert(
        self, df: DataFrame, deleted: DataFrame | None = None, label: str = "0"
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append.")
        changes_df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, lit(True).alias(TOMBSTONE_COLUMN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._extend(changes_df, UPSERT, label)

    def add(self, df: DataFrame, label: str = "0") -> None:
        """Upsert ``df`` if the table has a key, otherwise append it."""
        if self.key:
            self.upsert(df, label=label)
        else:
            self.append(df, label)

    def compact(self) -> None:
        """Compact all active commits into one snapshot, keeping the latest commit's label."""
        self._fold(self.commits())

    def _extend(self, df: DataFrame, kind: str, label: str) -> None:
        """Commit an incremental write, then compact if there are more than ``MAX_PARTS`` commits.

        Compaction is size-tiered: an older commit is included only if the newer ones together are
        at least as large. A row is therefore rewritten about once each time the table doubles, and
        the whole table only once a table's worth of data has changed.
        """
        commit = self._next_commit(kind, self._last_number(), label)
        self._write(df, commit)
        self._publish(commit, df)
        if len(commits := self.commits()) > MAX_PARTS:
            sizes = [
                files.get_folder_size(self.spark, self.folder(commit))
                for commit in commits
            ]
            start_indices = (
                i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            self._fold(commits[next(start_indices, -2) :])

    def _fold(self, commits: Sequence[Commit]) -> None:
        """Compact ``commits``, which must be the table's newest, into a single commit."""
        base, latest = commits[0].base, commits[-1]
        merged_df = self._merged(commits)
        if not base or latest.kind != UPSERT:
            merged_df = merged_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        # Counting the unmerged files reads only their Parquet footers, unlike counting merged_df.
        unmerged_df = self.spark.read.schema(merged_df.schema).parquet(
            *map(self.folder, commits)
        )
        kind = latest.kind if base else SNAPSHOT
        commit = self._next_commit(
            kind, base, latest.label, unmerged_df.count() if self.bucket_by else 0
        )
        self._write(merged_df, commit)
        self._publish(commit, merged_df)

    def _marker_folder(self, number: int) -> str:
        return f"{self._markers}/{number:08d}"

    def _commit(self, number: int) -> Commit | None:
        if number in self._seen:
            return self._seen[number]
        names = files.list_names(self.spark, self._marker_folder(number))
        return Commit.from_name(names[0]) if names else None

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search, as commit numbers have no gaps."""
        last_known, step = max(self._seen, default=0), 1
        while self._commit(last_known + step):
            last_known, step = last_known + step, 2 * step
        candidates = range(last_known + 1, last_known + step)
        return last_known + bisect_left(
            candidates, True, key=lambda number: not self._commit(number)
        )

    def _next_commit(
        self, kind: str, base: int, label: str, bucketed_row_count: int = 0
    ) -> Commit:
        num_buckets = choose_bucket_count(self.spark, bucketed_row_count)
        return Commit(
            self._last_number() + 1, kind, base, num_buckets, uuid4().hex[:8], label
        )

    def _write(
        self, df: DataFrame, commit: Commit, rows_per_file: int | None = None
    ) -> None:
        """Stage ``df`` in a new directory, invisible to readers until the commit is published."""
        if commit.buckets:
            write_bucketed(df, self.folder(commit), self.bucket_by, commit.buckets)
        else:
            options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
            df.write.options(**options).parquet(
                self.folder(commit), compression=COMPRESSION
            )

    def _publish(self, commit: Commit, df: DataFrame) -> None:
        if self._markers != f"{self.path}/_commits":
            raise ValueError(
                f"{self.path} can only be written together with its leader."
            )
        files.touch(self.spark, f"{self._marker_folder(commit.number)}/{commit.name}")
        self._schema = _row_schema(df)
        log.info("Committed %s", self.folder(commit))

    def _scan(self, commit: Commit, schema: StructType) -> DataFrame:
        folder = self.folder(commit)
        if commit.buckets and self.bucket_by:
            return read_bucketed(
                self.spark, folder, schema, self.bucket_by, commit.buckets
            )
        return self.spark.read.schema(schema).parquet(folder)

    def _merged(
        self, commits: Sequence[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``commits`` into one DataFrame, keeping deleted keys as tombstone rows."""
        schema = self._schema or _row_schema(
            self.spark.read.parquet(self.folder(commits[-1]))
        )
        upsert_schema = StructType(
            [*schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )

        def read_commit(commit: Commit, read_schema: StructType) -> DataFrame:
            df = self._scan(commit, read_schema)
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(
                *read_schema.names
            )

        dfs = [
            read_commit(commit, schema).withColumn(TOMBSTONE_COLUMN, lit(False))
            for commit in commits
            if commit.kind != UPSERT
        ]
        if upsert_dfs := [
            read_commit(commit, upsert_schema)
            for commit in commits
            if commit.kind == UPSERT
        ]:
            if not self.key:
                raise ValueError(f"{self.path} holds upserts; open it with its key.")
            changes_df = self._latest_changes(upsert_dfs)
            dfs = [self._without_keys(df, changes_df.select(*self.key)) for df in dfs]
            dfs.append(changes_df)
        return reduce(DataFrame.unionByName, dfs)

    def _latest_changes(self, upsert_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest change for each key in ``upsert_dfs``, given oldest first."""
        if len(upsert_dfs) == 1:
            return upsert_dfs[0]
        columns = upsert_dfs[0].columns
        indexed_dfs = (
            df.withColumn("_turn", lit(index)) for index, df in enumerate(upsert_dfs)
        )
        values = struct(*(name for name in columns if name not in self.key))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .groupBy(*self.key)
            .agg(max_by(values, "_turn").alias("_latest"))
            .select(*self.key, "_latest.*")
            .select(*columns)
        )

    def _without_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if self.bucket_by == self.key:
            # Spark uses bucketing only for plain equi-joins, not null-safe ones.
            return df.join(keys_df, self.key, "left_anti").select(*df.columns)
        return null_safe_join(df, keys_df, self.key, "left_anti")


def _row_schema(df: DataFrame) -> StructType:
    return df.drop(TOMBSTONE_COLUMN).schema


class Warehouse:
    """A directory of output tables, by default a new one under the shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, str(output_dir or new_run_folder(spark)))

    def table(
        self, name: str, key: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> Table:
        """Return the table called ``name``.

        The quality log shares the order table's commit markers, so the two are always consistent.
        """
        leader = self.table(ORDER_TABLE) if name == QUALITY_LOG else None
        return Table(self.spark, f"{self.path}/{name}", key, bucket_by, leader)
