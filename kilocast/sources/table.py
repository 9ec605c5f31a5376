"""Parquet tables with atomic overwrite, append and upsert.

A table is a directory of commits, each a regular Spark write. Upserts are merge-on-read and store only changed rows:
late readings are few but scattered, so rewriting every affected partition would rewrite the whole table. The latest
commit holds a manifest of the active partitions of each commit, so a read lists only the directories it needs.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from kilocast.functions.clock import hour_start
from kilocast.schemas import STRING, build_schema
from kilocast.session import (
    SMALL_TASK_SETTINGS,
    get_file_listing_settings,
    session_defaults,
)
from kilocast.sources.folder import (
    Commit,
    Folder,
    commit,
    find_commit_by_label,
    get_latest_commit,
)
from kilocast.sources.literal import create_local_df

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"

# Maps each commit name to its active partitions.
Manifest = dict[str, list[str]]

_PARTITION_COLUMN = "part"
# Placeholder partition name for unpartitioned tables.
_UNPARTITIONED = ""
# Scattered changes produce many small files, so AQE must not coalesce their write tasks just because they are small.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
_MAX_BROADCAST_PERIODS = 500_000


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table with an explicit schema.

    Each write returns the written rows, read back from storage. A write with a ``label`` is idempotent: it is
    skipped if the table already has a commit with that label, so an interrupted job can safely be rerun.

    Attributes:
        key: the columns that upserts match on.
        partition: optional partition expression. Rows with the same key must map to the same partition.
        time_column: the column that ``partition`` derives from, if any. Files are then sorted by meter and this column.
        optional: columns that may be missing from the input; they are filled with null.
        max_commits: a write triggers compaction of partitions that span more than this many commits.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str] = ()
    partition: Column | None = None
    time_column: str | None = None
    optional: Sequence[str] = ()
    max_commits: int | None = 64

    def has_commit(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed and not overwritten since."""
        return self._labelled(label) is not None

    def partitions(self, label: str | None = None) -> list[str]:
        """Return the sorted partitions of the table, or of the commit with ``label``, using only metadata."""
        manifest = (
            _get_written_partitions(self._labelled(label))
            if label
            else self._notes()["contents"]
        )
        return sorted({name for names in manifest.values() for name in names})

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(REPLACE, self._conform(df), label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to the table, keeping any existing rows with the same key."""
        return self._write(APPEND, self._conform(df), label)

    def upsert(self, df: DataFrame, withdraw: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with a matching key.

        Existing rows for the keys in ``withdraw`` are deleted even if ``df`` has no replacement for them.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        changes_df = self._conform(df)
        if withdraw is not None:
            tombstones_df = withdraw.select(*self.key, F.lit(True).alias("withdrawn"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(UPSERT, changes_df)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally limited to ``partitions``. Later writes don't affect it."""
        return self._merged(partitions)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must be a subset of the table key."""
        return self._merged(
            None, lambda df: df.join(keys_df, keys_df.columns, "left_semi")
        )

    def read_touched(
        self,
        affected_df: DataFrame,
        period: Callable[[str], Column] = hour_start,
        exact: bool = True,
    ) -> DataFrame:
        """Return the rows for the given meters and periods. A period must be no longer than a partition.

        ``affected_df`` has two columns, the meter ID and the ``period`` start, and is evaluated more than once. Other
        partitions are pruned before file listing, and row groups outside the meter ID range are skipped. If ``exact``
        is False, the result may include other complete periods when filtering them out would need a full shuffle.
        """
        affected_df = affected_df.toDF("meter_id", self.time_column)
        pruning_aggs = (
            F.collect_set(self.partition.cast("string")),
            F.min("meter_id"),
            F.max("meter_id"),
        )
        partitions, min_id, max_id, n_periods = affected_df.agg(
            *pruning_aggs, F.count("*")
        ).first()
        keys_df = affected_df.toDF("meter_id", "period")

        def filter_to_periods(df: DataFrame) -> DataFrame:
            pruned_df = df.filter(
                F.col(_PARTITION_COLUMN).isin(partitions)
                & F.col("meter_id").between(min_id, max_id)
            )
            if not exact and n_periods > _MAX_BROADCAST_PERIODS:
                return pruned_df
            return pruned_df.withColumn("period", period(self.time_column)).join(
                keys_df, keys_df.columns, "left_semi"
            )

        return self._merged(partitions, filter_to_periods)

    def compact(self, threshold: int = 1) -> None:
        """Rewrite partitions that span more than ``threshold`` commits, so they can be read without merging."""
        commit_counts = Counter(
            name for names in self._notes()["contents"].values() for name in names
        )
        if to_compact := {
            name for name, count in commit_counts.items() if count > threshold
        }:
            self._commit(COMPACT, self.read(to_compact), superseded=to_compact)

    def superseded_paths(self) -> list[str]:
        """Return the unreferenced directories for a retention job to delete; the table never deletes files itself.

        The latest labelled commit is always excluded, because a restarted stream rereads it.
        """
        latest_commit = get_latest_commit(self.folder)
        if not (latest_commit and latest_commit.notes):
            return []
        manifest, stale_paths = latest_commit.notes["contents"], []
        for name in self.folder.children():
            if (
                not "commit=" < name < latest_commit.name
                or name == latest_commit.notes["labelled"]
            ):
                continue
            if name in manifest:
                partitions = _list_partitions(self.folder / name)
                stale_paths += [
                    _partition_path(name, part)
                    for part in partitions
                    if part not in manifest[name]
                ]
            else:
                stale_paths.append(name)
        return [(self.folder / path).path for path in stale_paths]

    def _notes(self) -> dict:
        latest_commit = get_latest_commit(self.folder)
        return (
            latest_commit.notes
            if latest_commit
            else {"contents": {}, "replaced": "", "labelled": None}
        )

    def _labelled(self, label: str | None) -> Commit | None:
        existing_commit = find_commit_by_label(self.folder, label)
        return (
            existing_commit
            if existing_commit and existing_commit.name >= self._notes()["replaced"]
            else None
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        missing_cols = [name for name in self.schema.names if name not in df.columns]
        if missing_required := [
            name for name in missing_cols if name not in self.optional
        ]:
            raise ValueError(
                f"rows for {self.folder.path} lack the columns {missing_required}"
            )
        return df.withColumns(dict.fromkeys(missing_cols, F.lit(None))).to(
            self.schema.toNullable()
        )

    def _write(self, kind: str, df: DataFrame, label: str | None = None) -> DataFrame:
        table_commit = self._labelled(label) or self._commit(kind, df, label)
        if self.max_commits and kind != REPLACE:
            self.compact(self.max_commits)
        return self._visible(self._scan(_get_written_partitions(table_commit)))

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        label: str | None = None,
        superseded: Collection[str] = (),
    ) -> Commit:
        def write_commit(path: str) -> dict:
            commit_name = path.rpartition("/")[2]
            metadata = self._notes()
            manifest = (
                {}
                if kind == REPLACE
                else _filter_manifest(
                    metadata["contents"], lambda part: part not in superseded
                )
            )
            new_partitions = self._write_files(df, path)
            return {
                "contents": (
                    {**manifest, commit_name: new_partitions}
                    if new_partitions
                    else manifest
                ),
                "replaced": commit_name if kind == REPLACE else metadata["replaced"],
                "labelled": commit_name if label else metadata["labelled"],
            }

        return commit(self.folder, kind, label, write_commit)

    def _write_files(self, df: DataFrame, path: str) -> list[str]:
        if self.partition is None:
            df.write.parquet(path)
            return [_UNPARTITIONED]
        # Rebalance to write one file per small partition and split large ones, instead of tiny files from every task.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        sort_cols = ["meter_id", self.time_column] if self.time_column else []
        with session_defaults(
            df.sparkSession, SMALL_TASK_SETTINGS | _PARTITIONED_WRITE_SETTINGS
        ):
            rebalanced_df.sortWithinPartitions(
                _PARTITION_COLUMN, *sort_cols
            ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return _list_partitions(Folder(self.folder.spark, path))

    def _scan(self, contents: Manifest) -> DataFrame:
        read_schema = build_schema(
            self.schema,
            withdrawn=BooleanType(),
            commit=STRING,
            **{_PARTITION_COLUMN: STRING},
        )
        paths = [
            (self.folder / _partition_path(name, part)).path
            for name, parts in contents.items()
            for part in parts
        ]
        spark = self.folder.spark
        if not paths:
            return create_local_df(spark, [], read_schema)
        with session_defaults(spark, get_file_listing_settings(spark)):
            return (
                spark.read.schema(read_schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("withdrawn").isNull()).select(*self.schema.names)

    def _merged(
        self,
        partitions: Collection[str] | None,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge commits on read, dropping rows whose key was upserted by a later commit."""
        requested = None if partitions is None else set(partitions)
        manifest = _filter_manifest(
            self._notes()["contents"],
            lambda part: requested is None or part in requested,
        )
        df = filter_fn(self._scan(manifest))
        if upserts := {
            name: parts
            for name, parts in list(manifest.items())[1:]
            if name.split("-")[1] == UPSERT
        }:
            key_condition = " AND ".join(
                f"stored.{name} <=> later.{name}" for name in self.key
            )
            is_replaced = F.expr(f"{key_condition} AND stored.commit < later.commit")
            df = df.alias("stored").join(
                filter_fn(self._scan(upserts)).alias("later"), is_replaced, "left_anti"
            )
        return self._visible(df)


def _partition_path(commit_name: str, partition: str) -> str:
    return (
        commit_name
        if partition == _UNPARTITIONED
        else f"{commit_name}/{_PARTITION_COLUMN}={partition}"
    )


def _list_partitions(folder: Folder) -> list[str]:
    return [
        name.removeprefix(f"{_PARTITION_COLUMN}=")
        for name in folder.children()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]


def _filter_manifest(contents: Manifest, predicate: Callable[[str], bool]) -> Manifest:
    filtered = {
        name: list(filter(predicate, partitions))
        for name, partitions in contents.items()
    }
    return {name: partitions for name, partitions in filtered.items() if partitions}


def _get_written_partitions(table_commit: Commit | None) -> Manifest:
    return (
        {table_commit.name: table_commit.notes["contents"].get(table_commit.name, [])}
        if table_commit and table_commit.notes
        else {}
    )
