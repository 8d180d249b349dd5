"""Parquet tables that are loaded by overwriting whole partitions.

Every replacement is a dynamic partition overwrite: tasks write to a staging directory, and Spark commits
the new partitions only after all tasks have succeeded. A crash during that commit can leave partitions
missing, so the rows needed for recovery are first saved alongside the table data, and the next write
restores them. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.functions.periods import is_valid_period, to_period
from lendmart.operators.columns import (
    MissingColumnsError,
    enforce_schema,
    require_value,
)
from lendmart.schemas import TABLES
from lendmart.session import create_local_df, make_scratch_path
from lendmart.sources.folders import Folder, read_footer_columns
from lendmart.sources.slices import PARTITION_SCHEMA, Slice, filter_by_slices

log = logging.getLogger(__name__)

# Recovery marker files: partitions that did not exist, the save is complete, and the saved rows are no longer needed.
_ABSENT = "_ABSENT"
_SAVED = "_SAVED"
_APPLIED = "_APPLIED"
# A partition up to this size is backed up by copying its files, without launching a Spark job.
_DIRECT_COPY_BYTES = 4 << 20


def read_table(
    spark: SparkSession, folder: str, name: str, *slices: Slice, verify: bool = True
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, optionally filtered by ``slices``.

    Columns missing from the files raise ``MissingColumnsError`` instead of being read as nulls.
    With ``verify=False`` they are dropped, so only the jobs that need them fail.
    """
    path = f"{folder}/{name}.parquet"
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(path)
    stored_columns = read_footer_columns(df) or schema.names
    if not set(schema.names) <= set(stored_columns):
        # Schema inference also discovers partition columns.
        stored_columns = [column.lower() for column in spark.read.parquet(path).columns]
    missing_columns = [
        column for column in schema.names if column not in stored_columns
    ]
    if missing_columns and verify:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_columns)}")
    if partition_fields := [
        field for field in PARTITION_SCHEMA if field.name in stored_columns
    ]:
        df = spark.read.schema(StructType(schema.fields + partition_fields)).parquet(
            path
        )
    columns_to_drop = [
        column
        for column in df.columns
        if column in missing_columns or column not in schema.names
    ]
    return (
        filter_by_slices(df, slices).drop(*columns_to_drop)
        if columns_to_drop
        else filter_by_slices(df, slices)
    )


@dataclass(frozen=True)
class PartitionSpec:
    """The partitioning scheme of a table.

    Attributes:
        folder: Name of the partition column.
        derive: Computes the partition column if it is not part of the table's schema.
        stands_for: The table column that a derived partition column corresponds to.
        small: Whether a partition is always small enough for one task.
    """

    folder: str
    derive: Callable[[], Column] | None = None
    stands_for: str | None = None
    small: bool = False


SINGLE_PARTITION = PartitionSpec("part", lambda: F.lit("all"))
BY_GRANT_MONTH = PartitionSpec("grant_month", lambda: to_period("granted_at"))
# A daily mart partition has one row per branch.
BY_DAY = PartitionSpec("business_date", small=True)
# Not every string round-trips as a directory name, so malformed periods share one partition, and the
# period column is kept in the data files.
BY_MONTH = PartitionSpec(
    "month",
    lambda: F.when(is_valid_period("period"), F.col("period")).otherwise("other"),
    "period",
)


class ParquetTable:
    """A partitioned Parquet table at ``path``. Reads return an empty DataFrame until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec = SINGLE_PARTITION,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self._root = Folder(spark, path)
        self._rewrites = self._root / "_rewrites"
        self.path = self._root.path
        self.name = self.path.rpartition("/")[2]
        self.slice_column = layout.stands_for or layout.folder

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        layout: PartitionSpec = SINGLE_PARTITION,
    ) -> ParquetTable:
        """Return a new, empty table in the cluster's shared scratch directory."""
        return cls(spark, f"{make_scratch_path(spark, 'table')}/{name}", schema, layout)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.layout.folder}="
        return [name.removeprefix(prefix) for name in self._root.names(f"{prefix}*")]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        partitions_df = (
            self._filed(df).select(F.col(self.layout.folder).cast("string")).distinct()
        )
        return sorted(value for (value,) in partitions_df.collect())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the full table, or only the given partitions without listing files in the others."""
        if partitions is None:
            paths = [self.path] if self._root.exists() else []
        else:
            paths = self._stored_paths(partitions)
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        self.recover()
        return self._write(self._arranged(df), self.path, "append")

    def replace_slice(self, df: DataFrame, value: object) -> int:
        """Overwrite the slice ``value`` with ``df``. The write fails if any row belongs to another slice."""
        self.recover()
        validated_df = require_value(
            enforce_schema(df, self.schema), self.slice_column, value
        )
        return self._replace(self._filed(validated_df), [str(value)])

    def replace_slices(self, df: DataFrame) -> int:
        """Overwrite every partition present in ``df``. This evaluates ``df`` twice."""
        self.recover()
        return self._replace(
            self._arranged(df, gather=True),
            self.partitions_of(enforce_schema(df, self.schema)),
        )

    def replace_all(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        gather: bool = False,
    ) -> int:
        """Overwrite the full table, or the given partitions, with ``df``.

        Partitions that receive no rows are truncated last, so a failed job leaves the old data intact. There
        is no backup for crash recovery, so use this only for data that a rerun or replayed batch recomputes.
        Set ``gather`` if each task holds rows for many partitions, to avoid one file per task per partition.
        """
        self.recover()
        target_partitions = set(
            self.partitions() if partitions is None else map(str, partitions)
        )
        observation = Observation()
        partition_values = F.collect_set(
            F.col(self.layout.folder).cast("string")
        ).alias("folders")
        rows_written = self._write(
            self._arranged(df, gather).observe(observation, partition_values),
            self.path,
            "overwrite",
        )
        self.clear(target_partitions - set(observation.get["folders"]))
        return rows_written

    def clear(self, partitions: Iterable[object]) -> None:
        """Truncate the given partitions, skipping any that do not exist."""
        for path in self._stored_paths(partitions):
            empty_df = create_local_df(self.spark, [], self.schema).drop(
                self.layout.folder
            )
            empty_df.write.mode("overwrite").parquet(path)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[object] | None = None,
    ) -> int:
        """Rewrite the table, or the given partitions, by applying ``transform`` to the existing rows.

        ``transform`` must leave at least one row in each partition. Its output cannot be recomputed after
        a crash during the commit, so it is first staged alongside the table data. The next write detects
        any staged output that was never applied and completes the rewrite.
        """
        self.recover()
        existing_partitions = (
            self.partitions() if partitions is None else self._stored(partitions)
        )
        transformed_df = self._arranged(
            transform(self.read(existing_partitions)), gather=True
        )
        if not existing_partitions:
            return self._write(transformed_df, self.path, "overwrite")
        with self._rewrites.working_folder() as recovery_dir:
            self._write(transformed_df, recovery_dir.path, "append")
            recovery_dir.mark("_SAVED")
            return self._swap_in(recovery_dir)

    def recover(self) -> None:
        """Roll back an interrupted replacement or complete an interrupted rewrite. Runs before every write.

        The applied marker is written last, so an interrupted recovery is retried.
        """
        for name in self._rewrites.names():
            recovery_dir = self._rewrites / name
            if (recovery_dir / _SAVED).exists() and not (
                recovery_dir / _APPLIED
            ).exists():
                log.warning(
                    "Recovered %d rows of %s after an unfinished write",
                    self._swap_in(recovery_dir),
                    self.name,
                )

    def _replace(self, df: DataFrame, partitions: list[str]) -> int:
        """Overwrite the partitions, keeping a backup until the write is committed."""
        with self._rewrites.working_folder() as recovery_dir:
            self._save(partitions, recovery_dir)
            try:
                rows_written = self._write(df, self.path, "overwrite")
            except Exception as error:
                write_error = error
                self._swap_in(recovery_dir)
            else:
                self._commit(recovery_dir)
                return rows_written
        raise write_error

    def _save(self, partitions: list[str], recovery_dir: Folder) -> None:
        existing_partitions = self._stored(partitions)
        if absent_partitions := set(partitions) - set(existing_partitions):
            recovery_dir.mark(_ABSENT, "\n".join(absent_partitions))
        dir_names = list(map(self._folder_name, existing_partitions))
        if len(dir_names) == 1 and (
            self.layout.small
            or (self._root / dir_names[0]).size() <= _DIRECT_COPY_BYTES
        ):
            (self._root / dir_names[0]).copy_to(recovery_dir / dir_names[0])
        elif existing_partitions:
            self._write(
                self._filed(self.read(existing_partitions)), recovery_dir.path, "append"
            )
        recovery_dir.mark(_SAVED)

    def _commit(self, recovery_dir: Folder) -> None:
        recovery_dir.mark(_APPLIED)

    def _swap_in(self, recovery_dir: Folder) -> int:
        df = (
            self.spark.read.schema(self.schema)
            .parquet(recovery_dir.path)
            .select(self.schema.names)
        )
        rows_written = self._write(self._filed(df), self.path, "overwrite")
        self.clear(recovery_dir.read_mark(_ABSENT).splitlines())
        recovery_dir.mark(_APPLIED)
        return rows_written

    def _folder_name(self, partition: str) -> str:
        return f"{self.layout.folder}={partition}"

    def _stored(self, partitions: Iterable[object]) -> list[str]:
        """Return the subset of ``partitions`` that exist. Values are dates, months or numbers, so they are glob-safe."""
        glob_values = ",".join(sorted(map(str, partitions)))
        dir_names = (
            self._root.names(self._folder_name(f"{{{glob_values}}}"))
            if glob_values
            else []
        )
        return [name.partition("=")[2] for name in dir_names]

    def _stored_paths(self, partitions: Iterable[object]) -> list[str]:
        return [
            f"{self.path}/{self._folder_name(value)}"
            for value in self._stored(partitions)
        ]

    def _filed(self, df: DataFrame) -> DataFrame:
        derive = self.layout.derive
        return df.withColumn(self.layout.folder, derive()) if derive else df

    def _arranged(self, df: DataFrame, gather: bool = False) -> DataFrame:
        """Enforce the schema and prepare ``df`` for a multi-partition write.

        Plain copies are written by the tasks that read them. After a shuffle, every task holds rows for
        all partitions, which would produce many small files; ``gather`` rebalances by the partition column.
        """
        output_df = self._filed(enforce_schema(df, self.schema))
        if self.layout.small:
            return output_df.repartition(
                self.spark.sparkContext.defaultParallelism, self.layout.folder
            )
        if gather and self.layout is not SINGLE_PARTITION:
            return output_df.hint("rebalance", self.layout.folder)
        return output_df

    def _write(self, df: DataFrame, path: str, mode: str) -> int:
        observation = Observation()
        (
            df.observe(observation, F.count("*").alias("rows"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .partitionBy(self.layout.folder)
            .parquet(path)
        )
        return observation.get["rows"]
