"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.session import materialise, get_shared_dir
from lendmart.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def null_safe_group_key(column: Column | str) -> Column:
    """Encode a column as a non-null string, so nulls group and join like any other value."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def row_key() -> Column:
    """Build a document key from id and text hashes, so ids may be null or duplicated. Identical rows share a key."""
    return F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("version")
    )


def join_document_results(
    documents: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results_df`` as the struct ``output_col``, matching its unique ``key`` to :func:`row_key`."""
    join_key = temp_column_name()
    nested_df = results_df.select(
        F.col("key").alias(join_key),
        F.struct(*results_df.drop("key").columns).alias(output_col),
    )
    return (
        documents.withColumn(join_key, row_key())
        .join(nested_df, join_key, "left")
        .drop(join_key)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, evaluating it once regardless of downstream filters."""
    temp_col = temp_column_name()
    nested_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the arguments, so it is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / float(
        1 << 52
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    weight_col: str,
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows. ``group_cols`` must be non-null.

    Rows are range-partitioned evenly, so each task sums either one partition or one subtotal per
    partition, regardless of group size.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        column: str,
        partition_by: Sequence[Column | str],
        order_by: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    partition_keys = [*group_cols, "_range"]
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(weight_col).alias("_total")
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        sum_preceding("_total", group_cols, ["_range"]).alias("_offset"),
    )
    running_total = F.col("_offset") + sum_preceding(
        weight_col, partition_keys, order_cols
    )
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, running_total.alias("before")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame to Parquet in the shared folder until the context exits.

    Checkpoints survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    with Folder(spark, get_shared_dir(spark)).working_folder() as folder:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{uuid.uuid4().hex}"
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                df.write.parquet(path, compression="zstd")
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, this passes thousands of small groups in one call. The caller is
    responsible for bounding group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[-1][key][-1].as_py() != keys[0]
            ):
                yield func(
                    pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield func(pa.concat_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
