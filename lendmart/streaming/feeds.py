"""Parquet file sources written by an upstream system, and helpers for starting streaming queries on them."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendmart.functions.periods import local_time_literal

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is kept on disk, since it grows with the number of loans.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class FileFeed:
    """A folder of incoming Parquet files that share a declared schema.

    Attributes:
        max_bytes_per_batch: Micro-batch size limit, which may split a single delivery. ``None`` disables it.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    max_bytes_per_batch: int | None = 64 << 30

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame, oldest files first."""
        reader = self.spark.readStream.schema(self.schema)
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the feed."""
        df.select(self.schema.names).write.mode("append").parquet(self.folder)


def build_arrival_filters(df: DataFrame, num_batches: int) -> list[Column]:
    """Build ``recorded_at`` filters that split any DataFrame into ``num_batches`` batches in arrival order."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        percentiles
        and df.agg(F.percentile_approx("recorded_at", percentiles, 100)).first()[0]
    )
    cutoff_filters = [
        F.col("recorded_at") < local_time_literal(cutoff) for cutoff in cutoffs or ()
    ]
    bounds = [F.lit(False), *cutoff_filters, F.lit(True)]
    return [
        ~before_start & before_end
        for before_start, before_end in itertools.pairwise(bounds)
    ]


def start_stream(
    df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch and checkpoints under ``folder``.

    With a trigger ``interval`` such as '5 minutes', the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """
    writer = (
        df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _STREAM_START_LOCK, _state_store_defaults(df.sparkSession):
        return writer.start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them on startup."""
    # State partitions are not coalesced at run time, so match the partition count to the core count.
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) in (None, _ROCKSDB_PROVIDER):
        defaults |= _ROCKSDB_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
