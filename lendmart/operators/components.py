"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). No step
increases the edge count or collects a node's adjacency list, and long chains shrink geometrically.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendmart.operators.joins import build_lookup_table
from lendmart.session import materialise, get_shared_dir
from lendmart.sources.folders import Folder


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return build_lookup_table(edges_df, ["high"], F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return edges_df.join(min_neighbours_df, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    should_rewire = F.col("low") != F.col("least")
    return edges_df.join(_min_neighbours(edges_df), "high").select(
        F.when(should_rewire, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | should_rewire).alias("moved"),
    )


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    Each step's edges are written to Parquet in the shared folder. A checkpoint would also truncate the
    lineage, but it retains the size estimate, which these joins raise to the fourth power in every step.
    """
    spark = df.sparkSession
    endpoints = F.greatest(src_column, dst_column).alias("high"), F.least(
        src_column, dst_column
    ).alias("low")
    edges_df = df.where(F.col(src_column) != F.col(dst_column)).select(
        *endpoints, F.lit(True).alias("moved")
    )
    with Folder(spark, get_shared_dir(spark)).working_folder() as work_dir:
        for step in itertools.count():
            path, observation = f"{work_dir.path}/{step}", Observation()
            deduplicated_df = edges_df.groupBy("high", "low").agg(
                F.max("moved").alias("moved")
            )
            deduplicated_df.observe(
                observation, F.count_if("moved").alias("moved")
            ).write.parquet(path)
            staged_df = (
                spark.read.schema(deduplicated_df.schema).parquet(path).drop("moved")
            )
            if not observation.get["moved"]:
                return materialise(staged_df.toDF("node", "root"))
            edges_df = _small_star(_large_star(staged_df))
