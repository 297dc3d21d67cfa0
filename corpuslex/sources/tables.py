"""Reading the corpus tables and choosing working folders.

Tables are Parquet, one folder or file per table under a data directory.
Column pruning and filters reach the Parquet scan through Catalyst, so the
helpers here only name the table and, for tiny inputs, spread the rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data directory, e.g. ``source_files``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give small inputs at least one partition per core.

    A table stored as one row group is scanned by one task, and lexing is
    CPU-bound, so such an input is spread round-robin over the cluster.  Large
    inputs already scan as many partitions and are left alone: no shuffle of
    raw bytes is added where the scan already gives enough parallelism.
    """
    target = spark_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spark_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and exports
    below it.  The setting must name storage that every executor sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "visible to every executor"
        )
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "corpuslex", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Cuts the lineage, so a lost executor costs a read instead of a recomputation,
    and gives later joins a known size.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
