"""Streaming readers for the feed tables, with their fixed schemas.

Streams read Parquet files as they land in a folder, oldest first, a bounded
number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("repo_id", LongType()),
        StructField("path", StringType()),
        StructField("op", StringType()),
        StructField("lsn", LongType()),
        StructField("content", BinaryType()),
        StructField("author", StringType()),
        StructField("committed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

SNIPPET_SCHEMA = StructType(
    [
        StructField("snippet_id", LongType()),
        StructField("client", StringType()),
        StructField("lang_hint", StringType()),
        StructField("text", StringType()),
        StructField("submitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 8) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def change_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    return parquet_stream(spark, folder, CHANGE_SCHEMA, files_per_batch)


def snippet_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    return parquet_stream(spark, folder, SNIPPET_SCHEMA, files_per_batch)
