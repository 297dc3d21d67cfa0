"""Report export for the file snapshot: each file's listing and summary block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslex.operators.report import render_report, write_report
from corpuslex.plans.snapshot import source_files


def token_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report of every snapshot file (doc_id = file_id) as gzipped text; returns the lines written."""
    files = source_files(spark, data_dir, "file_id", "content").withColumnRenamed("file_id", "doc_id")
    return write_report(render_report(files, "doc_id", "content"), out_dir, compression="gzip")
