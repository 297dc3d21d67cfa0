"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """Up to ``most`` (id, label) rows of every label, chosen by a hash of the id.

    Rows with a null id or label are left out, repeated rows count once.  Spark
    cuts each partition to ``most`` rows per label before anything is moved.
    """
    known = rows.select(id_col, label_col).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).distinct()
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(F.lit("sample"), F.col(id_col)), id_col)
    return known.withColumn("__nth", F.row_number().over(order)).where(F.col("__nth") <= most).drop("__nth")


def with_text(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The chosen rows with their documents' texts.  ``chosen`` is bounded, so it is broadcast."""
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)


def held_out(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds == fold, F.lit(False))
