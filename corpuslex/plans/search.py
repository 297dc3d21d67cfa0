"""Searching the snapshot for pieces of code, whatever their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslex.operators.search import search_tokens, write_token_index
from corpuslex.plans.snapshot import source_files
from corpuslex.sources.tables import fresh_folder, read_table

PHRASE = "while ( x"


def token_sequence_search(spark: SparkSession, data_dir: str, phrase: str = PHRASE, index: str | None = None) -> DataFrame:
    """Every place in the snapshot where the tokens of ``phrase`` follow each other.

    ``index`` names an index that ``write_token_index`` wrote for the snapshot's
    ``file_id``; without it a new one is written first.
    """
    if index is None:
        index = fresh_folder(spark, "token_index")
        write_token_index(source_files(spark, data_dir, "file_id", "content"), index, "file_id", "content")
    files = read_table(spark, data_dir, "source_files").select("file_id", "repo_id", "path")
    found = search_tokens(spark, index, phrase, "file_id")
    return files.join(found, "file_id").select("file_id", "repo_id", "path", *found.columns[1:])
