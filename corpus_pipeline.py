"""From raw documents to token pieces: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next stage.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslex.llm import chosen_path, chunk_dedup, entropy_mix, quality_rules, unigram_pieces
from corpuslex.sources.tables import materialize, read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, quality_rules.train(docs, read_table(spark, data_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return chunk_dedup.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return chosen_path.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in as many copies as their source's target weight asks for."""
    return entropy_mix.repeat_by_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' SentencePiece ids, checked by decoding them."""
    return unigram_pieces.encode_documents(docs, unigram_pieces.Vocabulary.read(unigram_pieces.model_path()))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", exact_dedup),
    ("near duplicates", near_dedup),
    ("source mix", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
