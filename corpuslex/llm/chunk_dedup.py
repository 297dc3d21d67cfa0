"""Exact duplicates by content-defined chunks.

A text is cut where its own content says so, which leaves equal passages of
different documents with equal chunks.  Chunk texts are moved once, to verify
that no identifier stands for two different chunks.  From then on a document
is its recipe, the ordered list of its chunks' identifiers, and equal texts
are found by comparing these short lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.llm.text import WHITESPACE_CLASS
from corpuslex.sources.tables import materialize, read_table

# Last bytes of one in eight characters beyond ASCII: those whose number leaves 3 when divided by 8.
_EIGHTH = r"[\x83\x8B\x93\x9B\xA3\xAB\xB3\xBB]"
#: Chunks of a text's UTF-8 bytes.  One ends after a word that ends in one of four letters,
#: before one that starts with one of three.  In other scripts it ends between two characters whose
#: last bytes are among an eighth of all.  It has 64 to 4,096 bytes; what has no such place is cut at 4,096.
CHUNK = rf"(?s).{{64,4094}}?(?:[sdte] (?=[abcABC].{{0,3}}[nr])|{_EIGHTH}(?=[\xC2-\xF4][\x80-\xBF]{{0,2}}{_EIGHTH}(?![\x80-\xBF])))|.{{1,4096}}"


def normalised(text: str) -> F.Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[{WHITESPACE_CLASS}]+", " ")


def _chunks(text: F.Column) -> F.Column:
    """The chunks of a text, with each of its bytes as one character."""
    return F.regexp_extract_all(F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(CHUNK), F.lit(0))


def _identifier(chunk: F.Column, seed: int, bits: int) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), chunk), 64 - bits) if bits < 64 else F.xxhash64(F.lit(seed), chunk)


def verified_seed(texts: DataFrame, column: str, bits: int = 64) -> int:
    """The first hash seed under which every chunk identifier of the texts stands for one chunk text.

    Copies of a chunk are folded before they are moved.
    """
    seed = 0
    while True:
        chunks = texts.select(F.explode(_chunks(F.col(column))).alias("chunk"))
        distinct = chunks.select(_identifier(F.col("chunk"), seed, bits).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed
        seed += 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are after each run of white space becomes one
    space; null counts as empty, and all empty texts form one group.  The row
    with the smallest id stays (a null id only if the group has no other); of
    repeated rows with that id, one stays.  Identifiers use ``bits`` bits.  An empty
    table gives an empty result; further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("body"))
    seed = verified_seed(texts, "body", bits)
    recipe = F.transform(_chunks(F.col("body")), lambda c: _identifier(c, seed, bits))
    recipes = materialize(
        texts.select(
            "id", F.monotonically_increasing_id().alias("row"), F.sha2("body", 256).alias("text_sha256"),
            recipe.alias("recipe"),
        ),
        "recipes",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    groups = materialize(recipes.groupBy("recipe").agg(first, F.count(F.lit(1)).alias("group_size")), "recipe-groups")
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns, as ``exact_duplicates`` decides."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.struct(F.col(id_col).alias("id"), F.col("text_sha256").alias("sha")).alias("__key")
    )
    key = F.struct(F.col(id_col).alias("id"), F.sha2(normalised(text_col), 256).alias("sha"))
    staying = docs.withColumn("__key", key).join(materialize(kept, "kept"), "__key", "left_semi")
    return staying.dropDuplicates(["__key"]).drop("__key")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
