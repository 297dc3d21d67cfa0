"""A stored index of all tokens that answers searches for pieces of code.

The index holds a row per token: a key for the token, one for the token after
it, and the places of both.  It lies in buckets by key, and in order of the keys
within them.  A search for several tokens looks up each pair of neighbours,
which is far rarer than a lone parenthesis, and finds the places where all
pairs of the phrase follow each other.  The files are not lexed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from corpuslex.operators.tokens import tokenize

#: Folders that the index is dealt to by token; a search reads those of its own tokens.
BUCKETS = 64
#: Tasks that may write one bucket together, as a token such as ``;`` can be a tenth of all.
BUCKET_TASKS = 64
PLACES = ("position", "line_no", "col_no", "next_line", "next_col")
_KEYS = ("token", "next_token")


def token_key(token_type: F.Column, lexeme_bytes: F.Column, byte_len: F.Column) -> F.Column:
    """Equal for tokens of the same class, length and kept bytes."""
    return F.when(token_type.isNotNull(), F.xxhash64(token_type, lexeme_bytes, byte_len))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the tokens of each document and give each the one after it.

    Rows are (id, line, column, token) in scan order; a null token ends a
    document.  A batch's last row waits for the next batch.
    """
    held, position = None, 0
    for batch in batches:
        batch = batch if held is None else pa.concat_batches([held, batch])
        n = batch.num_rows
        if n < 2:
            held = batch
            continue
        is_end = batch.column(3).is_null().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(is_end) + 1])
        document = np.cumsum(is_end) - is_end
        positions = np.arange(n) - starts[document] + np.where(document == 0, position, 0)
        ids, lines, columns, tokens = batch.columns
        absent = is_end[1:]
        following = [pa.array(c[1:].to_numpy(zero_copy_only=False), pa.int64(), mask=absent) for c in (lines, columns)]
        rows = pa.RecordBatch.from_arrays(
            [ids[:-1], tokens[:-1], tokens[1:], pa.array(positions[:-1]), lines[:-1], columns[:-1], *following],
            [batch.schema.names[0], *_KEYS, *PLACES],
        )
        yield rows.filter(pa.array(~is_end[:-1]))
        held, position = batch.slice(n - 1), int(positions[-1])


def _bucket(token: F.Column) -> F.Column:
    return F.pmod(token, F.lit(BUCKETS)).cast("int")


def write_token_index(corpus: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index the tokens of every document below ``path``, which must not hold an index yet.

    Documents without tokens leave no rows.
    """
    tokens = tokenize(corpus, id_col, text_col, end_rows=True).select(
        id_col, "line_no", F.coalesce("col_no", F.lit(0)).alias("col_no"),
        token_key(F.col("token_type"), F.col("lexeme_bytes"), F.col("byte_len")).alias("token"),
    )
    schema = StructType([corpus.schema[id_col]])
    for name in (*_KEYS, *PLACES):
        schema = schema.add(name, LongType())
    rows = tokens.mapInArrow(_with_next, schema).withColumn("bucket", _bucket(F.col("token")))
    dealt = rows.repartition("bucket", F.pmod(F.hash(id_col), F.lit(BUCKET_TASKS)))
    dealt.sortWithinPartitions("bucket", *_KEYS).write.partitionBy("bucket").parquet(path)


def phrase_keys(spark: SparkSession, phrase: str | bytes) -> list[int]:
    """The keys of a phrase's tokens, in order."""
    data = phrase.encode() if isinstance(phrase, str) else phrase
    tokens = tokenize(spark.createDataFrame([(0, bytearray(data))], "doc_id int, text binary"))
    key = token_key(F.col("token_type"), F.col("lexeme_bytes"), F.col("byte_len")).alias("key")
    return [r.key for r in tokens.orderBy("line_no", "col_no").select(key).collect()]


def search_tokens(spark: SparkSession, path: str, phrase: str | bytes, id_col: str = "doc_id") -> DataFrame:
    """(id, line_no, col_no, last_line, last_col) of every place where the phrase's tokens follow each other.

    White space does not matter, neither in the phrase nor in the documents.
    Overlapping places all count.  A phrase without tokens is an error.
    """
    keys = phrase_keys(spark, phrase)
    if not keys:
        raise ValueError("the phrase has no token")
    index = spark.read.parquet(path)
    if len(keys) == 1:
        found = index.where((F.col("bucket") == keys[0] % BUCKETS) & (F.col("token") == keys[0]))
        return found.select(id_col, "line_no", "col_no", F.col("line_no").alias("last_line"), F.col("col_no").alias("last_col"))
    places: dict[tuple[int, int], list[int]] = {}
    for place, pair in enumerate(zip(keys, keys[1:], strict=False)):
        places.setdefault(pair, []).append(place)
    wanted = spark.createDataFrame(
        [(*pair, at) for pair, at in places.items()], "token bigint, next_token bigint, places array<int>"
    )
    # Literal filters choose the folders and the row groups; the small table then tells pairs apart.
    read = index.where(
        F.col("bucket").isin({a % BUCKETS for a, _ in places})
        & F.col("token").isin({a for a, _ in places}) & F.col("next_token").isin({b for _, b in places})
    )
    pairs = read.join(F.broadcast(wanted), list(_KEYS)).select("*", F.explode("places").alias("place"))
    last = F.col("place") == len(keys) - 2
    return (
        pairs.groupBy(id_col, (F.col("position") - F.col("place")).alias("start"))
        .agg(
            F.count(F.lit(1)).alias("matched"),
            *[F.max(F.when(F.col("place") == 0, F.col(c))).alias(c) for c in ("line_no", "col_no")],
            F.max(F.when(last, F.col("next_line"))).alias("last_line"),
            F.max(F.when(last, F.col("next_col"))).alias("last_col"),
        )
        .where(F.col("matched") == len(keys) - 1)
        .select(id_col, "line_no", "col_no", "last_line", "last_col")
    )
