"""Expand documents into token rows.

Two shapes are offered:

``tokenize``
    The full token table: one row per token with its 0-based line and byte
    column, class, kept lexeme (text and bytes), full byte length and the
    truncation flag.  Lines come from ``posexplode(split(view, LF))``; within a
    line the pieces tile the text, and each piece is followed by
    ``length - 1`` null slots so that ``posexplode`` yields byte columns
    directly.  The plan is one narrow stage: scan, generate, project, filter,
    with no exchange and no Python.

``token_sequence``
    A cheaper form without positions: one row per token with its ordinal in
    the document.  It suits counting queries and anything that only needs
    scan order (pairs of consecutive tokens).

Both take the document id column(s), the content column (BINARY, or STRING
read as UTF-8 bytes) and optional metadata columns to carry through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from corpuslex.functions import grammar as G

#: Stands for the end of a document; no token holds a line feed.
END = "\n"
TOKEN_COLUMNS = ("line_no", "col_no", "token_type", "lexeme", "lexeme_bytes", "byte_len", "truncated")


def as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def content_view(corpus: DataFrame, text_col: str) -> Column:
    """Byte view of a BINARY column, or of a STRING column's UTF-8 bytes."""
    if isinstance(corpus.schema[text_col].dataType, BinaryType):
        return G.byte_view(F.col(text_col))
    return G.utf8_byte_view(F.col(text_col))


def _padded_line(line: Column) -> Column:
    """One array slot per byte of the line: a token at its first byte, nulls elsewhere."""
    null_str = F.lit(None).cast("string")

    def slots(p: Column) -> Column:
        blank = F.substring(p, 1, 1).isin(" ", "\t", "\r")
        return F.when(blank, F.array_repeat(null_str, F.length(p))).otherwise(
            F.concat(F.array(p), F.array_repeat(null_str, F.length(p) - 1))
        )

    return F.flatten(F.transform(G.line_pieces(line), slots))


def token_columns(piece: Column) -> list[Column]:
    """Class, kept lexeme, kept bytes, full length and cut flag of a piece."""
    kept = G.kept_bytes(piece)
    byte_len = F.length(piece).cast("bigint")
    return [
        F.when(piece.isNotNull(), G.classify(piece)).alias("token_type"),
        G.render_utf8(kept).alias("lexeme"),
        kept.alias("lexeme_bytes"),
        byte_len.alias("byte_len"),
        (byte_len > G.MAX_TOKEN_LEN).alias("truncated"),
    ]


def tokenize(
    corpus: DataFrame,
    id_col: str | Sequence[str] = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    with_piece: bool = False,
    end_rows: bool = False,
) -> DataFrame:
    """One row per token of every document, keyed by (ids, line_no, col_no).

    Documents with null, empty or blank content give no rows.  With
    ``with_piece`` the untruncated token text (byte view) is kept as ``piece``.
    With ``end_rows`` the tokens of every document are followed by a row that
    has the number of its lines as ``line_no`` and nulls for a token.
    """
    ids = as_list(id_col)
    carried = [c for c in keep if c not in ids]
    split = F.split(content_view(corpus, text_col), "\n", -1)
    if end_rows:
        split = F.concat(split, F.array(F.lit(None).cast("string")))
    lines = corpus.select(*ids, *carried, F.posexplode(split).alias("line_no", "line"))
    slots = _padded_line(F.col("line"))
    if end_rows:
        slots = F.when(F.col("line").isNull(), F.array(F.lit(END))).otherwise(slots)
    rows = lines.select(
        *ids,
        *carried,
        F.col("line_no").cast("bigint").alias("line_no"),
        F.posexplode(slots).alias("col_no", "piece"),
    ).where(F.col("piece").isNotNull())
    if end_rows:
        rows = rows.withColumn("piece", F.nullif("piece", F.lit(END)))
    return rows.select(
        *ids,
        *carried,
        "line_no",
        F.col("col_no").cast("bigint").alias("col_no"),
        *token_columns(F.col("piece")),
        *([F.col("piece")] if with_piece else []),
    )


def token_sequence(
    corpus: DataFrame,
    id_col: str | Sequence[str] = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per token with its 0-based ordinal ``token_index`` in scan order.

    Columns: ids, keep, token_index, token_type, piece (full token text in the
    byte view), byte_len, lexeme_bytes, lexeme.
    """
    ids = as_list(id_col)
    carried = [c for c in keep if c not in ids]
    exploded = corpus.select(
        *ids,
        *carried,
        F.posexplode(G.token_pieces(content_view(corpus, text_col))).alias("token_index", "piece"),
    )
    piece = F.col("piece")
    kept = G.kept_bytes(piece)
    return exploded.select(
        *ids,
        *carried,
        F.col("token_index").cast("bigint").alias("token_index"),
        G.classify(piece).alias("token_type"),
        piece,
        F.length(piece).cast("bigint").alias("byte_len"),
        kept.alias("lexeme_bytes"),
        G.render_utf8(kept).alias("lexeme"),
    )


def consecutive_pairs(tokens: Column) -> Column:
    """array<struct<first, second>> of each element and the next one.

    Built from ``slice`` and ``arrays_zip`` only, so consecutive tokens of a
    document are paired in the task that lexed it, with no shuffle to restore
    scan order.
    """
    n = F.size(tokens)
    return F.when(n < 2, F.array()).otherwise(
        F.arrays_zip(
            F.slice(tokens, 1, n - 1).alias("first"),
            F.slice(tokens, 2, n - 1).alias("second"),
        )
    )
