"""Per-document and corpus-wide token statistics.

``summarize_documents`` explodes each document's tokens without positions
(``explode_outer`` keeps documents without tokens) and counts them per
document with built-in, code-generated aggregates.  All tokens of a document
come from one input row and so from one task, so the partial aggregate
collapses them to one row per document before the exchange: the shuffle moves
about one row per document, never one per token.

``summarize_corpus`` sums the per-document rows, overall or per group, again
with a partial and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.tokens import as_list, content_view

# Measures of a summary block, in report order.
COUNT_MEASURES = (
    "total_tokens",
    "valid_tokens",
    "invalid_tokens",
    "keywords",
    "identifiers",
    "numeric_literals",
    "operators",
    "delimiters",
    "line_count",
)
SUMMARY_MEASURES = COUNT_MEASURES + ("longest_token",)

_CLASS_MEASURES = (
    ("keywords", G.KEYWORD),
    ("identifiers", G.IDENTIFIER),
    ("numeric_literals", G.NUMERIC),
    ("operators", G.OPERATOR),
    ("delimiters", G.DELIMITER),
    ("invalid_tokens", G.INVALID),
)


def exploded_pieces(corpus: DataFrame, ids: list[str], carried: list[str], text_col: str) -> DataFrame:
    """ids, carried columns, line_count, then one row per token (piece, token_type).

    A document without tokens gives one row with a null piece and null type.
    """
    view = content_view(corpus, text_col)
    # Per-document values are computed in their own projection below the
    # generator; beside it they would be evaluated once per token.
    documents = corpus.select(
        *ids,
        *carried,
        G.line_count(view).alias("line_count"),
        G.token_pieces(view).alias("pieces"),
    )
    exploded = documents.select(
        *ids, *carried, "line_count", F.explode_outer("pieces").alias("piece")
    )
    return exploded.withColumn(
        "token_type", F.when(F.col("piece").isNotNull(), G.classify(F.col("piece")))
    )


def per_document_counts(t: Column, piece: Column) -> list[Column]:
    """Aggregates giving total, per-class counts and longest token of one group."""
    measured = F.when(piece.isNotNull() & G.counts_toward_longest(t), F.length(piece))
    return [
        F.count(piece).cast("bigint").alias("total_tokens"),
        *[F.count_if(t == name).cast("bigint").alias(m) for m, name in _CLASS_MEASURES],
        F.coalesce(F.max(measured), F.lit(0)).cast("bigint").alias("longest_token"),
    ]


def summarize_documents(
    corpus: DataFrame,
    id_col: str | Sequence[str] = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One summary row per document: ids, keep columns, then the ten measures."""
    ids = as_list(id_col)
    carried = [c for c in keep if c not in ids]
    exploded = exploded_pieces(corpus, ids, carried, text_col)
    # Carried columns and the line count depend on the document only, so they
    # join the grouping keys: every aggregate buffer is then fixed-width and
    # Spark uses a hash aggregate instead of sorting the tokens.
    agg = exploded.groupBy(*ids, *carried, "line_count").agg(
        *per_document_counts(F.col("token_type"), F.col("piece")),
    )
    return agg.select(
        *ids,
        *carried,
        "total_tokens",
        (F.col("total_tokens") - F.col("invalid_tokens")).alias("valid_tokens"),
        *[m for m in SUMMARY_MEASURES if m not in ("total_tokens", "valid_tokens")],
    )


def summary_aggregates() -> list[Column]:
    """doc_count, sums of the nine counts and the maximum longest_token."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("doc_count"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES],
        F.coalesce(F.max("longest_token"), F.lit(0)).cast("bigint").alias("longest_token"),
    ]


def summarize_corpus(document_summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary measures accumulated over all documents, or per group.

    Without grouping columns the result is exactly one row, zeros for an empty
    input, like counters that are never reset between documents.
    """
    if by:
        return document_summary.groupBy(*by).agg(*summary_aggregates())
    return document_summary.agg(*summary_aggregates())
