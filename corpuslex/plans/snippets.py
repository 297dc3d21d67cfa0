"""Lexing code snippets that clients send as text (the in-memory entry point).

A client retry repeats the whole row, so every job first keeps one row per
snippet_id.  Text is read as UTF-8 bytes; columns count bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.functions.times import utc_date
from corpuslex.operators.report import render_report, write_report
from corpuslex.operators.summary import SUMMARY_MEASURES, summarize_documents
from corpuslex.operators.tokens import tokenize
from corpuslex.sources.tables import read_table

SNIPPET_TOKEN_COLUMNS = (
    "snippet_id", "client", "line_no", "col_no", "token_type", "lexeme", "byte_len", "truncated",
)


def unique_snippets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per snippet_id.

    A retry repeats the whole row, so removing identical rows (a hash
    aggregate, combined map-side) leaves each snippet once.
    """
    snippets = read_table(spark, data_dir, "snippets")
    if columns:
        snippets = snippets.select(*columns)
    return snippets.distinct()


def snippet_tokens(snippets: DataFrame) -> DataFrame:
    return tokenize(snippets, "snippet_id", "text", keep=["client"]).select(*SNIPPET_TOKEN_COLUMNS)


def snippet_summaries(snippets: DataFrame) -> DataFrame:
    return summarize_documents(snippets, "snippet_id", "text", keep=["client"]).select(
        "snippet_id", "client", *SUMMARY_MEASURES
    )


def tokenize_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One token row per token of every distinct snippet."""
    return snippet_tokens(unique_snippets(spark, data_dir, "snippet_id", "client", "text"))


def snippet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-snippet summary block, retries counted once."""
    return snippet_summaries(unique_snippets(spark, data_dir, "snippet_id", "client", "text"))


def snippet_client_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client (as stored) and UTC day: snippets, tokens and invalid share.

    Token totals are counted per snippet row with two regular-expression
    passes, so no token is exploded or shuffled.
    """
    snippets = unique_snippets(spark, data_dir, "snippet_id", "client", "text", "submitted_at")
    view = G.utf8_byte_view(F.col("text"))
    per_snippet = snippets.select(
        "client",
        utc_date("submitted_at").alias("day"),
        G.token_count(view).alias("t"),
        G.invalid_count(view).alias("x"),
    )
    daily = per_snippet.groupBy("client", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("snippets"),
        F.sum("t").cast("bigint").alias("total_tokens"),
        F.sum("x").cast("bigint").alias("invalid_tokens"),
    )
    share = F.when(F.col("total_tokens") > 0, F.col("invalid_tokens") / F.col("total_tokens"))
    return daily.withColumn("invalid_share", share.cast("double"))


def snippet_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render every snippet's report and write it as text; returns the lines."""
    snippets = unique_snippets(spark, data_dir, "snippet_id", "text")
    return write_report(render_report(snippets, "snippet_id"), out_dir, "snippet_id", "gzip")


# DuckDB SQL stating what the snippet queries return: each distinct snippet's
# UTF-8 bytes, one character per byte, cut at the first NUL.
_SNIPPET_TOKENS_SQL = r"""
once AS (SELECT DISTINCT * FROM snippets),
hexed AS (
  SELECT snippet_id, client, submitted_at, text, hex(encode(text)) AS h FROM once
),
byte_chars AS (
  SELECT snippet_id, client, submitted_at,
    CASE WHEN text IS NULL OR text = '' THEN ''
         WHEN length(text) = octet_length(encode(text)) THEN text
         ELSE list_aggr(list_transform(range(0, octet_length(encode(text))),
      lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), 'string_agg', '') END AS raw
  FROM hexed
),
views AS MATERIALIZED (SELECT snippet_id, client, submitted_at, coalesce(split_part(raw, chr(0), 1), '') AS view FROM byte_chars),
pieces AS (
  SELECT snippet_id,
    unnest(regexp_extract_all(view, '[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+')) AS piece
  FROM views
),
typed AS (
  SELECT snippet_id, piece, length(piece) AS byte_len,
    CASE WHEN piece IN ('int', 'char', 'if', 'else', 'while', 'for', 'do', 'return') THEN 'Keyword'
         WHEN regexp_matches(piece, '^[A-Za-z_]') THEN 'Identifier'
         WHEN regexp_full_match(piece, '[0-9]+') THEN 'Numeric Literal'
         WHEN piece IN ('+', '-', '=', '<', '>', '*', '/') THEN 'Operator'
         WHEN piece IN (';', ',', '(', ')', '{', '}', '[', ']') THEN 'Delimiter'
         ELSE 'Invalid' END AS token_type
  FROM pieces
),
per_snippet AS (
  SELECT v.snippet_id, v.client, v.submitted_at,
    count(t.piece)::BIGINT AS total_tokens,
    coalesce(count_if(t.token_type = 'Invalid'), 0)::BIGINT AS invalid_tokens,
    coalesce(count_if(t.token_type = 'Keyword'), 0)::BIGINT AS keywords,
    coalesce(count_if(t.token_type = 'Identifier'), 0)::BIGINT AS identifiers,
    coalesce(count_if(t.token_type = 'Numeric Literal'), 0)::BIGINT AS numeric_literals,
    coalesce(count_if(t.token_type = 'Operator'), 0)::BIGINT AS operators,
    coalesce(count_if(t.token_type = 'Delimiter'), 0)::BIGINT AS delimiters,
    (length(v.view) - length(replace(v.view, chr(10), '')) + 1)::BIGINT AS line_count,
    coalesce(max(CASE WHEN t.token_type NOT IN ('Operator', 'Delimiter') THEN t.byte_len END), 0)::BIGINT AS longest_token
  FROM views v LEFT JOIN typed t ON v.snippet_id = t.snippet_id
  GROUP BY v.snippet_id, v.client, v.submitted_at, v.view
)
"""

SNIPPET_SUMMARY_SQL = "WITH " + _SNIPPET_TOKENS_SQL + r"""
SELECT snippet_id, client, total_tokens, (total_tokens - invalid_tokens)::BIGINT AS valid_tokens, invalid_tokens,
  keywords, identifiers, numeric_literals, operators, delimiters, line_count, longest_token
FROM per_snippet
"""

SNIPPET_CLIENT_DAILY_USAGE_SQL = "WITH " + _SNIPPET_TOKENS_SQL + r"""
SELECT client, CAST(submitted_at AS DATE) AS day, count(*)::BIGINT AS snippets,
  sum(total_tokens)::BIGINT AS total_tokens, sum(invalid_tokens)::BIGINT AS invalid_tokens,
  CASE WHEN sum(total_tokens) > 0 THEN sum(invalid_tokens) / sum(total_tokens) END::DOUBLE AS invalid_share
FROM per_snippet GROUP BY 1, 2
"""
