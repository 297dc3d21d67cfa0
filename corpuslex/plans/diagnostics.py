"""Malformed, oversize and long tokens of the snapshot, and length profiles.

Jobs that need positions use the full token table; the others use the cheaper
position-free token stream.  Top-k reports use ``orderBy(...).limit(k)``,
which Spark runs as a per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.summary import exploded_pieces
from corpuslex.operators.tokens import token_sequence, tokenize
from corpuslex.plans.snapshot import file_tokens, source_files


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    files = source_files(spark, data_dir, "file_id", "repo_id", "content")
    return token_sequence(files, "file_id", "content", keep=["repo_id"])


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def invalid_lexeme_top(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The most frequent malformed lexemes, by kept bytes."""
    invalid = _stream(spark, data_dir).where(F.col("token_type") == G.INVALID)
    per_file = invalid.groupBy("lexeme_bytes", "file_id").agg(F.count(F.lit(1)).alias("n"))
    groups = per_file.groupBy("lexeme_bytes").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )
    ranked = _ranked(groups, [F.desc("occurrences"), F.asc("lexeme_bytes")], k)
    return ranked.select(
        "rank", "lexeme_bytes", G.render_utf8(F.col("lexeme_bytes")).alias("lexeme"), "occurrences", "files"
    )


def first_byte(piece: F.Column) -> F.Column:
    """Unsigned value of the first byte of a byte-view token."""
    return F.ascii(piece).cast("int")


def invalid_first_byte_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid tokens counted by the byte that starts them."""
    invalid = _stream(spark, data_dir).where(F.col("token_type") == G.INVALID)
    per_file = invalid.groupBy(first_byte(F.col("piece")).alias("first_byte"), "file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("first_byte").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


def invalid_token_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, invalid tokens split by their first byte: digit, non-ASCII, other.

    Repositories whose files hold no invalid token still get a row of zeros.
    """
    files = source_files(spark, data_dir, "file_id", "repo_id", "content")
    pieces = exploded_pieces(files, ["file_id"], ["repo_id"], "content")
    invalid = F.col("token_type") == G.INVALID
    b = first_byte(F.col("piece"))
    return pieces.groupBy("repo_id").agg(
        F.count_if(invalid & b.between(48, 57)).cast("bigint").alias("digit_led"),
        F.count_if(invalid & (b >= 128)).cast("bigint").alias("non_ascii_led"),
        F.count_if(invalid & ~b.between(48, 57) & (b < 128)).cast("bigint").alias("other_led"),
    )


def oversize_tokens_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, tokens over the 256-byte cap, their files and the longest."""
    big = _stream(spark, data_dir).where(F.col("byte_len") > G.MAX_TOKEN_LEN)
    per_file = big.groupBy("repo_id", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("byte_len").alias("m")
    )
    return per_file.groupBy("repo_id").agg(
        F.sum("n").cast("bigint").alias("oversize_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.max("m").cast("bigint").alias("max_byte_len"),
    )


def longest_tokens_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The longest tokens of the snapshot by full byte length."""
    toks = file_tokens(spark, data_dir).select(
        "file_id", "line_no", "col_no", "token_type", "byte_len", "truncated"
    )
    order = [F.desc("byte_len"), F.asc("file_id"), F.asc("line_no"), F.asc("col_no")]
    return _ranked(toks, order, k).select(
        "rank", "file_id", "line_no", "col_no", "token_type", "byte_len", "truncated"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per class and full byte length."""
    return _stream(spark, data_dir).groupBy("token_type", "byte_len").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of full token length per class.

    ``percentile_approx`` keeps a bounded-size summary per group and task
    (rank error about 1/accuracy) and returns lengths that occur.
    """
    q = F.percentile_approx("byte_len", [0.5, 0.9, 0.99], 10000)
    return (
        _stream(spark, data_dir)
        .groupBy("token_type")
        .agg(q.alias("q"))
        .select(
            "token_type",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def numeric_literals_beyond_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric literals above 2147483647, judged on the digit text only.

    Leading zeros are stripped from the full digit run; more than ten
    significant digits is over the limit, exactly ten is compared as text with
    the limit.  No value is ever converted to a number.
    """
    files = source_files(spark, data_dir, "file_id", "content")
    toks = tokenize(files, "file_id", "content", with_piece=True).where(
        (F.col("token_type") == G.NUMERIC) & (F.col("byte_len") >= 10)
    )
    stripped = F.regexp_replace(F.col("piece"), "^0+", "")
    significant = F.length(stripped).cast("bigint")
    beyond = (significant > 10) | ((significant == 10) & (stripped > F.lit("2147483647")))
    return toks.where(beyond).select(
        "file_id", "line_no", "col_no", "lexeme", "byte_len", significant.alias("significant_digits")
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and invalid tokens per line of each file (lines with tokens only).

    Lines are exploded first and each line's tokens counted in the same task,
    so the partial aggregate leaves one row per line before the shuffle.
    """
    files = source_files(spark, data_dir, "file_id", "content")
    lines = files.select(
        "file_id", F.posexplode(F.split(G.byte_view(F.col("content")), "\n", -1)).alias("line_no", "line")
    )
    pieces = lines.select(
        "file_id", F.col("line_no").cast("bigint").alias("line_no"), F.explode(G.token_pieces(F.col("line"))).alias("piece")
    )
    return pieces.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("tokens"),
        F.count_if(G.classify(F.col("piece")) == G.INVALID).cast("bigint").alias("invalid_tokens"),
    )


def line_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, lines counted by power-of-two length bucket, in bytes.

    Lines are split on LF before the first NUL, as the lexer sees them.
    ``bucket`` is the bit length of the line's byte length: 0 for an empty
    line, b for lengths from 2^(b-1) to 2^b - 1.  Knowing where megabyte lines
    sit helps size lexing tasks, since one document is one task.  Lines are
    counted in the task that split them, so only one row per repository,
    bucket and task is shuffled.
    """
    files = source_files(spark, data_dir, "repo_id", "content")
    lines = files.select("repo_id", F.explode(F.split(G.byte_view(F.col("content")), "\n", -1)).alias("line"))
    n = F.length("line").cast("bigint")
    bucket = F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")
    return lines.groupBy("repo_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.max(n).cast("bigint").alias("max_line_bytes"),
    )
