"""Questions about token order: consecutive pairs, calls, declarations, nesting.

A document's tokens are extracted as one array in scan order (across line
ends) and paired with their successors by array slicing.  Pairs are formed in
the task that lexed the document and combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.tokens import consecutive_pairs, tokenize
from corpuslex.plans.snapshot import SNAPSHOT_TOKENS_SQL, source_files

# Blank runs (LF included) as a first alternative: pieces then tile the whole
# document, so two consecutive pieces are adjacent bytes on the same line.
_TILING_PATTERN = r"[ \t\r\n]+|" + G.TOKEN_PATTERN


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, first, second, first_type, second_type) for consecutive tokens of a file."""
    files = source_files(spark, data_dir, "file_id", "content")
    arrays = files.select("file_id", G.token_pieces(G.byte_view(F.col("content"))).alias("pieces"))
    pairs = arrays.select("file_id", F.explode(consecutive_pairs(F.col("pieces"))).alias("p"))
    first, second = F.col("p.first"), F.col("p.second")
    return pairs.select(
        "file_id",
        first.alias("first"),
        second.alias("second"),
        G.classify(first).alias("first_type"),
        G.classify(second).alias("second_type"),
    )


def token_type_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition counts and shares between consecutive token classes."""
    counts = token_pairs(spark, data_dir).groupBy("first_type", "second_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs")
    )
    per_first = Window.partitionBy("first_type")
    return counts.withColumn("share", (F.col("pairs") / F.sum("pairs").over(per_first)).cast("double"))


def lexeme_bigrams_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent pairs of consecutive valid lexemes."""
    valid = token_pairs(spark, data_dir).where(
        (F.col("first_type") != G.INVALID) & (F.col("second_type") != G.INVALID)
    )
    def kept(c: str) -> F.Column:
        return G.render_utf8(G.kept_bytes(F.col(c)))

    counts = valid.groupBy(kept("first").alias("first_lexeme"), kept("second").alias("second_lexeme")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs")
    )
    order = [F.desc("pairs"), F.asc("first_lexeme"), F.asc("second_lexeme")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "first_lexeme", "second_lexeme", "pairs"
    )


def call_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers directly followed by '(' (calls and function declarations)."""
    calls = token_pairs(spark, data_dir).where(
        (F.col("first_type") == G.IDENTIFIER) & (F.col("second") == "(")
    )
    per_file = calls.groupBy(F.substring("first", 1, G.MAX_TOKEN_LEN).alias("lexeme"), "file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("lexeme").agg(
        F.sum("n").cast("bigint").alias("call_sites"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


def declared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names declared right after the keyword int or char, per file."""
    decls = token_pairs(spark, data_dir).where(
        F.col("first").isin("int", "char") & (F.col("second_type") == G.IDENTIFIER)
    )
    return decls.groupBy(
        "file_id",
        F.substring("second", 1, G.MAX_TOKEN_LEN).alias("lexeme"),
        F.col("first").alias("declared_type"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("declarations"))


def adjacent_operator_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-character operator spellings (==, <=, ->, ++) split into two Operator tokens."""
    files = source_files(spark, data_dir, "file_id", "content")
    pieces = F.regexp_extract_all(G.byte_view(F.col("content")), F.lit(_TILING_PATTERN), 0)
    arrays = files.select("file_id", pieces.alias("pieces"))
    pairs = arrays.select("file_id", F.explode(consecutive_pairs(F.col("pieces"))).alias("p"))
    ops = pairs.where(F.col("p.first").isin(*G.OPERATORS) & F.col("p.second").isin(*G.OPERATORS))
    per_file = ops.groupBy(F.concat("p.first", "p.second").alias("pair"), "file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


# The token pattern with delimiters as a captured alternative: group 1 of
# every match is the delimiter token, or empty for any other token.  A digit
# run that runs into a letter or '_' falls through to the last alternative,
# as in the plain pattern.
_DELIMITER_CAPTURE_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?![0-9A-Za-z_])|([;,(){}\[\]])|[-+=<>*/]|[^ \t\r\n]+"

# Walk of the brace sequence: depth, deepest depth, index of the first '}'
# that takes the depth below zero (-1 if none), position in the sequence.
_BRACE_WALK = """aggregate(braces, named_struct('d', 0, 'm', 0, 's', -1, 'i', 0),
  (acc, b) -> named_struct(
    'd', acc.d + if(b = '{', 1, -1),
    'm', greatest(acc.m, acc.d + if(b = '{', 1, -1)),
    's', if(acc.s < 0 AND acc.d + if(b = '{', 1, -1) < 0, acc.i, acc.s),
    'i', acc.i + 1))"""


def delimiter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: net (), {} and [] counts, deepest brace nesting, first stray '}'.

    Only Delimiter tokens count.  Each file's delimiter tokens are extracted
    in scan order with one regular expression and counted with
    ``array_remove``; the brace depth is walked over the braces alone.  No
    token is shuffled: only files that do have a stray '}' are lexed again
    with positions to locate it.
    """
    files = source_files(spark, data_dir, "file_id", "content")
    delims = F.array_remove(
        F.regexp_extract_all(G.byte_view(F.col("content")), F.lit(_DELIMITER_CAPTURE_PATTERN), 1), ""
    )
    per_file = files.select("file_id", "content", delims.alias("d"))

    def count(token: str) -> F.Column:
        return F.size("d") - F.size(F.array_remove("d", token))

    braces = F.col("d")
    for other in ("(", ")", "[", "]", ";", ","):
        braces = F.array_remove(braces, other)
    walked = per_file.select(
        "file_id",
        "content",
        (count("(") - count(")")).cast("bigint").alias("paren_net"),
        (count("{") - count("}")).cast("bigint").alias("brace_net"),
        (count("[") - count("]")).cast("bigint").alias("bracket_net"),
        braces.alias("braces"),
    ).select("*", F.expr(_BRACE_WALK).alias("walk"))
    stats = walked.select(
        "file_id", "content", "paren_net", "brace_net", "bracket_net",
        F.col("walk.m").cast("bigint").alias("max_brace_depth"),
        F.col("walk.s").alias("stray_index"),
    )
    strays = stats.where(F.col("stray_index") >= 0)
    brace_tokens = (
        tokenize(strays, "file_id", "content", keep=["stray_index"])
        .where((F.col("token_type") == G.DELIMITER) & F.col("lexeme").isin("{", "}"))
    )
    order = Window.partitionBy("file_id").orderBy("line_no", "col_no")
    located = (
        brace_tokens.withColumn("k", F.row_number().over(order) - 1)
        .where(F.col("k") == F.col("stray_index"))
        .select("file_id", F.col("line_no").alias("stray_line"), F.col("col_no").alias("stray_col"))
    )
    return stats.drop("content", "stray_index").join(located, "file_id", "left").select(
        "file_id", "paren_net", "brace_net", "bracket_net", "max_brace_depth", "stray_line", "stray_col"
    )


# DuckDB SQL stating what the token-order queries return.  Tokens of each
# file are numbered in scan order and joined with their successor.
_TOKEN_CLASS_SQL = r"""CASE WHEN {p} IN ('int', 'char', 'if', 'else', 'while', 'for', 'do', 'return') THEN 'Keyword'
         WHEN regexp_matches({p}, '^[A-Za-z_]') THEN 'Identifier'
         WHEN regexp_full_match({p}, '[0-9]+') THEN 'Numeric Literal'
         WHEN {p} IN ('+', '-', '=', '<', '>', '*', '/') THEN 'Operator'
         WHEN {p} IN (';', ',', '(', ')', '{{', '}}', '[', ']') THEN 'Delimiter'
         ELSE 'Invalid' END"""

_PAIRS_SQL = SNAPSHOT_TOKENS_SQL + r""",
ordered AS (
  SELECT file_id,
    unnest(regexp_extract_all(view, '[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+')) AS piece,
    generate_subscripts(regexp_extract_all(view, '[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+'), 1) AS k
  FROM views
),
token_pairs AS (
  SELECT a.file_id, a.piece AS first, b.piece AS second,
    """ + _TOKEN_CLASS_SQL.format(p="a.piece") + """ AS first_type,
    """ + _TOKEN_CLASS_SQL.format(p="b.piece") + """ AS second_type
  FROM ordered a JOIN ordered b ON a.file_id = b.file_id AND b.k = a.k + 1
)
"""

TOKEN_TYPE_BIGRAMS_SQL = "WITH " + _PAIRS_SQL + r""",
counts AS (SELECT first_type, second_type, count(*)::BIGINT AS pairs FROM token_pairs GROUP BY 1, 2)
SELECT first_type, second_type, pairs, (pairs / sum(pairs) OVER (PARTITION BY first_type))::DOUBLE AS share FROM counts
"""

CALL_SITE_COUNTS_SQL = "WITH " + _PAIRS_SQL + r"""
SELECT left(first, 256) AS lexeme, count(*)::BIGINT AS call_sites, count(DISTINCT file_id)::BIGINT AS files
FROM token_pairs WHERE first_type = 'Identifier' AND second = '(' GROUP BY 1
"""

DECLARED_IDENTIFIERS_SQL = "WITH " + _PAIRS_SQL + r"""
SELECT file_id, left(second, 256) AS lexeme, first AS declared_type, count(*)::BIGINT AS declarations
FROM token_pairs WHERE first IN ('int', 'char') AND second_type = 'Identifier' GROUP BY 1, 2, 3
"""
