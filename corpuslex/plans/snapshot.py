"""Lexing jobs over the repository snapshot (``source_files``).

Each job takes the Spark session and the folder holding the Parquet tables
and returns a DataFrame; nothing is collected to the driver.  The token table
and the per-file summary are the two building blocks; the other jobs are
aggregates over them.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.diagnostics import invalid_tokens, oversize_tokens
from corpuslex.operators.summary import SUMMARY_MEASURES, summarize_corpus, summarize_documents
from corpuslex.operators.tokens import TOKEN_COLUMNS, tokenize
from corpuslex.sources.tables import read_table, spread

FILE_TOKEN_COLUMNS = ("file_id", "repo_id", *TOKEN_COLUMNS)


def source_files(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The snapshot, pruned to ``columns`` and spread over the cluster."""
    files = read_table(spark, data_dir, "source_files")
    if columns:
        files = files.select(*columns)
    return spread(files)


def file_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token table of every snapshot file, keyed by (file_id, line_no, col_no)."""
    files = source_files(spark, data_dir, "file_id", "repo_id", "content")
    return tokenize(files, "file_id", "content", keep=["repo_id"]).select(*FILE_TOKEN_COLUMNS)


def file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file summary block, one row per snapshot file."""
    files = source_files(spark, data_dir, "file_id", "repo_id", "path", "content")
    return summarize_documents(files, "file_id", "content", keep=["repo_id", "path"]).select(
        "file_id", "repo_id", "path", *SUMMARY_MEASURES
    )


def tokenize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot file expanded into classified, positioned, capped tokens."""
    return file_tokens(spark, data_dir)


def document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file summary block, also for null, empty and blank files."""
    return file_summaries(spark, data_dir)


def corpus_summary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of summary measures over the whole snapshot."""
    return summarize_corpus(file_summaries(spark, data_dir))


def corpus_summary_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary measures accumulated per repository."""
    return summarize_corpus(file_summaries(spark, data_dir), by=["repo_id"])


def snapshot_invalid_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed token of the snapshot with its location."""
    return invalid_tokens(file_tokens(spark, data_dir))


def snapshot_oversize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens over 256 bytes with their true length and kept prefix."""
    return oversize_tokens(file_tokens(spark, data_dir)).drop("truncated")


def corpus_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per (owner, repo), per owner and overall, in one result.

    The per-file summaries are first reduced to one row per repository, so the
    join with ``repos`` and the rollup work on one row per repository.
    """
    per_repo = summarize_corpus(file_summaries(spark, data_dir), by=["repo_id"])
    owners = read_table(spark, data_dir, "repos").select("repo_id", "owner")
    joined = per_repo.join(owners, "repo_id", "left")
    sums = [F.sum(m).cast("bigint").alias(m) for m in ("doc_count", *SUMMARY_MEASURES[:-1])]
    rolled = joined.rollup("owner", "repo_id").agg(
        *sums,
        F.max("longest_token").cast("bigint").alias("longest_token"),
        F.grouping_id("owner", "repo_id").alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "repo").when(F.col("_level") == 1, "owner").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "owner",
        "repo_id",
        "doc_count",
        *SUMMARY_MEASURES,
    )


def file_extension(path: F.Column) -> F.Column:
    """Lower-cased text after the last '.' of the file name; '' when none.

    The name is the part after the last '/' or '\\'.  A name whose only '.'
    is its first character (``.profile``) has no extension.
    """
    name = F.regexp_extract(path, r"([^/\\]*)$", 1)
    ext = F.regexp_extract(name, r"^.+\.([^.]*)$", 1)
    return F.translate(ext, string.ascii_uppercase, string.ascii_lowercase)


def token_counts_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and line volume per file-name extension."""
    summaries = file_summaries(spark, data_dir).withColumn("extension", file_extension(F.col("path")))
    return summaries.groupBy("extension").agg(
        F.count(F.lit(1)).cast("bigint").alias("doc_count"),
        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
        F.sum("invalid_tokens").cast("bigint").alias("invalid_tokens"),
        F.sum("line_count").cast("bigint").alias("line_count"),
    )


def summary_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token volume and invalid tokens of files grouped by repository topic."""
    per_repo = file_summaries(spark, data_dir).groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("invalid_tokens").alias("invalid_tokens"),
    )
    topics = read_table(spark, data_dir, "repos").select(
        "repo_id", F.explode(F.array_distinct("topics")).alias("topic")
    )
    return (
        topics.join(per_repo, "repo_id")
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("repos"),
            F.sum("doc_count").cast("bigint").alias("doc_count"),
            F.sum("total_tokens").cast("bigint").alias("total_tokens"),
            F.sum("invalid_tokens").cast("bigint").alias("invalid_tokens"),
        )
    )


def repo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 repositories with the most valid tokens, with names and file counts."""
    per_repo = file_summaries(spark, data_dir).groupBy("repo_id").agg(
        F.sum("valid_tokens").cast("bigint").alias("valid_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )
    top = per_repo.orderBy(F.desc("valid_tokens"), "repo_id").limit(20)
    names = read_table(spark, data_dir, "repos").select("repo_id", "name")
    ranked = top.join(names, "repo_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("valid_tokens"), "repo_id")).cast("int")
    )
    return ranked.select("rank", "repo_id", "name", "valid_tokens", "files")


def invalid_rate_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of malformed tokens per repository."""
    per_repo = file_summaries(spark, data_dir).groupBy("repo_id").agg(
        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
        F.sum("invalid_tokens").cast("bigint").alias("invalid_tokens"),
    )
    share = F.when(F.col("total_tokens") > 0, F.col("invalid_tokens") / F.col("total_tokens"))
    return per_repo.withColumn("invalid_share", share.cast("double"))


def worst_files_by_invalid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 files of 20 or more tokens with the highest invalid share."""
    files = (
        file_summaries(spark, data_dir)
        .where(F.col("total_tokens") >= 20)
        .withColumn("invalid_share", (F.col("invalid_tokens") / F.col("total_tokens")).cast("double"))
    )
    order = [F.desc("invalid_share"), F.desc("invalid_tokens"), F.asc("file_id")]
    top = files.orderBy(*order).limit(100)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "file_id", "repo_id", "path", "total_tokens", "invalid_tokens", "invalid_share"
    )


def tokenless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that give no token, and why: null, empty or blank content."""
    files = source_files(spark, data_dir, "file_id", "repo_id", "path", "content")
    view = G.byte_view(F.col("content"))
    blank = F.length(F.regexp_replace(view, r"[ \t\r\n]", "")) == 0
    reason = (
        F.when(F.col("content").isNull(), "null")
        .when(F.length("content") == 0, "empty")
        .when(blank, "blank")
    )
    return (
        files.select("file_id", "repo_id", "path", reason.alias("reason"), G.line_count(view).alias("line_count"))
        .where(F.col("reason").isNotNull())
    )


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level audit of every snapshot file.

    NUL cut, bytes from 0x80 up, CR and LF counts before the cut, UTF-8
    validity of the whole content, byte-order mark and listed-size check.
    """
    files = source_files(spark, data_dir, "file_id", "content", "size_bytes")
    content = F.col("content")
    latin = F.decode(content, "ISO-8859-1")
    nul_pos = F.instr(latin, "\u0000")  # 1-based, 0 when absent
    view = G.byte_view(content)
    byte_len = F.length(content).cast("bigint")

    def count_chars(pattern: str) -> F.Column:
        return (F.length(view) - F.length(F.regexp_replace(view, pattern, ""))).cast("bigint")

    has = content.isNotNull()
    cols = {
        "byte_len": byte_len,
        "nul_offset": F.when(nul_pos > 0, (nul_pos - 1).cast("bigint")),
        "ignored_bytes": F.when(nul_pos > 0, byte_len - nul_pos + 1).otherwise(F.lit(0)).cast("bigint"),
        "high_bytes": count_chars("[\u0080-\u00ff]"),
        "cr_bytes": count_chars("\r"),
        "lf_bytes": count_chars("\n"),
        "valid_utf8": F.is_valid_utf8(content.cast("string")),
        "has_bom": F.substring(content, 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf")),
        "size_mismatch": F.col("size_bytes") != byte_len,
    }
    return files.select(
        "file_id",
        has.alias("has_content"),
        *[F.when(has, c).alias(name) for name, c in cols.items()],
    )


# DuckDB SQL stating what the snapshot queries return, over the tables
# registered as views under their names.  Content bytes become one character
# per byte (code points 0-255), cut at the first NUL, and are lexed with the
# same token pattern.  All-ASCII content decodes directly; other content is
# rebuilt byte by byte.
SNAPSHOT_TOKENS_SQL = r"""
hexed AS (
  SELECT file_id, repo_id, path, content, hex(content) AS h FROM source_files
),
byte_chars AS (
  SELECT file_id, repo_id, path,
    CASE WHEN content IS NULL THEN ''
         WHEN length(try(decode(content))) = octet_length(content) THEN decode(content)
         ELSE list_aggr(list_transform(range(0, octet_length(content)),
      lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), 'string_agg', '') END AS raw
  FROM hexed
),
views AS MATERIALIZED (
  SELECT file_id, repo_id, path, coalesce(split_part(raw, chr(0), 1), '') AS view FROM byte_chars
),
pieces AS (
  SELECT file_id, repo_id,
    unnest(regexp_extract_all(view, '[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+')) AS piece
  FROM views
),
typed AS (
  SELECT file_id, repo_id, piece, length(piece) AS byte_len,
    CASE WHEN piece IN ('int', 'char', 'if', 'else', 'while', 'for', 'do', 'return') THEN 'Keyword'
         WHEN regexp_matches(piece, '^[A-Za-z_]') THEN 'Identifier'
         WHEN regexp_full_match(piece, '[0-9]+') THEN 'Numeric Literal'
         WHEN piece IN ('+', '-', '=', '<', '>', '*', '/') THEN 'Operator'
         WHEN piece IN (';', ',', '(', ')', '{', '}', '[', ']') THEN 'Delimiter'
         ELSE 'Invalid' END AS token_type
  FROM pieces
)
"""

DOCUMENT_SUMMARY_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r""",
per_file AS (
  SELECT v.file_id, v.repo_id, v.path,
    count(t.piece)::BIGINT AS total_tokens,
    coalesce(count_if(t.token_type = 'Invalid'), 0)::BIGINT AS invalid_tokens,
    coalesce(count_if(t.token_type = 'Keyword'), 0)::BIGINT AS keywords,
    coalesce(count_if(t.token_type = 'Identifier'), 0)::BIGINT AS identifiers,
    coalesce(count_if(t.token_type = 'Numeric Literal'), 0)::BIGINT AS numeric_literals,
    coalesce(count_if(t.token_type = 'Operator'), 0)::BIGINT AS operators,
    coalesce(count_if(t.token_type = 'Delimiter'), 0)::BIGINT AS delimiters,
    (length(v.view) - length(replace(v.view, chr(10), '')) + 1)::BIGINT AS line_count,
    coalesce(max(CASE WHEN t.token_type NOT IN ('Operator', 'Delimiter') THEN t.byte_len END), 0)::BIGINT AS longest_token
  FROM views v LEFT JOIN typed t ON v.file_id = t.file_id
  GROUP BY v.file_id, v.repo_id, v.path, v.view
)
SELECT file_id, repo_id, path, total_tokens, (total_tokens - invalid_tokens)::BIGINT AS valid_tokens,
  invalid_tokens, keywords, identifiers, numeric_literals, operators, delimiters, line_count, longest_token
FROM per_file
"""

_SUMMARY_ROLLUP_COLUMNS = r"""
  count(*)::BIGINT AS doc_count,
  coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
  coalesce(sum(valid_tokens), 0)::BIGINT AS valid_tokens,
  coalesce(sum(invalid_tokens), 0)::BIGINT AS invalid_tokens,
  coalesce(sum(keywords), 0)::BIGINT AS keywords,
  coalesce(sum(identifiers), 0)::BIGINT AS identifiers,
  coalesce(sum(numeric_literals), 0)::BIGINT AS numeric_literals,
  coalesce(sum(operators), 0)::BIGINT AS operators,
  coalesce(sum(delimiters), 0)::BIGINT AS delimiters,
  coalesce(sum(line_count), 0)::BIGINT AS line_count,
  coalesce(max(longest_token), 0)::BIGINT AS longest_token
"""

CORPUS_SUMMARY_TOTAL_SQL = (
    "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + ") SELECT " + _SUMMARY_ROLLUP_COLUMNS + " FROM docs"
)

CORPUS_SUMMARY_BY_REPO_SQL = (
    "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + ") SELECT repo_id, " + _SUMMARY_ROLLUP_COLUMNS
    + " FROM docs GROUP BY repo_id"
)

INVALID_RATE_BY_REPO_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r""")
SELECT repo_id, sum(total_tokens)::BIGINT AS total_tokens, sum(invalid_tokens)::BIGINT AS invalid_tokens,
  CASE WHEN sum(total_tokens) > 0 THEN sum(invalid_tokens) / sum(total_tokens) END::DOUBLE AS invalid_share
FROM docs GROUP BY repo_id
"""

TOKEN_LENGTH_HISTOGRAM_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r"""
SELECT token_type, byte_len::BIGINT AS byte_len, count(*)::BIGINT AS occurrences
FROM typed GROUP BY token_type, byte_len
"""

IDENTIFIER_FREQUENCY_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r"""
SELECT left(piece, 256) AS lexeme, count(*)::BIGINT AS occurrences,
  count(DISTINCT file_id)::BIGINT AS files, count(DISTINCT repo_id)::BIGINT AS repos
FROM typed WHERE token_type = 'Identifier' GROUP BY left(piece, 256)
"""

KEYWORD_USAGE_BY_REPO_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r"""
SELECT repo_id, piece AS keyword, count(*)::BIGINT AS occurrences, count(DISTINCT file_id)::BIGINT AS files
FROM typed WHERE token_type = 'Keyword' GROUP BY repo_id, piece
"""

# Positioned tokens: lines split on LF, pieces tiling each line (blank runs
# first), byte columns from a running sum of piece lengths.
SNAPSHOT_POSITIONED_SQL = SNAPSHOT_TOKENS_SQL + r""",
lines AS (
  SELECT file_id, repo_id, unnest(string_split(view, chr(10))) AS line,
    generate_subscripts(string_split(view, chr(10)), 1) - 1 AS line_no
  FROM views
),
line_pieces AS (
  SELECT file_id, repo_id, line_no,
    unnest(regexp_extract_all(line, '[ \t\r]+|[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+')) AS piece,
    generate_subscripts(regexp_extract_all(line, '[ \t\r]+|[A-Za-z_][A-Za-z0-9_]*|[0-9]+(?:[A-Za-z_][^ \t\r\n]*)?|[-+=<>*/;,(){}\[\]]|[^ \t\r\n]+'), 1) AS k
  FROM lines
),
columns AS (
  SELECT file_id, repo_id, line_no::BIGINT AS line_no,
    (sum(length(piece)) OVER (PARTITION BY file_id, line_no ORDER BY k) - length(piece))::BIGINT AS col_no,
    piece
  FROM line_pieces
),
positioned AS (
  SELECT file_id, repo_id, line_no, col_no, piece, length(piece)::BIGINT AS byte_len,
    CASE WHEN piece IN ('int', 'char', 'if', 'else', 'while', 'for', 'do', 'return') THEN 'Keyword'
         WHEN regexp_matches(piece, '^[A-Za-z_]') THEN 'Identifier'
         WHEN regexp_full_match(piece, '[0-9]+') THEN 'Numeric Literal'
         WHEN piece IN ('+', '-', '=', '<', '>', '*', '/') THEN 'Operator'
         WHEN piece IN (';', ',', '(', ')', '{', '}', '[', ']') THEN 'Delimiter'
         ELSE 'Invalid' END AS token_type
  FROM columns
  WHERE NOT regexp_matches(piece, '^[ \t\r]')
)
"""

LINE_TOKEN_COUNTS_SQL = "WITH " + SNAPSHOT_POSITIONED_SQL + r"""
SELECT file_id, line_no, count(*)::BIGINT AS tokens, count_if(token_type = 'Invalid')::BIGINT AS invalid_tokens
FROM positioned GROUP BY file_id, line_no
"""

LONGEST_TOKENS_TOP_SQL = "WITH " + SNAPSHOT_POSITIONED_SQL + r"""
SELECT (row_number() OVER (ORDER BY byte_len DESC, file_id, line_no, col_no))::INTEGER AS rank,
  file_id, line_no, col_no, token_type, byte_len, byte_len > 256 AS truncated
FROM positioned ORDER BY byte_len DESC, file_id, line_no, col_no LIMIT 100
"""

NUMERIC_LITERALS_BEYOND_INT_SQL = "WITH " + SNAPSHOT_POSITIONED_SQL + r""",
digits AS (
  SELECT *, ltrim(piece, '0') AS sig FROM positioned WHERE token_type = 'Numeric Literal'
)
SELECT file_id, line_no, col_no, left(piece, 256) AS lexeme, byte_len, length(sig)::BIGINT AS significant_digits
FROM digits WHERE length(sig) > 10 OR (length(sig) = 10 AND sig > '2147483647')
"""

FIND_IDENTIFIER_OCCURRENCES_SQL = "WITH " + SNAPSHOT_POSITIONED_SQL + r"""
SELECT p.file_id, p.repo_id, s.path, p.line_no, p.col_no
FROM positioned p JOIN source_files s ON p.file_id = s.file_id
WHERE p.token_type = 'Identifier' AND p.piece = 'count'
"""

INVALID_FIRST_BYTE_HISTOGRAM_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r"""
SELECT ord(left(piece, 1))::INTEGER AS first_byte, count(*)::BIGINT AS occurrences,
  count(DISTINCT file_id)::BIGINT AS files
FROM typed WHERE token_type = 'Invalid' GROUP BY 1
"""

INVALID_TOKEN_ORIGINS_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r""",
inv AS (SELECT repo_id, ord(left(piece, 1)) AS b FROM typed WHERE token_type = 'Invalid')
SELECT r.repo_id,
  coalesce(count_if(b BETWEEN 48 AND 57), 0)::BIGINT AS digit_led,
  coalesce(count_if(b >= 128), 0)::BIGINT AS non_ascii_led,
  coalesce(count_if(b < 128 AND b NOT BETWEEN 48 AND 57), 0)::BIGINT AS other_led
FROM (SELECT DISTINCT repo_id FROM source_files) r LEFT JOIN inv ON r.repo_id = inv.repo_id
GROUP BY r.repo_id
"""

OVERSIZE_TOKENS_BY_REPO_SQL = "WITH " + SNAPSHOT_TOKENS_SQL + r"""
SELECT repo_id, count(*)::BIGINT AS oversize_tokens, count(DISTINCT file_id)::BIGINT AS files,
  max(byte_len)::BIGINT AS max_byte_len
FROM typed WHERE byte_len > 256 GROUP BY repo_id
"""

TOKEN_COUNTS_BY_EXTENSION_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r"""),
named AS (SELECT *, regexp_extract(path, '([^/\\]*)$', 1) AS name FROM docs)
SELECT translate(regexp_extract(name, '^.+\.([^.]*)$', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension, count(*)::BIGINT AS doc_count,
  sum(total_tokens)::BIGINT AS total_tokens, sum(invalid_tokens)::BIGINT AS invalid_tokens,
  sum(line_count)::BIGINT AS line_count
FROM named GROUP BY 1
"""

SUMMARY_BY_TOPIC_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r"""),
topics AS (SELECT DISTINCT repo_id, unnest(topics) AS topic FROM repos)
SELECT t.topic, count(DISTINCT d.repo_id)::BIGINT AS repos, count(*)::BIGINT AS doc_count,
  sum(d.total_tokens)::BIGINT AS total_tokens, sum(d.invalid_tokens)::BIGINT AS invalid_tokens
FROM topics t JOIN docs d ON t.repo_id = d.repo_id GROUP BY t.topic
"""

REPO_LEADERBOARD_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r"""),
per_repo AS (SELECT repo_id, sum(valid_tokens)::BIGINT AS valid_tokens, count(*)::BIGINT AS files FROM docs GROUP BY repo_id)
SELECT (row_number() OVER (ORDER BY valid_tokens DESC, p.repo_id))::INTEGER AS rank, p.repo_id, r.name,
  p.valid_tokens, p.files
FROM per_repo p LEFT JOIN repos r ON p.repo_id = r.repo_id
ORDER BY valid_tokens DESC, p.repo_id LIMIT 20
"""

TOKENLESS_FILES_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r""")
SELECT d.file_id, d.repo_id, d.path,
  CASE WHEN s.content IS NULL THEN 'null' WHEN octet_length(s.content) = 0 THEN 'empty' ELSE 'blank' END AS reason,
  d.line_count
FROM docs d JOIN source_files s ON d.file_id = s.file_id WHERE d.total_tokens = 0
"""

WORST_FILES_BY_INVALID_SHARE_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r"""),
shares AS (SELECT *, (invalid_tokens / total_tokens)::DOUBLE AS invalid_share FROM docs WHERE total_tokens >= 20)
SELECT (row_number() OVER (ORDER BY invalid_share DESC, invalid_tokens DESC, file_id))::INTEGER AS rank,
  file_id, repo_id, path, total_tokens, invalid_tokens, invalid_share
FROM shares ORDER BY invalid_share DESC, invalid_tokens DESC, file_id LIMIT 100
"""

CORPUS_SUMMARY_ROLLUP_SQL = "WITH docs AS (" + DOCUMENT_SUMMARY_SQL + r"""),
owned AS (SELECT d.*, r.owner FROM docs d LEFT JOIN repos r ON d.repo_id = r.repo_id)
SELECT CASE WHEN grouping(owner, repo_id) = 0 THEN 'repo' WHEN grouping(owner, repo_id) = 1 THEN 'owner' ELSE 'all' END AS level,
  owner, repo_id, """ + _SUMMARY_ROLLUP_COLUMNS + r"""
FROM owned GROUP BY ROLLUP (owner, repo_id)
"""
