"""Structured Streaming jobs: lex feeds as they arrive, survive stops and restarts.

Every job takes a streaming DataFrame (or a folder to watch), a sink or table
folder and a checkpoint folder, and returns the started ``StreamingQuery``.
By default the query runs with ``availableNow``: it processes what has
arrived, then stops; started again with the same checkpoint it resumes where
it stopped.

Exactly-once comes from two mechanisms:

* append-only token sinks use Spark's Parquet file sink, whose commit log in
  the checkpoint makes each micro-batch's output visible once;
* tables written by ``foreachBatch`` take the batch id as the version (see
  ``corpuslex.sources.versions``), so a replayed batch writes its folder again.
  The summary table rewrites the buckets a batch touches; the others only append.

Redelivered changes and retried snippets are removed with streaming
``dropDuplicates`` on their id.  Its state lives in the checkpoint and grows
with the number of ids; the RocksDB state store provider keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslex.functions import grammar as G
from corpuslex.operators import changes as C
from corpuslex.operators.summary import SUMMARY_MEASURES, summarize_documents
from corpuslex.operators.tokens import tokenize
from corpuslex.sources import versions
from corpuslex.sources.files import glob_pattern, list_files, local_path, read_files
from corpuslex.sources.tables import materialize

CHANGE_TOKEN_COLUMNS = (
    "change_id", "repo_id", "path", "line_no", "col_no", "token_type", "lexeme_bytes", "byte_len", "truncated",
)
SNIPPET_TOKEN_COLUMNS = (
    "snippet_id", "client", "line_no", "col_no", "token_type", "lexeme", "byte_len", "truncated",
)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def _foreach(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_change_tokens(
    changes: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the tokens of every accepted add or modify change, each change_id once."""
    judged = C.judge(changes.dropDuplicates(["change_id"]))
    good = judged.where(F.col("reason").isNull() & F.col("op").isin(*C.CONTENT_OPS))
    tokens = tokenize(good, "change_id", "content", keep=["repo_id", "path"]).select(*CHANGE_TOKEN_COLUMNS)
    return _start(tokens, sink, checkpoint, available_now)


def start_snippet_tokens(
    snippets: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the tokens of every snippet, each snippet_id once, late rows included."""
    once = snippets.dropDuplicates(["snippet_id"])
    tokens = tokenize(once, "snippet_id", "text", keep=["client"]).select(*SNIPPET_TOKEN_COLUMNS)
    return _start(tokens, sink, checkpoint, available_now)


# Summary table rows carry the order key of the version they describe, and a
# deleted path stays as a tombstone, so late changes can be judged later.
FILE_KEY = ("repo_id", "path")
_ORDER_COLUMNS = ("committed_at", "is_change", "lsn", "change_id")
SUMMARY_TABLE_COLUMNS = ("repo_id", "path", *_ORDER_COLUMNS, "deleted", *SUMMARY_MEASURES)


def _order(prefix: str = "") -> F.Column:
    return F.struct(
        F.col(f"{prefix}committed_at"),
        F.col(f"{prefix}is_change"),
        F.coalesce(F.col(f"{prefix}lsn"), F.lit(-(2**63))),
        F.coalesce(F.col(f"{prefix}change_id"), F.lit(-(2**63))),
    )


def initial_summary_table(snapshot: DataFrame) -> DataFrame:
    """Summary table of the snapshot, keyed by (repo_id, path), in the stored layout."""
    rows = snapshot.select(
        "repo_id",
        "path",
        "content",
        "committed_at",
        F.lit(False).alias("is_change"),
        F.lit(None).cast("bigint").alias("lsn"),
        F.lit(None).cast("bigint").alias("change_id"),
    )
    summaries = summarize_documents(
        rows, ["repo_id", "path"], "content", keep=["committed_at", "is_change", "lsn", "change_id"]
    )
    return summaries.withColumn("deleted", F.lit(False)).select(*SUMMARY_TABLE_COLUMNS)


def newer_summaries(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Summary rows of the paths that a batch of feed rows brings a later version of."""
    accepted = C.accepted_changes(batch).withColumn("is_change", F.lit(True))
    latest = accepted.groupBy("repo_id", "path").agg(
        F.max_by(
            F.struct("content", "op", *[F.col(c) for c in _ORDER_COLUMNS]),
            F.struct(
                F.col("committed_at"),
                F.lit(True),
                F.coalesce(F.col("lsn"), F.lit(-(2**63))),
                F.coalesce(F.col("change_id"), F.lit(-(2**63))),
            ),
        ).alias("v")
    ).select(
        "repo_id", "path", "v.content", "v.op", "v.committed_at", F.lit(True).alias("is_change"), "v.lsn", "v.change_id"
    )
    current = previous.select("repo_id", "path", *[F.col(c).alias(f"cur_{c}") for c in _ORDER_COLUMNS])
    newer = latest.join(current, ["repo_id", "path"], "left").where(
        F.col("cur_committed_at").isNull() | (_order() > _order("cur_"))
    ).select("repo_id", "path", "content", "op", *_ORDER_COLUMNS)
    summaries = summarize_documents(
        newer.withColumn("deleted", F.col("op") == "delete"),
        ["repo_id", "path"],
        "content",
        keep=[*_ORDER_COLUMNS, "deleted"],
    )
    zero = F.lit(None).cast("bigint")
    return summaries.select(
        "repo_id",
        "path",
        *_ORDER_COLUMNS,
        "deleted",
        *[F.when(F.col("deleted"), zero).otherwise(F.col(m)).alias(m) for m in SUMMARY_MEASURES],
    )


def create_summary_table(snapshot: DataFrame, table: str) -> None:
    """Write the snapshot's summaries as the table's first version."""
    versions.write_buckets(initial_summary_table(snapshot), table, 0, FILE_KEY)


def start_summary_upsert(
    changes: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of the feed into the table that ``create_summary_table`` wrote."""
    spark = changes.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        known = versions.read_buckets(spark, table, version, versions.touched_buckets(batch, FILE_KEY))
        updated = materialize(newer_summaries(known, batch), "newer-summaries")
        versions.upsert(updated, updated.select(*FILE_KEY), table, version, FILE_KEY)

    return _foreach(changes, merge, checkpoint, available_now)


def live_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The current summary table without tombstones, in the published layout."""
    rows = versions.read_buckets(spark, table)
    return rows.where(~F.col("deleted")).select("repo_id", "path", "change_id", *SUMMARY_MEASURES)


WINDOW_COLUMNS = ("client", "window_start", "window_end", "snippets", "total_tokens", "invalid_tokens")


def snippet_window_rows(snippets: DataFrame, window: str = "10 minutes", lateness: str = "1 hour") -> DataFrame:
    """Distinct snippets with their event-time window, late ones removed.

    A snippet is late when it arrives ``lateness`` or more after its window
    closes.  Copies of a retried snippet are identical, arrival time included,
    so the first copy settles whether a snippet counts.  Ids stay in state for
    good: a watermark would drop snippets that arrive far behind the newest.
    """
    once = snippets.dropDuplicates(["snippet_id"])
    w = F.window("submitted_at", window)
    view = G.utf8_byte_view(F.col("text"))
    rows = once.select(
        "client",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        "received_at",
        G.token_count(view).alias("t"),
        G.invalid_count(view).alias("x"),
    )
    return rows.where(F.col("received_at") < F.col("window_end") + F.expr(f"INTERVAL {lateness}"))


_WINDOW_KEY = ("client", "window_start", "window_end")


def window_totals(spark: SparkSession, table: str) -> DataFrame:
    """The counts of every window, summed over the batches that added to it."""
    rows = versions.read_appended(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no finished batch under {table}")
    return rows.groupBy(*_WINDOW_KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in WINDOW_COLUMNS if c not in _WINDOW_KEY]
    )


def start_snippet_window_counts(
    snippets: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per client and 10-minute window: snippets, tokens and invalid tokens.

    Each batch appends what it adds to its windows; ``window_totals`` reads the sums.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*_WINDOW_KEY).agg(
            F.count(F.lit(1)).cast("bigint").alias("snippets"),
            F.sum("t").cast("bigint").alias("total_tokens"),
            F.sum("x").cast("bigint").alias("invalid_tokens"),
        )
        versions.append(counts, table, batch_id)

    return _foreach(snippet_window_rows(snippets), add, checkpoint, available_now)


_LISTED = ("path", "byte_len", "modified")


def start_folder_watch(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``table`` at one summary row per file below ``folder``, as files come, change, move and go.

    Spark's file stream skips empty files and hidden names and never looks at a
    file again.  Here every trigger lists the folder in the tasks, compares
    names, sizes and times with the table, and reads only files that are new or
    changed.  A batch that is repeated after a failure writes its version again.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def update(_: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not versions.finished_versions(spark, table, version):
            versions.write_buckets(spark.createDataFrame([], FILE_TABLE_SCHEMA), table, 0, ["path"])
        listed = materialize(list_files(spark, folder, glob), "listing").withColumn("path", local_path(F.col("path")))
        known = versions.read_buckets(spark, table, version)
        fresh = listed.join(known, [*_LISTED], "left_anti")
        gone = known.join(listed, "path", "left_anti").select("path")
        read = read_files(fresh, folder, skip_missing=True).select(local_path(F.col("path")).alias("path"), "text")
        summaries = summarize_documents(read.join(fresh, "path"), "path", "text", keep=["byte_len", "modified"])
        updated = materialize(summaries.select(*_LISTED, *SUMMARY_MEASURES), "file-summaries")
        touched = materialize(fresh.select("path").union(gone), "touched-files")
        versions.upsert(updated, touched, table, version, ["path"])

    return _foreach(ticks, update, checkpoint, available_now)


FILE_TABLE_SCHEMA = "path string, " + ", ".join(f"{c} bigint" for c in (*_LISTED[1:], *SUMMARY_MEASURES))


def watched_summaries(spark: SparkSession, table: str) -> DataFrame:
    """Path and summary of every file, as of the last finished batch."""
    return versions.read_buckets(spark, table).select("path", *SUMMARY_MEASURES)
