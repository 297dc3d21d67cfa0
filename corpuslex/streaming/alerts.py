"""Alerts for files that turn from clean to malformed, raised while their changes arrive.

The stream keeps a slim row per file version: its place in the file's history and
its malformed tokens.  A batch adds its versions, decides anew about the files
that it touches, and writes what that changes: alerts raised, and earlier
ones withdrawn because a late change came in between.  Each batch writes its own
folder of both tables, so one that is repeated after a failure counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslex.functions import grammar as G
from corpuslex.operators import changes as C
from corpuslex.plans.commits import latest_files
from corpuslex.sources import versions
from corpuslex.sources.tables import materialize, spread

FILE_KEY = ("repo_id", "path")
ERROR_COLUMNS = ("invalid_tokens", "error_line", "error_col")
ALERT_COLUMNS = ("change_id", *FILE_KEY, "committed_at", *ERROR_COLUMNS)
VERSION_COLUMNS = (*ALERT_COLUMNS, "is_change", "lsn")


def _with_errors(rows: DataFrame, slim: DataFrame, id_col: str) -> DataFrame:
    """The slim rows with the number of malformed tokens and the first one's place in the content of ``rows``.

    Contents are searched as a whole, each in one piece, so neither tokens nor contents are grouped.
    Rows with one id are copies.
    """
    view = G.byte_view(F.col("content"))
    searched = spread(rows.select(id_col, "content")).select(
        id_col, G.invalid_count(view).alias("n"), G.valid_start(view).alias("start")
    )
    place = F.struct(G.lf_count(F.col("start")).cast("bigint").alias("line_no"),
                     F.length(F.substring_index("start", "\n", -1)).cast("bigint").alias("col_no"))
    errors = searched.groupBy(id_col).agg(F.max("n").alias("invalid_tokens"), F.min(place).alias("first"))
    errors = errors.where("invalid_tokens > 0")
    return slim.join(errors, id_col, "left").withColumns({
        "invalid_tokens": F.coalesce("invalid_tokens", F.lit(0)),
        "error_line": F.col("first.line_no"), "error_col": F.col("first.col_no"),
    }).drop("first")


def snapshot_versions(snapshot: DataFrame) -> DataFrame:
    """The version that each snapshot file starts from."""
    slim = latest_files(snapshot, "committed_at")
    return _with_errors(snapshot, slim, "file_id").select(
        F.lit(None).cast("bigint").alias("change_id"), *FILE_KEY, "committed_at", *ERROR_COLUMNS,
        F.lit(False).alias("is_change"), F.lit(None).cast("bigint").alias("lsn"),
    )


def change_versions(changes: DataFrame) -> DataFrame:
    """The versions that accepted changes make, each change_id once; deletes are clean."""
    slim = C.accepted_changes(C.without_contents(changes).drop("received_at"))
    written = changes.where(C.normalized_op(F.col("op")).isin(*C.CONTENT_OPS))
    return _with_errors(written, slim, "change_id").withColumn("is_change", F.lit(True)).select(*VERSION_COLUMNS)


def malformed_turns(known: DataFrame) -> DataFrame:
    """Malformed changes whose file was clean or missing right before."""
    judged = C.with_previous(known.withColumn("malformed", F.col("invalid_tokens") > 0), "malformed")
    return judged.where("is_change and malformed and not coalesce(previous, false)").select(*ALERT_COLUMNS)


def _tables(folder: str) -> tuple[str, str]:
    return os.path.join(folder, "versions"), os.path.join(folder, "alerts")


def create_alert_tables(snapshot: DataFrame, folder: str) -> None:
    """Start from the files of a snapshot, which raise no alerts themselves."""
    versions.write_buckets(snapshot_versions(snapshot), _tables(folder)[0], 0, FILE_KEY)


def start_malformed_alerts(changes: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the change feed with the tables that ``create_alert_tables`` wrote.

    Every batch appends its alerts to the table ``alerts``: ``step`` is 1 for
    one that is raised and -1 for one that is withdrawn.
    """
    spark = changes.sparkSession
    history, alerts = _tables(folder)

    def follow(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        fresh = materialize(change_versions(batch), "new-versions")
        touched = fresh.select(*FILE_KEY).distinct()
        numbers = versions.touched_buckets(touched, FILE_KEY)
        known = versions.read_buckets(spark, history, version, numbers).join(touched, [*FILE_KEY], "left_semi")
        merged = materialize(known.unionByName(fresh).distinct(), "versions")
        steps = malformed_turns(merged).withColumn("step", F.lit(1)).union(
            malformed_turns(known).withColumn("step", F.lit(-1))
        )
        changed = steps.groupBy(*ALERT_COLUMNS).agg(F.sum("step").alias("step")).where("step != 0")
        versions.append(changed, alerts, version)
        versions.upsert(merged, touched, history, version, FILE_KEY)

    writer = changes.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def standing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that were raised and not withdrawn."""
    steps = versions.read_appended(spark, _tables(folder)[1])
    if steps is None:
        raise FileNotFoundError(f"no finished batch under {folder}")
    return steps.groupBy(*ALERT_COLUMNS).agg(F.sum("step").alias("step")).where("step = 1").drop("step")
