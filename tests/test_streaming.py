"""Streaming jobs stopped and restarted mid-feed give the batch results."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import lexer_model as M
from corpuslex.operators.tokens import tokenize
from corpuslex.plans import snippets
from corpuslex.streaming import jobs, sources


def _land_in_chunks(table_path, watched, parts):
    table = pq.read_table(table_path)
    n = table.num_rows
    step = -(-n // parts)
    files = []
    for k in range(parts):
        chunk = table.slice(k * step, step)
        path = os.path.join(watched, f"chunk-{k:03d}.parquet")
        files.append((path, chunk))
    return files


def _replay(table_path, scratch, start, parts=4):
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    files = _land_in_chunks(table_path, watched, parts)
    for path, chunk in files[: parts // 2]:
        pq.write_table(chunk, path)
    start(watched).awaitTermination()
    for path, chunk in files[parts // 2:]:
        pq.write_table(chunk, path)
    start(watched).awaitTermination()


def test_snippet_tokens_stream_matches_batch(spark, odd_dir, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _replay(os.path.join(odd_dir, "snippets.parquet"), scratch,
            lambda w: jobs.start_snippet_tokens(sources.snippet_stream(spark, w, 1), sink, ckpt))
    got = spark.read.parquet(sink)
    expected = snippets.tokenize_snippets(spark, odd_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_snippet_windows_count_late_arrivals_across_batches(spark, odd_dir, scratch):
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    source = os.path.join(odd_dir, "snippets.parquet")
    _replay(source, scratch,
            lambda w: jobs.start_snippet_window_counts(sources.snippet_stream(spark, w, 1), table, ckpt))
    expected = defaultdict(lambda: [0, 0, 0])
    for r in {r["snippet_id"]: r for r in pq.read_table(source).to_pylist()}.values():
        sent, arrived = (r[c].replace(tzinfo=None) for c in ("submitted_at", "received_at"))
        start = datetime.min + (sent - datetime.min) // timedelta(minutes=10) * timedelta(minutes=10)
        if arrived < start + timedelta(minutes=70):
            found = M.summary((r["text"] or "").encode())
            for i, n in enumerate((1, found["total_tokens"], found["invalid_tokens"])):
                expected[r["client"], start][i] += n
    rows = jobs.window_totals(spark, table).withColumn("start", F.date_format("window_start", "yyyy-MM-dd HH:mm")).collect()
    got = {(r.client, datetime.fromisoformat(r.start)): [r.snippets, r.total_tokens, r.invalid_tokens] for r in rows}
    assert got == dict(expected)


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
