"""Alerts raised from a replayed feed are those of each file's whole history."""

import os

import pyarrow.parquet as pq
import pytest

import lexer_model as M
from corpuslex.streaming import alerts


def _expected(snapshot, feed):
    """Walk each file's versions in order."""
    latest = {}
    for row in sorted(snapshot, key=lambda r: (r["committed_at"], r["file_id"])):
        latest[row["repo_id"], row["path"]] = row
    history = {file: [((r["committed_at"], False, 0, 0), r["content"])] for file, r in latest.items()}
    for row in {r["change_id"]: r for r in feed}.values():
        content = None if row["op"].strip(" \t").lower() == "delete" else row["content"]
        low = -(2**63)
        order = (row["committed_at"], True, low if row["lsn"] is None else row["lsn"], row["change_id"])
        history.setdefault((row["repo_id"], row["path"]), []).append((order, content))
    for rows in history.values():
        before = False
        for order, content in sorted(rows, key=lambda r: r[0]):
            errors = [t for t in M.lex(content) if t[2] == "Invalid"]
            if errors and not before and order[1]:
                yield (order[3], len(errors), *errors[0][:2])
            before = bool(errors)


@pytest.mark.parametrize("text, found", [
    (b"int x;\n\tx = 7up + 3 @ y;", (2, 1, 5)),
    (b"a\r\n12\n  #", (1, 2, 2)),
    (b"\xe9", (1, 0, 0)),
    (b"12a34;b 5", (1, 0, 0)),
    (b"int a = 12;\n\0 @", (0, None, None)),
    (b"", (0, None, None)),
    (None, (0, None, None)),
    (b"x = 1;\n" * 60_000 + b" 1x", (1, 60_000, 1)),
])
def test_errors_are_counted_without_a_row_per_token(spark, text, found):
    rows = spark.createDataFrame([(1, text), (1, text)], "change_id bigint, content binary")
    got = alerts._with_errors(rows, rows.select("change_id").distinct(), "change_id")
    assert "Generate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in got.select("invalid_tokens", "error_line", "error_col").collect()] == [found]
