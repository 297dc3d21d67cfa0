"""Physical plans: lexing stays in one narrow JVM stage and scans are pruned."""

import os

from corpuslex.operators.summary import summarize_documents
from corpuslex.operators.tokens import token_sequence, tokenize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _docs(spark):
    return spark.createDataFrame(
        [(1, bytearray(b"int x = 1;\nwhile (x) x = x - 1;")), (2, None)], "doc_id long, text binary"
    )


def test_tokenize_has_no_exchange_and_no_python(spark):
    for df in (tokenize(_docs(spark)), token_sequence(_docs(spark))):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_summary_shuffles_once_with_hash_aggregates(spark):
    plan = _plan(summarize_documents(_docs(spark)))
    assert plan.count("Exchange") == 1
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan
