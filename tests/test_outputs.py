"""Report text, folder reading, snippets and the approximate and learned jobs."""

import math
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

import lexer_model as M
from corpuslex.plans import diagnostics, learning, snippets


@pytest.fixture(scope="module")
def odd_snippets(odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "snippets.parquet")).to_pylist()
    return {r["snippet_id"]: r for r in rows}


def test_snippet_summary_and_daily_usage(spark, odd_dir, odd_snippets):
    got = {r.snippet_id: r.asDict() for r in snippets.snippet_summary(spark, odd_dir).collect()}
    assert set(got) == set(odd_snippets)
    daily = defaultdict(lambda: [0, 0, 0])
    for sid, r in odd_snippets.items():
        data = (r["text"] or "").encode("utf-8")
        expected = M.summary(data)
        assert {k: got[sid][k] for k in expected} == expected
        key = (r["client"], r["submitted_at"].date())
        daily[key][0] += 1
        daily[key][1] += expected["total_tokens"]
        daily[key][2] += expected["invalid_tokens"]
    usage = {(r.client, r.day): (r.snippets, r.total_tokens, r.invalid_tokens) for r in snippets.snippet_client_daily_usage(spark, odd_dir).collect()}
    assert usage == {k: tuple(v) for k, v in daily.items()}


@pytest.fixture(scope="module")
def odd_identifiers(odd_dir):
    files = pq.read_table(os.path.join(odd_dir, "source_files.parquet")).to_pylist()
    per_repo = defaultdict(set)
    counts = Counter()
    for f in files:
        for _, _, k, t in M.lex(f["content"]):
            if k == "Identifier":
                per_repo[f["repo_id"]].add(t[:256])
                counts[t[:256].decode()] += 1
    return per_repo, counts


def test_snippet_reports_are_written_once_per_snippet(spark, odd_dir, odd_snippets, scratch):
    out = os.path.join(scratch, "reports")
    rows = snippets.snippet_report_export(spark, odd_dir, out).collect()
    tokens = Counter(r.snippet_id for r in rows if ", Token Type: " in r.value)
    for i, r in odd_snippets.items():
        assert tokens[i] == len(list(M.lex((r["text"] or "").encode())))
    written = Counter(r.value for r in spark.read.text(out, lineSep="\n").collect())
    assert written == Counter(f"{r.snippet_id}\t{r.seq}\t{r.value}" for r in rows)


def test_token_length_quantiles_within_bounds(spark, odd_dir):
    files = pq.read_table(os.path.join(odd_dir, "source_files.parquet")).to_pylist()
    lengths = defaultdict(list)
    for f in files:
        for _, _, k, t in M.lex(f["content"]):
            lengths[k].append(len(t))
    got = {r.token_type: (r.p50, r.p90, r.p99) for r in diagnostics.approx_token_length_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(lengths)
    for kind, values in lengths.items():
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[kind]):
            assert v in values
            assert sum(x < v for x in values) / n <= q + 0.01
            assert sum(x <= v for x in values) / n >= q - 0.01


def test_file_kind_classifier_held_out(spark, data_root, small_dir):
    big_dir = os.path.join(data_root, "sf0.1")
    labelled = learning.file_features(spark, big_dir).join(learning.file_labels(spark, big_dir), "file_id")
    held_out = F.pmod(F.xxhash64("file_id"), F.lit(10)) < 3
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        VectorAssembler(inputCols=list(learning.FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=60, maxDepth=10, seed=11),
    ]).fit(train)
    scored = model.transform(test).select("y", "prediction").collect()
    assert len(scored) >= 50
    accuracy = sum(r.y == r.prediction for r in scored) / len(scored)
    assert accuracy >= 0.85
    kinds = learning.file_kind_classifier(spark, small_dir)
    assert kinds.where(F.col("kind").isNull()).count() == 0
    assert kinds.count() == pq.read_metadata(os.path.join(small_dir, "source_files.parquet")).num_rows


def test_token_mix_outliers_against_brute_force(spark, odd_dir):
    files = pq.read_table(os.path.join(odd_dir, "source_files.parquet")).to_pylist()
    classes = ("Keyword", "Identifier", "Numeric Literal", "Operator", "Delimiter", "Invalid")
    mixes = {}
    for f in files:
        c = Counter(k for _, _, k, _ in M.lex(f["content"]))
        total = sum(c.values())
        if total >= 50:
            mixes[f["file_id"]] = (f["repo_id"], [c[k] / total for k in classes])
    by_repo = defaultdict(list)
    for fid, (repo, mix) in mixes.items():
        by_repo[repo].append(mix)
    avg = {r: [sum(x) / len(v) for x in zip(*v)] for r, v in by_repo.items()}
    dist = sorted((-sum(abs(a - b) for a, b in zip(mix, avg[repo])), fid) for fid, (repo, mix) in mixes.items())[:100]
    got = [(r.file_id, r.distance) for r in learning.token_mix_outliers(spark, odd_dir).orderBy("rank").collect()]
    assert [f for f, _ in got] == [fid for _, fid in dist]
    for (_, d), (neg, _) in zip(got, dist):
        assert math.isclose(d, -neg, abs_tol=1e-9)


def test_line_length_profile(spark, odd_dir):
    files = pq.read_table(os.path.join(odd_dir, "source_files.parquet")).to_pylist()
    expected = defaultdict(lambda: [0, 0])
    for f in files:
        view = (f["content"] or b"").split(b"\x00", 1)[0]
        for line in view.split(b"\n"):
            key = (f["repo_id"], len(line).bit_length())
            expected[key][0] += 1
            expected[key][1] = max(expected[key][1], len(line))
    got = {(r.repo_id, r.bucket): [r.lines, r.max_line_bytes] for r in diagnostics.line_length_profile(spark, odd_dir).collect()}
    assert got == dict(expected)
