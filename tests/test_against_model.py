"""Spark jobs compared with a brute-force pass of the plain-Python model.

Inputs are random byte strings built here and the small tables with odd rows
(nulls, empty and blank content, repeated rows and keys).
"""

import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import lexer_model as M
from corpuslex.operators.summary import summarize_documents
from corpuslex.operators.tokens import token_sequence, tokenize
from corpuslex.plans import diagnostics, learning, reports, sequences, snapshot

ALPHABET = b"ab_Z09 \t\r\n+-=<>*/;,(){}[]#.\"!\x0c\x00\xc3\xa9\xff"


def _random_docs(n=400, seed=7):
    rnd = random.Random(seed)
    docs = []
    for i in range(n):
        size = rnd.choice([0, 1, 2, 5, 20, 80, 300])
        docs.append((i, bytes(rnd.choice(ALPHABET) for _ in range(size))))
    docs.append((n, b"q" * 400 + b" 1" + b"0" * 300))
    docs.append((n + 1, None))
    return docs


def _model_tokens(docs):
    out = set()
    for i, data in docs:
        for line, col, kind, tok in M.lex(data):
            out.add((i, line, col, kind, tok[:256], len(tok)))
    return out


def test_random_bytes_tokens_and_summaries(spark):
    docs = _random_docs()
    df = spark.createDataFrame([(i, None if d is None else bytearray(d)) for i, d in docs], "doc_id long, text binary")
    got = {
        (r.doc_id, r.line_no, r.col_no, r.token_type, bytes(r.lexeme_bytes), r.byte_len)
        for r in tokenize(df).collect()
    }
    assert got == _model_tokens(docs)
    sums = {r.doc_id: r.asDict() for r in summarize_documents(df).collect()}
    for i, data in docs:
        expected = M.summary(data)
        assert {k: sums[i][k] for k in expected} == expected, i
    seq = token_sequence(df).collect()
    by_doc = defaultdict(list)
    for r in seq:
        by_doc[r.doc_id].append((r.token_index, r.token_type, bytes(r.lexeme_bytes)))
    for i, data in docs:
        expected = [(k, kind, tok[:256]) for k, (_, _, kind, tok) in enumerate(M.lex(data))]
        assert sorted(by_doc.get(i, [])) == expected


def test_results_do_not_depend_on_partitioning(spark):
    docs = _random_docs(120, seed=3)
    df = spark.createDataFrame([(i, None if d is None else bytearray(d)) for i, d in docs], "doc_id long, text binary")
    one = sorted(map(tuple, tokenize(df.coalesce(1)).drop("lexeme_bytes").collect()))
    many = sorted(map(tuple, tokenize(df.repartition(7)).drop("lexeme_bytes").collect()))
    assert one == many


@pytest.fixture(scope="module")
def odd_files(odd_dir):
    t = pq.read_table(os.path.join(odd_dir, "source_files.parquet")).to_pylist()
    return t


@pytest.fixture(scope="module")
def odd_tokens(odd_files):
    out = []
    for f in odd_files:
        for line, col, kind, tok in M.lex(f["content"]):
            out.append((f["file_id"], f["repo_id"], line, col, kind, tok))
    return out


def test_snapshot_tokens_match_model(spark, odd_dir, odd_tokens):
    got = {
        (r.file_id, r.repo_id, r.line_no, r.col_no, r.token_type, bytes(r.lexeme_bytes), r.byte_len)
        for r in snapshot.tokenize_files(spark, odd_dir).collect()
    }
    assert got == {(f, r, l, c, k, t[:256], len(t)) for f, r, l, c, k, t in odd_tokens}


def test_document_summary_and_totals(spark, odd_dir, odd_files):
    got = {r.file_id: r.asDict() for r in snapshot.document_summary(spark, odd_dir).collect()}
    assert len(got) == len(odd_files)
    for f in odd_files:
        expected = M.summary(f["content"])
        assert {k: got[f["file_id"]][k] for k in expected} == expected
    total = snapshot.corpus_summary_total(spark, odd_dir).collect()[0]
    assert total.doc_count == len(odd_files)
    assert total.total_tokens == sum(M.summary(f["content"])["total_tokens"] for f in odd_files)
    assert total.line_count == sum(M.summary(f["content"])["line_count"] for f in odd_files)
    by_repo = {r.repo_id: r for r in snapshot.corpus_summary_by_repo(spark, odd_dir).collect()}
    assert sum(r.doc_count for r in by_repo.values()) == len(odd_files)


def test_invalid_and_oversize_tokens(spark, odd_dir, odd_tokens):
    def found(rows):
        return Counter((r.file_id, r.line_no, r.col_no, bytes(r.lexeme_bytes), r.byte_len) for r in rows.collect())

    invalid = Counter((f, l, c, t[:256], len(t)) for f, _, l, c, k, t in odd_tokens if k == "Invalid")
    oversize = Counter((f, l, c, t[:256], len(t)) for f, _, l, c, _, t in odd_tokens if len(t) > 256)
    assert invalid and oversize
    assert found(snapshot.snapshot_invalid_tokens(spark, odd_dir)) == invalid
    assert found(snapshot.snapshot_oversize_tokens(spark, odd_dir)) == oversize


def test_most_frequent_invalid_lexemes(spark, odd_dir, odd_tokens):
    occurrences, files = Counter(), defaultdict(set)
    for f, _, _, _, kind, tok in odd_tokens:
        if kind == "Invalid":
            occurrences[tok[:256]] += 1
            files[tok[:256]].add(f)
    top = sorted(occurrences, key=lambda t: (-occurrences[t], t))[:50]
    got = sorted(diagnostics.invalid_lexeme_top(spark, odd_dir).collect())
    assert [(r.rank, bytes(r.lexeme_bytes), r.occurrences, r.files) for r in got] == [
        (k, t, occurrences[t], len(files[t])) for k, t in enumerate(top, 1)
    ]


def test_most_frequent_lexeme_pairs(spark, odd_dir, odd_files):
    pairs = Counter()
    for f in odd_files:
        tokens = list(M.lex(f["content"]))
        for (_, _, one, a), (_, _, two, b) in zip(tokens, tokens[1:], strict=False):
            if "Invalid" not in (one, two):
                pairs[a[:256].decode(), b[:256].decode()] += 1
    top = sorted(pairs, key=lambda p: (-pairs[p], p))[:100]
    got = sorted(sequences.lexeme_bigrams_top(spark, odd_dir).collect())
    assert [tuple(r) for r in got] == [(k, *p, pairs[p]) for k, p in enumerate(top, 1)]


def test_every_file_has_one_cluster(spark, odd_dir, odd_files):
    rows = learning.file_mix_clusters(spark, odd_dir).collect()
    with_tokens = [f["file_id"] for f in odd_files if any(True for _ in M.lex(f["content"]))]
    found = [r.file_id for r in rows]
    assert len(found) == len(set(found)) and set(with_tokens) <= set(found)
    sizes = Counter(r.cluster for r in rows)
    assert all(r.cluster_size == sizes[r.cluster] for r in rows)


def test_written_reports_hold_every_token_in_order(spark, odd_dir, odd_tokens, scratch):
    out = os.path.join(scratch, "reports")
    lines = defaultdict(dict)
    for r in reports.token_report_export(spark, odd_dir, out).collect():
        lines[r.doc_id][r.seq] = r.value
    place = Counter()
    for f, _, line, col, kind, tok in odd_tokens:
        value = lines[f][place[f]]
        place[f] += 1
        assert value.endswith(f", Token Type: {kind}, Row: {line}, Column: {col}")
        if tok.isascii() and len(tok) <= 256:
            assert value.startswith(f"Lexeme: {tok.decode()}, ")
    written = Counter(r.value for r in spark.read.text(out, lineSep="\n").collect())
    assert written == Counter(f"{f}\t{seq}\t{value}" for f, rows in lines.items() for seq, value in rows.items())


def test_invalid_first_byte_histogram(spark, odd_dir, odd_tokens):
    occ, files = Counter(), defaultdict(set)
    for f, _, _, _, kind, tok in odd_tokens:
        if kind == "Invalid":
            occ[tok[0]] += 1
            files[tok[0]].add(f)
    got = {r.first_byte: (r.occurrences, r.files) for r in diagnostics.invalid_first_byte_histogram(spark, odd_dir).collect()}
    assert got == {b: (occ[b], len(files[b])) for b in occ}


def _pairs(odd_files):
    for f in odd_files:
        toks = list(M.lex(f["content"]))
        for a, b in zip(toks, toks[1:]):
            yield f["file_id"], a, b


def test_token_order_queries(spark, odd_dir, odd_files):
    type_pairs, calls, decls = Counter(), Counter(), Counter()
    for fid, a, b in _pairs(odd_files):
        type_pairs[(a[2], b[2])] += 1
        if a[2] == "Identifier" and b[3] == b"(":
            calls[a[3][:256].decode()] += 1
        if a[3] in (b"int", b"char") and b[2] == "Identifier":
            decls[(fid, b[3][:256].decode(), a[3].decode())] += 1
    got = {(r.first_type, r.second_type): r.pairs for r in sequences.token_type_bigrams(spark, odd_dir).collect()}
    assert got == dict(type_pairs)
    got = {r.lexeme: r.call_sites for r in sequences.call_site_counts(spark, odd_dir).collect()}
    assert got == dict(calls)
    got = {(r.file_id, r.lexeme, r.declared_type): r.declarations for r in sequences.declared_identifiers(spark, odd_dir).collect()}
    assert got == dict(decls)


def test_adjacent_operators_and_balance(spark, odd_dir, odd_files):
    ops = Counter()
    balance = {}
    for f in odd_files:
        toks = list(M.lex(f["content"]))
        for a, b in zip(toks, toks[1:]):
            if a[2] == b[2] == "Operator" and a[0] == b[0] and b[1] == a[1] + 1:
                ops[(a[3] + b[3]).decode()] += 1
        depth, max_depth, stray, nets = 0, 0, None, Counter()
        for line, col, kind, tok in toks:
            if kind != "Delimiter":
                continue
            nets[tok] += 1
            if tok == b"{":
                depth += 1
            elif tok == b"}":
                depth -= 1
                if depth < 0 and stray is None:
                    stray = (line, col)
            max_depth = max(max_depth, depth)
        balance[f["file_id"]] = (
            nets[b"("] - nets[b")"], nets[b"{"] - nets[b"}"], nets[b"["] - nets[b"]"], max_depth,
            stray[0] if stray else None, stray[1] if stray else None,
        )
    got = {r.pair: r.occurrences for r in sequences.adjacent_operator_pairs(spark, odd_dir).collect()}
    assert got == dict(ops)
    got = {
        r.file_id: (r.paren_net, r.brace_net, r.bracket_net, r.max_brace_depth, r.stray_line, r.stray_col)
        for r in sequences.delimiter_balance(spark, odd_dir).collect()
    }
    assert got == balance


def test_numeric_literals_beyond_int(spark, odd_dir, odd_tokens):
    expected = set()
    for f, _, line, col, kind, tok in odd_tokens:
        if kind == "Numeric Literal" and int(tok) > 2147483647:
            expected.add((f, line, col, len(tok), len(tok.lstrip(b"0"))))
    got = {
        (r.file_id, r.line_no, r.col_no, r.byte_len, r.significant_digits)
        for r in diagnostics.numeric_literals_beyond_int(spark, odd_dir).collect()
    }
    assert got == expected


def test_tokenless_files_and_line_counts(spark, odd_dir, odd_files, odd_tokens):
    expected = {}
    for f in odd_files:
        c = f["content"]
        if not list(M.lex(c)):
            reason = "null" if c is None else "empty" if len(c) == 0 else "blank"
            expected[f["file_id"]] = (reason, M.summary(c)["line_count"])
    got = {r.file_id: (r.reason, r.line_count) for r in snapshot.tokenless_files(spark, odd_dir).collect()}
    assert got == expected
    per_line = Counter((f, line) for f, _, line, _, _, _ in odd_tokens)
    got = {(r.file_id, r.line_no): r.tokens for r in diagnostics.line_token_counts(spark, odd_dir).collect()}
    assert got == dict(per_line)


def test_encoding_audit(spark, odd_dir, odd_files):
    got = {r.file_id: r for r in snapshot.encoding_audit(spark, odd_dir).collect()}
    for f in odd_files:
        r, c = got[f["file_id"]], f["content"]
        if c is None:
            assert not r.has_content and r.byte_len is None
            continue
        cut = c.split(b"\x00", 1)[0]
        assert r.byte_len == len(c)
        assert r.nul_offset == (c.index(b"\x00") if b"\x00" in c else None)
        assert r.ignored_bytes == len(c) - len(cut)
        assert r.high_bytes == sum(1 for b in cut if b >= 0x80)
        assert (r.cr_bytes, r.lf_bytes) == (cut.count(b"\r"), cut.count(b"\n"))
        try:
            c.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.valid_utf8 == valid
        assert r.has_bom == c.startswith(b"\xef\xbb\xbf")


def test_longest_tokens_top(spark, odd_dir, odd_tokens):
    ranked = sorted(odd_tokens, key=lambda t: (-len(t[5]), t[0], t[2], t[3]))[:100]
    got = [(r.file_id, r.line_no, r.col_no, r.byte_len) for r in diagnostics.longest_tokens_top(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(t[0], t[2], t[3], len(t[5])) for t in ranked]
