"""Call graphs, recursion and copied passages against a plain pass over the model's tokens."""

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import lexer_model as M
from corpuslex.operators.components import strongly_connected
from corpuslex.plans import calls


def _names_and_places(data):
    """(class, kept bytes, line, column) of a file's tokens."""
    return [(kind, tok[:256], line, col) for line, col, kind, tok in M.lex(data)]


def _calls(data):
    """(caller, callee) of every call, callee None for a definition."""
    tokens = [(kind, text) for kind, text, _, _ in _names_and_places(data)]
    caller, k = None, 0
    while k < len(tokens):
        if tokens[k] in (("Keyword", b"int"), ("Keyword", b"char")) and [t[0] for t in tokens[k + 1 : k + 2]] == ["Identifier"]:
            end = k + 3
            while end < len(tokens) and tokens[end] not in (("Delimiter", b"("), ("Delimiter", b")")):
                end += 1
            if tokens[k + 2 : k + 3] == [("Delimiter", b"(")] and tokens[end : end + 2] == [("Delimiter", b")"), ("Delimiter", b"{")]:
                caller, k = tokens[k + 1][1].decode(), end + 2
                yield caller, None
            else:
                k += 2
            continue
        if caller and tokens[k][0] == "Identifier" and tokens[k + 1 : k + 2] == [("Delimiter", b"(")]:
            yield caller, tokens[k][1].decode()
        k += 1


CODE = [
    b"int f ( int a ) { g(a); return f ( a - 1 ); } int g() { int h(); h(1)(2); \x85g(3); if (x) {} }",
    b"char h(char c, int d) { (f)(1); f (2); \"f(3)\" } int int k(int q) { k2(); int\nk2 (); } int p(g(1)) { not_a_body(); }",
    b"int" + b" big(" + b" v" * 30000 + b") { big2(); }",
    b"int " + b"n" * 300 + b"() { " + b"n" * 299 + b"(); }",
    None,
    b"calls_nothing(); int r() { } }",
]


def test_calls_match_a_plain_scan(spark, small_dir):
    rows = [(k % 2, content) for k, content in enumerate(CODE)]
    table = pq.read_table(os.path.join(small_dir, "source_files.parquet"), columns=["repo_id", "content"])
    rows += zip(*(table[c].to_pylist() for c in ("repo_id", "content")), strict=True)
    counts = Counter((repo, *pair) for repo, content in rows for pair in _calls(content))
    expected = {(r, a, b): (n, (r, b, None) in counts) for (r, a, b), n in counts.items() if b}
    found = calls.find_calls(spark.createDataFrame(rows, "repo_id long, content binary"), "repo_id", "content").collect()
    assert {(r.repo_id, r.caller, r.callee): (r.calls, r.defined) for r in found} == expected
    assert len(found) == len(expected) > 50


def _components(edges):
    """Nodes on cycles with the smallest node of their component, by following all edges."""
    ahead = defaultdict(set)
    for u, v in edges:
        ahead[u].add(v)
    reach = {}
    for node in list(ahead):
        seen, todo = set(), [node]
        while todo:
            new = ahead[todo.pop()] - seen if todo else set()
            seen |= new
            todo += new
        reach[node] = seen
    return {u: min(v for v in reach[u] if u in reach.get(v, ())) for u in reach if u in reach[u]}


def test_cycles_match_following_all_edges(spark):
    draw = random.Random(1)
    graphs = {g: [(draw.randrange(70), draw.randrange(70)) for _ in range(85)] for g in range(9)}
    graphs[9] = [(k, (k + 1) % 1000) for k in range(1000)] + [(5, 1000), (1000, 1001)]  # a long cycle and a way out
    edges = [(g, *edge) for g, pairs in graphs.items() for edge in pairs] + [(3, 5, None), (None, 1, 1)]
    found = strongly_connected(spark.createDataFrame(edges, "g long, a long, b long")).collect()
    assert {(r.g, r.id): r.component for r in found} == {(g, u): c for g, pairs in graphs.items() for u, c in _components(pairs).items()}
    assert len(found) == len({(r.g, r.id) for r in found})


def test_cycles_of_a_graph_too_large_for_one_task(spark):
    draw = random.Random(2)
    pairs = [(draw.randrange(40), draw.randrange(40)) for _ in range(55)] + [(100 + k, 100 + (k + 1) % 12) for k in range(12)]
    found = strongly_connected(spark.createDataFrame([("g", *p) for p in pairs], "g string, a long, b long"), in_memory=9).collect()
    assert {r.id: r.component for r in found} == _components(pairs)
    assert len(found) == len({r.id for r in found}) > 12


def test_recursive_functions_stay_within_their_repository(spark, scratch):
    code = [(1, b"int a(){b();} int b(){c();a();} int c(){c();}"), (2, b"int a(){b();}"), (3, b"int b(){a();}"), (2, b"int z(){z();a();}")]
    spark.createDataFrame(code, "repo_id long, content binary").write.parquet(os.path.join(scratch, "source_files.parquet"))
    found = {tuple(r) for r in calls.recursive_functions(spark, scratch).collect()}
    assert found == {(1, "a", "a", 2), (1, "b", "a", 2), (1, "c", "c", 1), (2, "z", "z", 1)}


def _passages(docs, size):
    """Copied passages by comparing all windows."""
    tokens = {i: _names_and_places(data) for i, data in docs}
    shapes = {i: [k if k == "Identifier" else (k, text) for k, text, _, _ in t] for i, t in tokens.items()}
    holders = defaultdict(set)
    for i, s in shapes.items():
        for k in range(len(s) - size + 1):
            holders[tuple(s[k : k + size])].add(i)
    for i, s in shapes.items():
        copied = [k for k in range(len(s) - size + 1) if len(holders[tuple(s[k : k + size])]) > 1]
        inside = sorted({k + j for k in copied for j in range(size)})
        starts = [k for k in inside if k - 1 not in set(inside)]
        ends = [k for k in inside if k + 1 not in set(inside)]
        for a, b in zip(starts, ends, strict=True):
            other = min(holders[tuple(s[a : a + size])] - {i})
            yield i, *tokens[i][a][2:], *tokens[i][b][2:], b - a + 1, other
