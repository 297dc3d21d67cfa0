"""Token rules, case by case, on inputs built here."""

import pytest
from pyspark.sql import functions as F

from corpuslex.operators.summary import summarize_corpus, summarize_documents
from corpuslex.operators.tokens import tokenize

K, I, N, O, D, X = "Keyword", "Identifier", "Numeric Literal", "Operator", "Delimiter", "Invalid"

# Inputs by rule, each with its tokens as (class, lexeme, line, column).
RULES = {
    "only space, tab, CR and LF part tokens": [
        (b"u v\tw\rx\ny", [(I, b"u", 0, 0), (I, b"v", 0, 2), (I, b"w", 0, 4), (I, b"x", 0, 6), (I, b"y", 1, 0)]),
        (b"p\x0b q\x0c", [(I, b"p", 0, 0), (X, b"\x0b", 0, 1), (I, b"q", 0, 3), (X, b"\x0c", 0, 4)]),
        (b"\xc2\xa0k", [(X, b"\xc2\xa0k", 0, 0)]),  # a no-break space
    ],
    "names take letters, digits and underscores": [
        (b"__ Z9_z9 k", [(I, b"__", 0, 0), (I, b"Z9_z9", 0, 3), (I, b"k", 0, 9)]),
        (b"obj->len", [(I, b"obj", 0, 0), (O, b"-", 0, 3), (O, b">", 0, 4), (I, b"len", 0, 5)]),
        (b"tail$", [(I, b"tail", 0, 0), (X, b"$", 0, 4)]),
    ],
    "keywords are whole names in lower case": [
        (b"for forty _for For", [(K, b"for", 0, 0), (I, b"forty", 0, 4), (I, b"_for", 0, 10), (I, b"For", 0, 15)]),
        (b"do{return}", [(K, b"do", 0, 0), (D, b"{", 0, 2), (K, b"return", 0, 3), (D, b"}", 0, 9)]),
    ],
    "numbers are digits alone": [
        (b"00 12*8", [(N, b"00", 0, 0), (N, b"12", 0, 3), (O, b"*", 0, 5), (N, b"8", 0, 6)]),
        (b"1e9 6,5", [(X, b"1e9", 0, 0), (N, b"6", 0, 4), (D, b",", 0, 5), (N, b"5", 0, 6)]),
        (b"2.50", [(N, b"2", 0, 0), (X, b".50", 0, 1)]),
    ],
    "operators and delimiters are single bytes": [
        (b"<<=", [(O, b"<", 0, 0), (O, b"<", 0, 1), (O, b"=", 0, 2)]),
        (b"m[++j];", [
            (I, b"m", 0, 0), (D, b"[", 0, 1), (O, b"+", 0, 2), (O, b"+", 0, 3), (I, b"j", 0, 4), (D, b"]", 0, 5), (D, b";", 0, 6),
        ]),
    ],
    "a bad byte or digits run into a name spoil all up to white space": [
        (b"4th(1); ok", [(X, b"4th(1);", 0, 0), (I, b"ok", 0, 8)]),
        (b"q&&r\n%d", [(I, b"q", 0, 0), (X, b"&&r", 0, 1), (X, b"%d", 1, 0)]),
        (b"'\\0' // why?", [(X, b"'\\0'", 0, 0), (O, b"/", 0, 5), (O, b"/", 0, 6), (I, b"why", 0, 8), (X, b"?", 0, 11)]),
    ],
    "columns count bytes, and only LF starts a line": [
        ("ß=ü\r\n\tn".encode(), [(X, "ß=ü".encode(), 0, 0), (I, b"n", 1, 1)]),
        (b"g\r\rh\n\n\ni", [(I, b"g", 0, 0), (I, b"h", 0, 3), (I, b"i", 3, 0)]),
    ],
    "the first NUL ends the input": [
        (b"seen\x00hidden", [(I, b"seen", 0, 0)]),
        (b"\x00", []),
    ],
    "white space alone gives nothing": [(b"", []), (b"\r\n\r\n\t ", [])],
}
CASES = [case for cases in RULES.values() for case in cases]


@pytest.fixture(scope="module")
def case_tokens(spark):
    df = spark.createDataFrame([(i, bytearray(c)) for i, (c, _) in enumerate(CASES)], "doc_id long, text binary")
    rows = tokenize(df).collect()
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append((r.line_no, r.col_no, r.token_type, bytes(r.lexeme_bytes)))
    return got


@pytest.mark.parametrize("index", range(len(CASES)))
def test_token_cases(case_tokens, index):
    expected = sorted((line, col, t, lex) for t, lex, line, col in CASES[index][1])
    assert sorted(case_tokens.get(index, [])) == expected


def _one(spark, data: bytes | None):
    df = spark.createDataFrame([(1, None if data is None else bytearray(data))], "doc_id long, text binary")
    return summarize_documents(df).collect()[0]


def test_summary_counts_each_class(spark):
    s = _one(spark, b"while (n1 > 0) { n1 = n1 - 3; }\n#endif 5G 12\n")
    assert (s.keywords, s.identifiers, s.numeric_literals, s.operators, s.delimiters, s.invalid_tokens) == (1, 3, 3, 3, 5, 2)
    assert (s.total_tokens, s.valid_tokens, s.line_count, s.longest_token) == (17, 15, 3, 6)


@pytest.mark.parametrize("data,lines", [(None, 1), (b"", 1), (b"\n\n", 3), (b"k\r", 1), (b"k\n\x00\n\n", 2)])
def test_lines_are_line_feeds_before_a_nul_plus_one(spark, data, lines):
    assert _one(spark, data).line_count == lines


@pytest.mark.parametrize("data,longest", [(b"{;}", 0), (b"<\n77777 u", 5), (b"ok ~~~~~~~ ok", 7)])
def test_longest_token_leaves_out_operators_and_delimiters(spark, data, longest):
    assert _one(spark, data).longest_token == longest


def test_length_cap(spark):
    cases = [b"a" * 256, b"9" * 257, b"@" + "é".encode() * 150, b"x" * 300 + b" " + b"y"]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "doc_id long, text binary")
    rows = {(r.doc_id, r.col_no): r for r in tokenize(df).collect()}
    assert not rows[(0, 0)].truncated and rows[(0, 0)].byte_len == 256
    assert rows[(1, 0)].truncated and rows[(1, 0)].byte_len == 257 and rows[(1, 0)].token_type == N
    assert bytes(rows[(1, 0)].lexeme_bytes) == b"9" * 256
    r = rows[(2, 0)]
    assert (r.token_type, r.byte_len, len(bytes(r.lexeme_bytes))) == (X, 301, 256)
    assert r.lexeme.endswith("�")
    assert bytes(r.lexeme_bytes) == (b"@" + "é".encode() * 150)[:256]
    # The dropped bytes still advance the column of later tokens.
    assert rows[(3, 301)].lexeme == "y"
    s = summarize_documents(df).where(F.col("doc_id") == 1).collect()[0]
    assert s.longest_token == 257 and s.invalid_tokens == 0


def test_string_input_counts_utf8_bytes(spark):
    df = spark.createDataFrame([(1, "é x\u0000 y"), (2, None), (3, "  ")], "doc_id long, text string")
    rows = tokenize(df).collect()
    assert sorted((r.doc_id, r.col_no, r.lexeme) for r in rows) == [(1, 0, "é"), (1, 3, "x")]


def test_corpus_summary_adds_documents(spark):
    df = spark.createDataFrame(
        [(1, "a", bytearray(b"int a;\n")), (2, "a", bytearray(b"+")), (3, "b", None)],
        "doc_id long, grp string, text binary",
    )
    docs = summarize_documents(df, keep=["grp"])
    total = summarize_corpus(docs).collect()[0]
    assert (total.doc_count, total.total_tokens, total.line_count, total.longest_token) == (3, 4, 4, 3)
    by = {r.grp: r for r in summarize_corpus(docs, by=["grp"]).collect()}
    assert by["a"].doc_count == 2 and by["b"].total_tokens == 0 and by["b"].line_count == 1
    empty = summarize_corpus(docs.where(F.lit(False))).collect()
    assert len(empty) == 1 and empty[0].doc_count == 0 and empty[0].total_tokens == 0
