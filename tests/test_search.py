"""Phrases found through the token index are those that a plain scan finds."""

import os

import pytest

import lexer_model as M
from corpuslex.operators.search import search_tokens, write_token_index

TEXTS = [
    b"while (x) y;", b"while\n\t( x2 ) while(x", b"a a a a\na b a a", b"7up while ( x", b"@while ( x", b"", None,
    b"int i; while\r\n(\n\nx", b"a", b" \n", b"a" * 300 + b" " + b"a" * 301, b"a\0 a a",
]
PHRASES = ["while ( x", "while(x", "a a", "a  a\na", "a", "x )", "a" * 300, "a" * 299, "@while", "( x while"]


def _scan(phrase):
    wanted = [(kind, token[:256], len(token)) for _, _, kind, token in M.lex(phrase.encode())]
    for doc, text in enumerate(TEXTS):
        tokens = list(M.lex(text))
        for k in range(len(tokens) - len(wanted) + 1):
            run = tokens[k : k + len(wanted)]
            if [(kind, token[:256], len(token)) for _, _, kind, token in run] == wanted:
                yield (doc, *run[0][:2], *run[-1][:2])


def test_search_equals_a_scan(spark, scratch):
    index = f"file:{os.path.join(scratch, 'index')}"
    rows = [(doc, None if text is None else bytearray(text)) for doc, text in enumerate(TEXTS)]
    write_token_index(spark.createDataFrame(rows, "doc_id bigint, text binary").repartition(2), index)
    for phrase in PHRASES:
        assert sorted(map(tuple, search_tokens(spark, index, phrase).collect())) == list(_scan(phrase)), phrase
    with pytest.raises(ValueError):
        search_tokens(spark, index, " \n")
