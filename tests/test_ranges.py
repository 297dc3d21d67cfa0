"""A file lexed in byte ranges gives the tokens of the whole file, wherever the borders fall."""

import os
import random

import pyarrow as pa
import pytest

import lexer_model as M
from corpuslex.operators import ranges

PARTS = [b"int", b" ", b"\n", b"\r\n", b"\t", b"x_1", b"007", b"7up", b"(", b")+", b"\xc3\xa9", b"#", b"a" * 300, b"9" * 280, b"@" * 270]


def _rows(stage, rows, schema):
    return [r for batch in stage(iter([pa.RecordBatch.from_pylist(rows, schema)])) for r in batch.to_pylist()]


def _tokens_in_ranges(path, range_bytes, block_bytes):
    count = -(-os.path.getsize(path) // range_bytes)
    numbers = pa.schema([("number", pa.int64())])
    surveyed = _rows(ranges._survey(path, range_bytes, block_bytes), [{"number": k} for k in range(count)], numbers)
    starts = [r for batch in ranges._starts(iter([pa.RecordBatch.from_pylist(surveyed)])) for r in batch.to_pylist()]
    found = []
    for start in starts:
        for piece in _rows(ranges._cut(path, range_bytes, block_bytes), [start], None):
            for line, col, kind, token in M.lex(piece["text"]):
                found.append((piece["first_line"] + line, col + (0 if line else piece["first_col"]), kind,
                              token[:256], len(token) + piece["lacking"]))
    return found


def test_borders_never_show(scratch):
    rng = random.Random(5)
    path = os.path.join(scratch, "one.c")
    for turn in range(400):
        blanks = turn % 3  # without blanks, with some, with many
        parts = [p for p in PARTS if blanks or p.strip()] + [b" "] * 6 * (blanks // 2)
        data = b"".join(rng.choices(parts, k=rng.randint(1, 40)))
        if turn % 5 == 0:
            data += b"\0int unseen;"
        with open(path, "wb") as file:
            file.write(data)
        expected = [(line, col, kind, token[:256], len(token)) for line, col, kind, token in M.lex(data)]
        assert _tokens_in_ranges(path, rng.randint(1, 400), rng.randint(1, 300)) == expected, data


@pytest.mark.parametrize("data", [b"", b"int a;\nchar b = 7up;\n" * 40 + b"\0int unseen;", b"a+" * 300 + b"z" * 900])
def test_file_is_lexed_in_many_tasks(spark, scratch, data):
    path = os.path.join(scratch, "huge.c")
    with open(path, "wb") as file:
        file.write(data)
    rows = ranges.tokenize_file(spark, f"file:{path}", range_bytes=100, block_bytes=32).collect()
    got = sorted((r.line_no, r.col_no, r.token_type, bytes(r.lexeme_bytes), r.byte_len, r.truncated) for r in rows)
    assert got == [(line, col, kind, t[:256], len(t), len(t) > 256) for line, col, kind, t in M.lex(data)]


def test_missing_file_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        ranges.tokenize_file(spark, f"file:{scratch}/none.c")
