"""Lexing one huge file in many tasks, as if it were scanned in one go.

The file is cut into byte ranges.  A first pass notes for each range how many
lines it has and how it would leave a token that runs into it.  Running over
these few values gives the line, the column and the open token at every
range's start.  In a second pass each task reads its range from the first token
that begins there, follows the last one to its end beyond the range, and hands
on pieces of text that the usual token patterns take apart.  The file is
read twice; nothing of it is shuffled, and no task holds more than a block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.tokens import TOKEN_COLUMNS, tokenize
from corpuslex.sources.files import open_store, qualified
from corpuslex.sources.tables import materialize, spark_parallelism

#: Bytes that one task lexes at most, and those that it reads and hands on at a time.
RANGE_BYTES = 32 << 20
BLOCK_BYTES = 1 << 18
#: Tasks of each pass at most; beyond that a task takes several ranges.
MAX_TASKS = 10_000

_BLANKS = b" \t\r\n"
_WORD = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"
_TOKEN = re.compile(G.TOKEN_PATTERN.encode())
#: Tokens without blanks between them, up to one that only a blank can end.
_CLOSED = re.compile(rb"(?:[A-Za-z_][A-Za-z0-9_]*+|[0-9]++(?![A-Za-z_])|[-+=<>*/;,(){}\[\]])*+")

#: What may be open where a range starts: nothing, an identifier, digits, or an invalid token.
#: Each byte stands for such a token, as the text after it goes on in the same way.
OPEN = (b"", b"a", b"0", b"@")


def open_token(data: bytes) -> int:
    """Where the token begins that the end of ``data`` leaves open; its length if there is none."""
    tail = max(map(data.rfind, (b" ", b"\t", b"\r", b"\n"))) + 1
    closed = _CLOSED.match(data, tail).end()
    return closed if closed < len(data) else len(data.rstrip(_WORD))


def left_open(before: bytes, data: bytes) -> bytes:
    """The one of ``OPEN`` that stands after ``data`` if ``before`` stood before it."""
    data = before + data
    token = data[open_token(data):]
    if not token:
        return b""
    if token.isdigit():
        return b"0"
    return b"a" if token[:1] in _WORD and not token[:1].isdigit() else b"@"


def shortened(token: bytes) -> tuple[bytes, int]:
    """A token of the same class and first 256 bytes, and how many bytes it lacks."""
    if len(token) <= G.MAX_TOKEN_LEN + 1:
        return token, 0
    return token[: G.MAX_TOKEN_LEN] + (b"0" if token.isdigit() else b"a"), len(token) - G.MAX_TOKEN_LEN - 1


def _blocks(file: pa.NativeFile, start: int, end: int | None, size: int) -> Iterator[tuple[bytes, bool]]:
    """The bytes from ``start`` to ``end`` in blocks, up to the first NUL; and whether that or the file's end is reached."""
    file.seek(start)
    while end is None or start < end:
        wanted = size if end is None else min(size, end - start)
        block = file.read(wanted)
        start += len(block)
        text, nul, _ = block.partition(b"\0")
        over = bool(nul) or len(block) < wanted
        yield text, over
        if over:
            return


def _survey(uri: str, range_bytes: int, block_bytes: int):
    """Per range: its line feeds, the bytes after the last one, whether input ends there, and what it leaves open."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, _ = open_store(uri)
        for batch in batches:
            for number in batch.column("number").to_pylist():
                lines, column, ended, states = 0, 0, False, list(OPEN)
                with store.open_input_file(path) as file:
                    for text, ended in _blocks(file, number * range_bytes, (number + 1) * range_bytes, block_bytes):
                        feeds = text.count(b"\n")
                        lines, column = lines + feeds, len(text) - text.rfind(b"\n") - 1 if feeds else column + len(text)
                        states = [left_open(state, text) for state in states]
                yield pa.RecordBatch.from_pydict({
                    "number": [number], "lines": [lines], "column": [column], "ended": [ended],
                    "states": pa.array([[OPEN.index(s) for s in states]], pa.list_(pa.int32())),
                })

    return survey


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and open token at the start of each range that holds input; ranges come in order."""
    line, column, state, ended = 0, 0, 0, False
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if ended:
                return
            found.append({"number": row["number"], "line": line, "column": column, "state": state})
            column = row["column"] if row["lines"] else column + row["column"]
            line, state, ended = line + row["lines"], row["states"][state], row["ended"]
            if ended:
                break
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema(
                [("number", pa.int64()), ("line", pa.int64()), ("column", pa.int64()), ("state", pa.int32())]
            ))


class _Cutter:
    """Cuts text read in blocks between tokens, and knows the position of every piece."""

    def __init__(self, line: int, column: int, before: bytes):
        self.line, self.column = line, column
        self.held, self.lacking = before, 0
        self.foreign = bool(before)  # the open token belongs to an earlier range

    def _piece(self, text: bytes, lacking: int = 0) -> tuple[int, int, int, bytes]:
        piece = (self.line, self.column, lacking, text)
        feeds = text.count(b"\n")
        self.line += feeds
        self.column = len(text) - text.rfind(b"\n") - 1 if feeds else self.column + len(text) + lacking
        return piece

    def close(self) -> Iterator[tuple[int, int, int, bytes]]:
        """The open token, at its end."""
        if self.foreign:
            self.column += len(self.held) - 1 + self.lacking  # its first byte only stood for what came before
        elif self.held:
            text, more = shortened(self.held)
            yield self._piece(text, self.lacking + more)
        self.held, self.lacking, self.foreign = b"", 0, False

    def finish_token(self, text: bytes) -> tuple[list[tuple[int, int, int, bytes]], bytes]:
        """Go on with the open token; returns it once it has ended, and what is left of the text."""
        if not self.held:
            return [], text
        joined = self.held + text
        end = _TOKEN.match(joined).end()
        self.held = joined[:end]
        if end < len(joined):
            return list(self.close()), joined[end:]
        self.held, more = shortened(self.held)
        self.lacking += more
        return [], b""

    def add(self, text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
        """Pieces up to the token that the text leaves open."""
        done, text = self.finish_token(text)
        yield from done
        if text:
            end = open_token(text)
            if end:
                yield self._piece(text[:end])
            self.held = text[end:]


def _cut(uri: str, range_bytes: int, block_bytes: int):
    """The pieces of text that begin in each range."""
    def pieces(start: dict) -> Iterator[tuple[int, int, int, bytes]]:
        store, path, _ = open_store(uri)
        cutter = _Cutter(start["line"], start["column"], OPEN[start["state"]])
        first, end = start["number"] * range_bytes, (start["number"] + 1) * range_bytes
        with store.open_input_file(path) as file:
            over = False
            for text, over in _blocks(file, first, end, block_bytes):
                yield from cutter.add(text)
            if cutter.foreign and not over:
                return  # nothing begins in this range
            if cutter.held and not over:
                for text, _ in _blocks(file, end, None, block_bytes):
                    done, _ = cutter.finish_token(text)
                    yield from done
                    if done:
                        return
            yield from cutter.close()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["first_line", "first_col", "lacking", "text"]
        for batch in batches:
            for start in batch.to_pylist():
                for piece in pieces(start):
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in piece], names)

    return cut


def tokenize_file(
    spark: SparkSession, path: str, range_bytes: int | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per token of the file at ``path``, positions counted from its start.

    Columns are those of ``tokenize`` without an id.  Ranges default to the
    file's share per core, 32 MB at most; their size never changes the result.
    A token longer than a range is followed to its end, but never held whole.
    """
    uri = qualified(spark, path)
    store, inner, _ = open_store(uri)
    size = store.get_file_info(inner).size
    if size is None:
        raise FileNotFoundError(f"no file {path}")
    share = range_bytes or min(RANGE_BYTES, max(BLOCK_BYTES, -(-size // spark_parallelism(spark))))
    count = -(-size // share)
    tasks = min(max(count, 1), MAX_TASKS)
    numbers = spark.range(0, count, 1, tasks).withColumnRenamed("id", "number")
    surveyed = materialize(numbers.mapInArrow(
        _survey(uri, share, block_bytes), "number bigint, lines bigint, column bigint, ended boolean, states array<int>"
    ), "ranges")
    # One short row per range: 100 TB give three million.
    in_order = surveyed.repartition(1).sortWithinPartitions("number")
    starts = materialize(in_order.mapInArrow(_starts, "number bigint, line bigint, column bigint, state int"), "range-starts")
    pieces = starts.repartition(tasks).mapInArrow(
        _cut(uri, share, block_bytes), "first_line bigint, first_col bigint, lacking bigint, text binary"
    )
    tokens = tokenize(pieces, ["first_line", "first_col", "lacking"], "text")
    return tokens.withColumns({
        "line_no": F.col("first_line") + F.col("line_no"),
        "col_no": F.when(F.col("line_no") == 0, F.col("first_col")).otherwise(0) + F.col("col_no"),
        "byte_len": F.col("byte_len") + F.col("lacking"),
    }).select(*TOKEN_COLUMNS)
