"""Fill-in-the-middle documents, cut and put together from compressed frames.

``store_frames`` keeps every text as independent Zstandard frames, with the
running numbers of its bytes, characters and units at the end of each.  A unit
is a word with the white space before it; white space at the end of a text is
one more.  ``fill_in_middle`` finds the two cuts of a document from the running
numbers, decompresses only the frames that hold them, and moves all others
unopened.  Its output is framed as well, so long texts are read piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslex.llm.text import IS_SPACE, text_bytes, word_spans
from corpuslex.sources.tables import fresh_folder, read_table

#: Marks before the prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Bytes after which a frame ends with the next unit.
FRAME_BYTES = 1 << 16
FRAMES = "frames array<binary>, byte_ends array<bigint>"
STORED = FRAMES + ", char_ends array<bigint>, unit_ends array<bigint>, marked boolean"


def _unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a text end, in bytes."""
    ends = word_spans(data)[1]
    return np.append(ends, len(data)) if len(data) and IS_SPACE[data[-1]] else ends


def _chars(data: bytes) -> int:
    """Number of characters of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


@cache
def _packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor()


@cache
def _unpacker() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def frame_text(text: bytes, frame_bytes: int = FRAME_BYTES) -> dict:
    """The row that stores a text: its frames and the running totals at their ends."""
    ends = _unit_ends(text_bytes(text))
    cuts, frames, chars, start = [], [], [], 0
    while start < len(text):
        unit = min(int(np.searchsorted(ends, start + frame_bytes)), len(ends) - 1)
        cuts.append(unit + 1)
        part = text[start : int(ends[unit])]
        frames.append(_packer().compress(part))
        chars.append(_chars(part))
        start = int(ends[unit])
    return {
        "frames": frames, "byte_ends": [int(ends[c - 1]) for c in cuts], "char_ends": list(accumulate(chars)),
        "unit_ends": cuts, "marked": any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)),
    }


def stream(frames: list[bytes]) -> Iterator[bytes]:
    """The text of frames in order, one frame at a time."""
    return (_unpacker().decompress(frame) for frame in frames)


class FramedText:
    """A stored text that is opened only where it is cut."""

    def __init__(self, row: dict):
        self.frames, self.byte_ends = row["frames"], row["byte_ends"]
        self.char_ends, self.unit_ends = row["char_ends"], row["unit_ends"]
        self.n_units = self.unit_ends[-1] if self.unit_ends else 0
        self.opened: dict[int, bytes] = {}

    def _open(self, frame: int) -> bytes:
        if frame not in self.opened:
            self.opened[frame] = next(stream([self.frames[frame]]))
        return self.opened[frame]

    def locate(self, unit: int) -> tuple[int, int, int]:
        """(frame, bytes into it, characters before) of the end of the first ``unit`` units."""
        frame = int(np.searchsorted(self.unit_ends, unit, "right"))
        before = self.unit_ends[frame - 1] if frame else 0
        chars = self.char_ends[frame - 1] if frame else 0
        if unit == before:
            return frame, 0, chars
        data = self._open(frame)
        at = int(_unit_ends(text_bytes(data))[unit - before - 1])
        return frame, at, chars + _chars(data[:at])

    def between(self, start: tuple[int, int, int], stop: tuple[int, int, int]) -> Iterator[bytes | int]:
        """The text between two cuts: bytes of opened frames, numbers of whole ones."""
        (first, a, _), (last, b, _) = start, stop
        for frame in range(first, last + (b > 0)):
            from_, to = a if frame == first else 0, b if frame == last else None
            yield frame if from_ == 0 and to is None else self._open(frame)[from_:to]


def reorder(row: dict, key: str, rate: int, spm_share: int) -> dict:
    """The row of one document in its fill-in-the-middle form, framed anew only around cuts and marks."""
    text = FramedText(row)
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    out = {"n": text.n_units, "form": "plain", "prefix_chars": None, "middle_chars": None}
    if not text.n_units or row["marked"] or draws[2] % 100 >= rate:
        return out | {"frames": row["frames"], "byte_ends": row["byte_ends"]}
    low, high = (text.locate(u) for u in sorted(draw % (text.n_units + 1) for draw in draws[:2]))
    ends = (0, 0, 0), (len(text.frames), 0, text.char_ends[-1])
    spans = {PREFIX: (ends[0], low), MIDDLE: (low, high), SUFFIX: (high, ends[1])}
    form = "spm" if draws[3] % 100 < spm_share else "psm"
    frames, sizes, loose = [], [], b""
    for mark in FORMS[form]:
        loose += mark
        for part in text.between(*spans[mark]):
            if isinstance(part, bytes):
                loose += part
                continue
            frames += [_packer().compress(loose), text.frames[part]] if loose else [text.frames[part]]
            whole = text.byte_ends[part] - (text.byte_ends[part - 1] if part else 0)
            sizes += [len(loose), whole] if loose else [whole]
            loose = b""
    if loose:
        frames.append(_packer().compress(loose))
        sizes.append(len(loose))
    return out | {
        "form": form, "prefix_chars": low[2], "middle_chars": high[2] - low[2], "frames": frames, "byte_ends": list(accumulate(sizes)),
    }


def restore(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of a framed output, piece by piece.

    A first pass finds the marks, a second one reads the parts between them in
    their original order, so no more than a frame is held at a time.
    """
    if form == "plain":
        yield from stream(frames)
        return
    parts: dict[bytes, list[tuple[int, int, int]]] = {mark: [] for mark in FORMS[form]}
    awaited, part = list(FORMS[form]), None
    for frame, data in enumerate(stream(frames)):
        at = 0
        while awaited and (mark_at := data.find(awaited[0], at)) >= 0:
            if part is not None:
                part.append((frame, at, mark_at))
            part, at = parts[awaited[0]], mark_at + len(awaited[0])
            del awaited[0]
        part.append((frame, at, len(data)))
    held, data = -1, b""
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for frame, start, stop in parts[mark]:
            if frame != held:
                held, data = frame, next(stream([frames[frame]]))
            yield data[start:stop]


def _map_rows(convert, schema: StructType, held_bytes: int = 1 << 24):
    """An Arrow function that converts rows one by one and hands them on in batches of bounded size.

    ``convert`` takes the columns after the first as a dictionary; the first is passed on.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, int(batch.num_rows * held_bytes / max(batch.nbytes, 1)))
            for k in range(0, batch.num_rows, step):
                rows = batch.slice(k, step)
                made = [convert(row) for row in rows.to_pylist()]
                columns = [rows.column(0), *(pa.array([m[f.name] for m in made], f.type) for f in list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return run


def _with_id(docs: DataFrame, id_col: str, columns: str) -> StructType:
    return StructType([docs.schema[id_col], *StructType.fromDDL(columns)])


def store_frames(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Write every text as frames to the new folder ``path``; returns the stored rows.

    One row per row of ``docs``.  Null and empty texts have no frames.  Other
    columns are not read, whatever their names.
    """
    def frame(row: dict) -> dict:
        return frame_text(row["__text"] or b"", frame_bytes)

    schema = _with_id(docs, id_col, STORED)
    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("__text"))
    rows.mapInArrow(_map_rows(frame, schema), schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: int = 42, rate: int = 50, spm_share: int = 80) -> DataFrame:
    """Move the middle of ``rate`` percent of the stored texts to their end.

    A hash of ``seed`` and the id picks the documents, the two cuts and the
    order of parts, so reruns agree and repeated rows come out alike; a null id
    counts as the word ``null``.  Documents that are empty or hold a mark stay
    plain.  Columns: id, n (units), form, prefix_chars, middle_chars (null if
    plain), and the output as ``frames`` with ``byte_ends``.
    """
    def convert(row: dict) -> dict:
        return reorder(row, f"{seed}:{row['__key']}", rate, spm_share)

    schema = _with_id(stored, id_col, "n bigint, form string, prefix_chars bigint, middle_chars bigint, " + FRAMES)
    rows = stored.withColumn("__key", F.coalesce(F.col(id_col).cast("string"), F.lit("null")))
    return rows.mapInArrow(_map_rows(convert, schema), schema)


def output_texts(infilled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, form, text) of framed outputs."""
    schema = _with_id(infilled, id_col, "form string, text string")

    def join(row: dict) -> dict:
        return {"form": row["form"], "text": b"".join(stream(row["frames"])).decode("utf-8", "replace")}

    return infilled.select(id_col, "form", "frames").mapInArrow(_map_rows(join, schema), schema)


def _digest(parts: Iterator[bytes]) -> str:
    state = hashlib.sha256()
    for part in parts:
        state.update(part)
    return state.hexdigest()


def digest_outputs(infilled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The outputs with the SHA-256 of each and of the text restored from it, without their frames."""
    kept = [c for c in infilled.columns if c not in ("frames", "byte_ends")]
    schema = StructType([infilled.schema[c] for c in kept]).add("output_sha256", "string").add("restored_sha256", "string")

    def digests(row: dict) -> dict:
        frames = row["frames"]
        return row | {"output_sha256": _digest(stream(frames)), "restored_sha256": _digest(restore(frames, row["form"]))}

    return infilled.select(*kept, "frames").mapInArrow(_map_rows(digests, schema), schema)


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, as digests of the output and of the restored text."""
    stored = store_frames(read_table(spark, data_dir, "documents"), fresh_folder(spark, "text-frames"))
    return digest_outputs(fill_in_middle(stored))
