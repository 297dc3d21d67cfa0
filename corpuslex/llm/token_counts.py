"""Token counts of documents under a SentencePiece model, without keeping the tokens.

Texts are cut into parts at boundaries that no piece of the model can cross,
the parts of many short texts or of one long text are encoded together in
batches of about equal bytes, and only lengths leave the batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from corpuslex.llm.text import texts
from corpuslex.sources.tables import read_table

#: Characters after which a long text is cut at the next safe boundary.
PART_CHARS = 1 << 14
#: Bytes of text that are encoded in one call, give or take a part.
BATCH_BYTES = 1 << 20
SPACE = "▁"


class PieceCounter:
    """Counts pieces as the SentencePiece library gives them, part by part.

    Merges never leave a piece of the vocabulary, so two neighbouring characters
    that no piece holds in a row separate what stands before and after them.
    The encoder puts a space before every text; a part that begins with a space
    therefore leaves it out, and one that begins with a character which no piece
    joins to a space counts one piece less.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.joined = {piece[k : k + 2] for piece in pieces for k in range(len(piece) - 1)}
        # Without byte fallback, unknown characters in a row make one piece.
        self.any_boundary = any(self.processor.is_byte(i) for i in range(size))
        # Models that rewrite their input get whole texts.
        self.splits = self.processor.normalize("a  ﬁ\n") == f"{SPACE}a{SPACE}{SPACE}ﬁ\n"

    def _is_boundary(self, text: str, at: int) -> bool:
        before, after = text[at - 1 : at + 1].replace(" ", SPACE)
        if before + after in self.joined:
            return False
        if after == SPACE:
            return at + 1 < len(text)
        return self.any_boundary and SPACE + after not in self.joined

    def parts(self, text: str) -> Iterator[tuple[str, int]]:
        """The text in parts, each with the pieces to take off its count."""
        start, surplus, at = 0, 0, PART_CHARS
        while self.splits and at < len(text):
            if not self._is_boundary(text, at):
                at += 1
                continue
            yield text[start:at], surplus
            surplus = int(text[at] not in (" ", SPACE))
            start = at + 1 - surplus
            at = start + PART_CHARS
        yield text[start:], surplus

    def count(self, values: Iterator[bytes], n: int) -> np.ndarray:
        """Number of pieces of each of ``n`` UTF-8 texts."""
        counts = np.zeros(n, np.int64)
        held, owners, size = [], [], 0

        def encode() -> None:
            encoded = self.processor.encode(held, num_threads=1)
            np.add.at(counts, owners, np.fromiter(map(len, encoded), np.int64, len(encoded)))

        for k, value in enumerate(values):
            for part, surplus in self.parts(value.decode("utf-8", "replace")):
                counts[k] -= surplus
                held.append(part)
                owners.append(k)
                size += len(part.encode())
                if size >= BATCH_BYTES:
                    encode()
                    held, owners, size = [], [], 0
        if held:
            encode()
        return counts


def _count_batches(model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            counts = counter.count(texts(batch, "text"), batch.num_rows)
            sizes = pc.binary_length(batch.column("text").cast(pa.binary())).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts)], [batch.schema.names[0], "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs``, repeated rows and null ids included.

    Counts are those of the whole text, without begin or end tokens.  Null and
    empty texts have none; an empty table gives no rows.  Other columns may
    have any names and are not read.  Bytes that are not UTF-8 count as the
    replacement character.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([docs.schema[id_col]]).add("n_bytes", LongType()).add("n_tokens", LongType())
    return rows.mapInArrow(_count_batches(model), schema)


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counts = count_tokens(read_table(spark, data_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
