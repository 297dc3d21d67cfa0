"""Quality by nearest-neighbour voting among labelled documents.

Texts become latent-semantic vectors: logarithmic counts of hashed three-byte
pieces, projected on the leading singular directions of a labelled sample.
The sample's vectors are broadcast.  Every document is compared with all of
them, in blocks of exact cosine products, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.llm import text as T
from corpuslex.llm.samples import held_out, sample_per_label, with_text
from corpuslex.sources.tables import read_table

BITS = 12
DIRECTIONS = 64
NEIGHBOURS = 15
#: Labelled documents per label that vote.
SAMPLE_PER_LABEL = 1500
BLOCK = 512

#: Letters count as one of three kinds and digits as one, so that habits of
#: writing show beside the words of a language.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def _pieces(data: np.ndarray, salt: int) -> np.ndarray:
    wide = data.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16 | np.uint32(salt << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(33 - BITS)


def piece_counts(text: bytes) -> np.ndarray:
    """Unit vector of logarithmic counts: half for pieces as written, half for kinds of characters."""
    data = T.text_bytes(text)
    half = 1 << (BITS - 1)
    if len(data) < 3:
        return np.zeros(2 * half, np.float32)
    both = [np.log1p(np.bincount(_pieces(d, k), minlength=half)) for k, d in enumerate((data, _KIND[data]))]
    return np.concatenate([v / np.linalg.norm(v) for v in both]).astype(np.float32)


@dataclass
class Neighbours:
    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        found = (counts - self.centre) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's nearest neighbours, by similarity."""
        if not len(self.good):
            return np.full(len(counts), 0.5)
        cosine = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.good))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-3).astype(float) ** 4
        return np.clip((weight * self.good[near]).sum(1) / weight.sum(1), 0.0, 1.0)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [piece_counts(t).tobytes() for t in T.texts(batch, "text")]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "label": batch.column("label"), "counts": pa.array(counts, pa.binary())})


def fit_neighbours(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Neighbours:
    """Latent directions and vectors of up to ``SAMPLE_PER_LABEL`` labelled documents of each label.

    Without labelled documents every score is 0.5.
    """
    chosen = sample_per_label(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, SAMPLE_PER_LABEL)
    rows = with_text(docs, chosen, id_col, text_col).select(
        F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")
    )
    sample = rows.mapInArrow(_vectors, "id string, label int, counts binary").toArrow().sort_by("id")
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float32).reshape(-1, 1 << BITS)
    good = sample["label"].to_numpy().astype(float)
    if not len(good):
        return Neighbours(np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS, 1), np.float32), np.zeros((0, 1), np.float32), good)
    centre = counts.mean(0)
    centred = counts - centre
    start = np.random.default_rng(7).standard_normal((centred.shape[1], DIRECTIONS + 16), np.float32)
    for _ in range(3):  # subspace iteration on the sample's covariance
        start = np.linalg.qr(centred.T @ (centred @ start))[0]
    _, _, turn = np.linalg.svd(centred @ start, full_matrices=False)
    fitted = Neighbours(centre, (start @ turn.T[:, :DIRECTIONS]).astype(np.float32), np.zeros((0, 1), np.float32), good)
    fitted.vectors = fitted.project(counts)
    return fitted


def score_quality(docs: DataFrame, fitted: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row of ``docs``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                part = batch.slice(k, BLOCK)
                counts = np.stack([piece_counts(t) for t in T.texts(part, "text")])
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "score": pa.array(shared.value.vote(counts))})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of all documents, learned from three of four folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, fit_neighbours(docs, labels.where(~held_out("doc_id", 4, 2))))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
