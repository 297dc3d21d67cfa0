"""Quality rules: plain counts, and a calibrated n-gram model against a fixed threshold.

The model is a logistic regression on hashed word and character n-grams,
trained on labelled documents and turned into probabilities on some that it
has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.llm import text as T
from corpuslex.llm.samples import sample_per_label, with_text
from corpuslex.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
LEAST_PROBABILITY = 0.5
#: Labelled documents per label that the model learns from.
SAMPLE_PER_LABEL = 1500
BITS = 16


def repeated_words(windows: np.ndarray, size: int) -> int:
    """Words that lie in a window which occurs twice or more."""
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    if not len(at):
        return 0
    return int(np.minimum(np.diff(at, append=at[-1] + size), size).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(T.WHITESPACE.encode())]
    return len(lines) - len(set(lines))


def features(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashed words, word pairs and four-byte pieces, as numbers below 2 ** BITS."""
    shift = np.uint64(64 - BITS)
    found = [T.mix(words + np.uint64(1)) >> shift, T.window_hashes(words, 2) >> shift]
    if len(data) >= 4:
        wide = data.astype(np.uint32)
        piece = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
        found.append((piece * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass
class QualityModel:
    """P(good) = sigmoid(scale * mean weight of the features + shift)."""

    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, found: np.ndarray) -> float:
        mean = float(self.weights[found].mean()) if len(found) else 0.0
        return float(1 / (1 + np.exp(-(self.scale * mean + self.shift))))


def _fit_logistic(starts: np.ndarray, index: np.ndarray, share: np.ndarray, label: np.ndarray, steps: int = 80) -> np.ndarray:
    """Weights that fit the labels, by gradient steps with a rate per weight (Adam)."""
    weights, first, second = np.zeros((3, 1 << BITS))
    rows = np.repeat(np.arange(len(label)), np.diff(starts, append=len(index)))
    for t in range(1, steps + 1):
        z = np.bincount(rows, share * weights[index], len(label))
        error = (1 / (1 + np.exp(-z)) - label) / len(label)
        slope = np.bincount(index, share * error[rows], 1 << BITS) + 1e-7 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 1.0 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
    return weights


def _calibrate(mean: np.ndarray, label: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn mean weights into probabilities (Platt's method, Newton steps)."""
    size = max(float(np.abs(mean).std()), 1e-6)
    x = np.stack([mean / size, np.ones(len(mean))], 1)
    # Platt's targets keep the fit finite where the labels part cleanly.
    goal = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (importance * (p - goal)) + 1e-3 * at
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at -= np.clip(step, -2, 2)
    return float(at[0] / size), float(at[1])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for label, text in zip(batch.column("label").to_pylist(), T.texts(batch, "text"), strict=True):
            data = T.text_bytes(text)
            index, times = np.unique(features(data, T.word_hashes(data, *T.word_spans(data))), return_counts=True)
            rows.append({"label": label, "index": index, "share": times / max(times.sum(), 1)})
        if rows:
            yield pa.RecordBatch.from_pylist(
                rows, schema=pa.schema({"label": pa.int32(), "index": pa.list_(pa.int32()), "share": pa.list_(pa.float32())})
            )


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the model on up to ``SAMPLE_PER_LABEL`` documents of each label, 0 and 1.

    A quarter of them only calibrates.  Probabilities follow the labels' shares
    among all labelled rows.  With fewer than two labels every text gets the same
    probability: 1, or 0 where only label 0 is known.
    """
    totals = {int(r[0]): r[1] for r in labels.where(F.col(label_col).isin(0, 1)).groupBy(label_col).count().collect()}
    chosen = sample_per_label(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, SAMPLE_PER_LABEL)
    rows = with_text(docs, chosen, id_col, text_col).select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_counted, "label int, index array<int>, share array<float>").toArrow()
    label = counted["label"].to_numpy().astype(float)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, -30.0 if 0.0 in label else 30.0)
    order = np.lexsort((counted["index"].combine_chunks().value_lengths().to_numpy(), label))
    counted, label = counted.take(order), label[order]
    sizes = counted["index"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    index = counted["index"].combine_chunks().flatten().to_numpy()
    share = counted["share"].combine_chunks().flatten().to_numpy().astype(float)
    rows_of = np.repeat(np.arange(len(label)), sizes)
    unseen = np.arange(len(label)) % 4 == 3
    fit = ~unseen[rows_of]
    fit_sizes = sizes[~unseen]
    weights = _fit_logistic(np.cumsum(fit_sizes) - fit_sizes, index[fit], share[fit], label[~unseen])
    mean = np.bincount(rows_of, share * weights[index], len(label))[unseen]
    known = label[unseen]
    importance = np.where(known == 1, totals[1] / max(known.sum(), 1), totals[0] / max((1 - known).sum(), 1))
    importance *= len(known) / importance.sum()
    return QualityModel(weights.astype(np.float32), *_calibrate(mean, known, importance))


def _measure(text: bytes, model: QualityModel) -> tuple:
    data = T.text_bytes(text)
    starts, ends = T.word_spans(data)
    words = T.word_hashes(data, starts, ends)
    return (
        len(words),
        int((~T.IS_SPACE[data] & ((data & 0xC0) != 0x80)).sum()),
        int(SYMBOLS[data].sum()),
        duplicate_lines(text),
        repeated_words(T.window_hashes(words, 8), 8),
        model.probability(features(data, words)),
    )


MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, probability double"


def _scorer(model, text_col: str, names: list[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measure(text, model.value) for text in T.texts(batch, text_col)]
            frame = pd.DataFrame(rows, columns=names)
            columns = {c: batch.column(c) for c in batch.schema.names if c != "__text"}
            yield pa.RecordBatch.from_pydict(columns | {c: pa.array(frame[c]) for c in names})

    return score


def apply_rules(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, the counts, probability, base_failed and kept.

    Null counts as empty.  A text fails the base rules with fewer than 20 words,
    or with over 30% of its words in repeated 8-word windows.  It is kept if it
    does not fail them and the model gives it at least 0.5.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("__text")).mapInArrow(
        _scorer(shared, "__text", names), f"id {kind}, {MEASURES}"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= LEAST_PROBABILITY)
    )


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns, in one pass over them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text in T.texts(batch, text_col):
                words, _, _, _, repeated, probability = _measure(text, shared.value)
                failed = words < LEAST_WORDS or 100 * repeated > MOST_REPEATED * words
                kept.append(not failed and probability >= LEAST_PROBABILITY)
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts and verdicts for all documents."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, train(docs, read_table(spark, data_dir, "labels")))
