"""Spelling variants: frequent words and the rarer words one edit away from them.

Letters are hashed to a few symbols.  Two words that differ by one inserted,
deleted or replaced letter have reduced forms that are equal or differ by one
symbol, so the one-edit neighbourhoods of the reduced words, which are small,
are joined with the reduced vocabulary, and the pairs found are verified on the
words themselves.  Reduced words are held as 64-bit codes.  All joins are merge
joins: a vocabulary that is small as a file can be a hundred times larger as a
broadcast table, which the driver would have to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslex.llm.text import mix
from corpuslex.sources.tables import materialize

#: The letters of words; only A to Z have their case folded.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of fewer characters take no part: too many of them are one edit apart by chance.
LEAST_CHARS = 5
#: Symbols that letters are hashed to.
SYMBOLS = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 1) -> DataFrame:
    """(id, word) of every longest run of letters that has ``least_chars`` of them, A to Z in lower case."""
    run = F.lit(f"{LETTERS}{{{least_chars},}}")
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(F.col(text_col), run, 0)).alias("word"))
    is_ascii = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(is_ascii, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words in a row, counted from one, and where each word starts."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))])
    return (mix(points) >> np.uint64(32)) % np.uint64(SYMBOLS) + np.uint64(1), starts


def _powers(n: int) -> np.ndarray:
    """The base to the powers 0 to n - 1."""
    powers = np.full(n, _BASE)
    powers[:1] = 1
    return np.cumprod(powers)


def reduced_codes(words: pa.Array) -> np.ndarray:
    """A code for each word's reduced form: equal for equal forms."""
    symbols, starts = _symbols(words)
    place = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(int(place.max(initial=0)) + 1)[place], out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]


def neighbour_codes(words: np.ndarray) -> np.ndarray:
    """Codes of the reduced words within one edit of the rows of ``words``, symbols of words of one length.

    One row per word: itself, each deletion and each replacement by a higher
    symbol.  Lower symbols and insertions are left to the other word, in whose
    neighbourhood this one is.  Edits with equal results are listed once; the
    others are zero.
    """
    length = words.shape[1]
    powers = _powers(length)
    upto = np.cumsum(words * powers, 1)
    whole = upto[:, -1:]
    # Codes are sums of symbols times powers, so what follows a deletion moves by one division.
    deleted = upto - words * powers + (whole - upto) * np.uint64(pow(int(_BASE), -1, 1 << 64))
    deleted[:, 1:][words[:, 1:] == words[:, :-1]] = 0
    higher = np.arange(2, SYMBOLS + 1, dtype=np.uint64)
    replaced = whole[:, :, None] + (higher - words[:, :, None]) * powers[:, None]
    replaced[words[:, :, None] >= higher] = 0
    return np.concatenate([whole, deleted, replaced.reshape(len(words), -1)], 1)


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = reduced_codes(batch.column("word")).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], [*batch.schema.names, "code"])


def _list_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols, starts = _symbols(batch.column("word"))
        lengths = np.diff(starts)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            step = max(1, (1 << 20) // (SYMBOLS * length))
            for part in (rows[k : k + step] for k in range(0, len(rows), step)):
                codes = neighbour_codes(symbols[starts[part][:, None] + np.arange(length)])
                row, at = np.nonzero(codes)
                yield pa.RecordBatch.from_pydict({
                    "code": pa.array(codes[row, 0].view(np.int64)), "near_code": pa.array(codes[row, at].view(np.int64)),
                })


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of all words exactly one edit apart, each pair in both directions.

    ``vocabulary`` holds each ``word`` once, with its count ``n``.
    """
    coded = materialize(vocabulary.select("word", "n").mapInArrow(_add_codes, "word string, n bigint, code bigint"), "reduced-words")
    reduced = coded.groupBy("code").agg(F.min("word").alias("word")).select("word")
    close = reduced.mapInArrow(_list_neighbours, "code bigint, near_code bigint")
    near = coded.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = close.join(near.hint("merge"), "near_code").join(coded.hint("merge"), "code").where("code <> near_code or word < near")
    once = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return once.union(once.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of every word that has a ``form``: where following forms ends.

    Each round doubles the steps taken.  A form is at least twice as frequent
    as its word, so chains are short and have no loops.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = materialize(
            links.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")),
            "word-roots",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def group_variants(words: DataFrame, word_col: str = "word", least_chars: int = LEAST_CHARS, least_count: int = 3, factor: int = 2) -> DataFrame:
    """Words with the more frequent word that each may be a variant of.

    ``words`` holds one row per occurrence.  Words of ``least_chars`` characters
    and ``least_count`` occurrences take part; nulls do not.  A word's ``form``
    is the most frequent word one edit away (of equally frequent ones the
    first in code-point order) if it is ``factor`` times as frequent, and
    ``root`` is where following forms ends, or the word itself.  Columns: word,
    form, root, n, n_near (words one edit away), form_n.  An empty table gives
    no rows.
    """
    counts = words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counts.where((F.length("word") >= least_chars) & (F.col("n") >= least_count)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    nearest = near_pairs(vocabulary).groupBy("word", "n").agg(best.alias("best"), F.count(F.lit(1)).alias("n_near"))
    found = -F.col("best.rank") >= factor * F.col("n")
    forms = materialize(
        nearest.select("word", "n_near", F.when(found, F.col("best.form")).alias("form"), F.when(found, -F.col("best.rank")).alias("form_n")),
        "word-forms",
    )
    roots = follow_forms(forms.where("form is not null"))
    return vocabulary.join(forms.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
