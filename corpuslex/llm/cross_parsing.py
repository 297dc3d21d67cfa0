"""Language identification by cross-parsing.

Sample text of each language is turned into a suffix automaton, which knows
all its substrings.  A document is read through each automaton in longest
matches; the language that needs the fewest phrases per character wins, since
its text shares the longest pieces with the document.

Before that, letters are lower-cased and everything between them counts as one
space.  Documents are read in stretches of 512 characters, many at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.llm import text as T
from corpuslex.llm.samples import held_out, sample_per_label, with_text
from corpuslex.sources.tables import read_table

#: Documents per language, and characters of them, that an automaton is built from.
SAMPLE_DOCS = 60
SAMPLE_CHARS = 40_000
#: Characters of one document at most, so that no long one stands for a language, and of each stretch taken from it.
DOC_CHARS = SAMPLE_CHARS // 20
PIECE = 250
STRETCH = 512
#: Symbols of the gap and the most frequent letters, and those that spell all other letters of the samples.
LETTERS = 63
SPELLERS = 32
_CODES = 0x3100
_PHRASE = 1 << 30

#: Code of the lower-case letter of each character, 0 for all others.  Letters from _CODES on stand for themselves.
_LOWER = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(_CODES)], np.uint32)


def letters(text: str) -> np.ndarray:
    """Codes of the lower-cased letters, with one 0 wherever something else lies between them."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    low = np.where(codes < _CODES, _LOWER[np.minimum(codes, _CODES - 1)], codes)
    if (codes >= _CODES).any():
        for c in np.unique(codes[codes >= _CODES]):
            if not chr(c).isalpha():
                low[codes == c] = 0
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 0) | (low[:-1] != 0)
    return low[keep]


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings; -1 where there is none."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        now = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = now
            p = link[p]
        if p != -1:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[now] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[now] = copy
        last = now
    table = np.full((len(step), width), -1, np.int32)
    for state, moves in enumerate(step):
        for c, to in moves.items():
            table[state, c] = to
    return table


@dataclass
class Parser:
    """One reading machine per language over a common alphabet.

    ``moves[language]`` maps state * width + symbol to the next state * width;
    _PHRASE is added where a match ends and the next phrase begins.  Each letter of
    ``alphabet`` is one symbol; those of ``rare`` are spelled by several, all by as
    many, so that scripts with thousands of letters fit a narrow table.
    """

    languages: list[str]
    alphabet: np.ndarray
    rare: np.ndarray
    moves: list[np.ndarray]

    @classmethod
    def learn(cls, samples: dict[str, np.ndarray]) -> Parser:
        found, times = np.unique(np.concatenate([*samples.values(), [0]]), return_counts=True)
        common = found[np.argsort(-times, kind="stable")]
        common = common[common > 0]
        parser = cls(list(samples), np.sort(common[:LETTERS - 1]), np.sort(common[LETTERS - 1:]), [])
        width = len(parser.alphabet) + min(len(parser.rare), SPELLERS) + 2  # 0 is a gap, the last symbol a letter of no sample
        for codes in samples.values():
            table = suffix_automaton(parser._symbols(codes)[0].tolist(), width)
            table[:, width - 1] = -1
            again = np.maximum(table[0], 0) * width + _PHRASE  # a phrase of one symbol where even that is unknown
            parser.moves.append(np.where(table >= 0, table * width, again).astype(np.int32).ravel())
        return parser

    def _symbols(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all codes, and how many each code takes."""

        def find(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.searchsorted(letters, codes)
            return at, letters[np.minimum(at, len(letters) - 1)] == codes if len(letters) else np.zeros(len(codes), bool)

        at, known = find(self.alphabet)
        other = len(self.alphabet) + min(len(self.rare), SPELLERS) + 1
        symbols = np.where(codes == 0, 0, np.where(known, at + 1, other)).astype(np.int32)
        takes = np.ones(len(codes), np.int64)
        if len(self.rare):
            at, spelled = find(self.rare)
            long = 1
            while SPELLERS**long < len(self.rare):
                long += 1
            takes[spelled] = long
            first = (np.cumsum(takes) - takes)[spelled]
            symbols = np.repeat(symbols, takes)
            for k in range(long):
                symbols[first + k] = len(self.alphabet) + 1 + at[spelled] // SPELLERS ** (long - 1 - k) % SPELLERS
        return symbols, takes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per symbol, [text, language]; every text needs a letter."""
        symbols, takes = self._symbols(np.concatenate(texts))
        sizes = np.add.reduceat(takes, np.cumsum([0, *map(len, texts[:-1])]))
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * STRETCH
        long = np.minimum(STRETCH, np.repeat(sizes, pieces) - nth * STRETCH)
        order = np.argsort(-long, kind="stable")
        begin, long, owner = begin[order], long[order], owner[order]
        active = np.searchsorted(-long, -np.arange(STRETCH), "left")  # stretches longer than k
        out = np.empty((len(texts), len(self.moves)))
        for column, moves in enumerate(self.moves):
            state, count = np.zeros(len(begin), np.int32), np.ones(len(begin), np.int32)
            for k in range(int(long[0])):
                n = active[k]
                to = moves[state[:n] + symbols[begin[:n] + k]]
                count[:n] += to >> 30
                state[:n] = to & (_PHRASE - 1)
            out[:, column] = np.bincount(owner, count, len(texts)) / sizes
        return out


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches from hashed places all over each text, up to DOC_CHARS letters."""
    for batch in batches:
        picked = []
        for number, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            codes = letters(text or "")
            places = np.arange(-(-len(codes) // PIECE), dtype=np.uint64)
            order = np.argsort(T.mix(places + (np.uint64(zlib.crc32(number.encode())) << np.uint64(32))))
            parts = [codes[k * PIECE : (k + 1) * PIECE] for k in order[: DOC_CHARS // PIECE].tolist()]
            picked.append(np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "lang": batch.column("lang"), "codes": pa.array(picked, pa.binary())})


def _share(sizes: list[int]) -> int:
    """How much each document may give so that all together give SAMPLE_CHARS at most; short ones leave theirs to others."""
    room = SAMPLE_CHARS
    for k, size in enumerate(sorted(sizes)):
        if size > room // (len(sizes) - k):
            return room // (len(sizes) - k)
        room -= size
    return SAMPLE_CHARS


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Parser:
    """Build the parser from a bounded sample of labelled documents of each language."""
    labelled = docs.where(F.col(text_col).isNotNull())
    chosen = sample_per_label(labelled, id_col, lang_col, SAMPLE_DOCS)
    rows = with_text(docs.select(id_col, text_col), chosen, id_col, text_col)
    rows = rows.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # Only what an automaton can take is brought to the driver.
    short = rows.mapInArrow(_pick, f"id string, lang {docs.schema[lang_col].dataType.simpleString()}, codes binary")
    samples: dict[str, list[np.ndarray]] = {}
    for row in sorted(short.collect(), key=lambda r: (r["lang"], r["id"], bytes(r["codes"]))):
        samples.setdefault(row["lang"], []).append(np.frombuffer(row["codes"], np.uint32))
    return Parser.learn({lang: np.concatenate([p[:_share([len(p) for p in parts])] for p in parts]) for lang, parts in samples.items()})


def predict_languages(docs: DataFrame, parser: Parser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row; ``und`` and 0 where a text is null or has no letter.

    The score grows with the lead of the winner over the next language, from 0 to 1.
    Ties go to the language first in code point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            lang, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            waiting: list[tuple[int, np.ndarray]] = []

            def settle(waiting: list[tuple[int, np.ndarray]]) -> None:
                if not waiting or not machine.moves:
                    return
                at = [k for k, _ in waiting]
                counts = machine.phrases([codes for _, codes in waiting])
                best = counts.argmin(1)
                lang[at] = np.array(machine.languages, object)[best]
                ranked = np.sort(counts, axis=1)
                score[at] = 1 - ranked[:, 0] / ranked[:, 1] if counts.shape[1] > 1 else 1.0

            size = 0
            for k, value in enumerate(batch.column("text")):
                codes = letters(value.as_py() or "")
                if codes.any():
                    waiting.append((k, codes))
                    size += len(codes)
                if size > 1 << 22:
                    settle(waiting)
                    waiting, size = [], 0
            settle(waiting)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, learn_languages(docs.where(~held_out("doc_id", 3, 1))))
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
