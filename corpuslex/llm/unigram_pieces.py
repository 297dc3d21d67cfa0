"""SentencePiece encoding and decoding by unigram Viterbi.

A text is split into the pieces of a vocabulary whose log scores add up to the
most.  Pieces lie in a double-array trie over their bytes.  A space is written
as the marker U+2581, one more stands before the text, and a character outside
the vocabulary becomes its UTF-8 bytes.  A marker that is part of the text is
spelled as bytes too, so decoding gives back exactly what was encoded.

Pieces never reach over a word's end, so each distinct word is solved once per
batch, all words of similar length together.  Long words, such as whole texts in
scripts without spaces, are solved one by one.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.sources.tables import read_table

MARKER = "▁"
#: What a marker in the text itself is held as while words are solved; UTF-8 has no such byte.
_OWN_MARKER = 0xFF
_SLICE_BYTES = 1 << 22
_CELLS = 1 << 21
#: Words that are worth solving together: a step for all costs as much as about this many single ones.
_TOGETHER = 32


@dataclass
class Vocabulary:
    """Pieces by id with log scores; ``byte_ids[b]`` is the id that spells byte b."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    byte_ids: list[int]

    @classmethod
    def read(cls, model: str) -> Vocabulary:
        """The vocabulary of a SentencePiece model file.

        A unigram model holds log scores.  A model of merges holds only ranks; a
        piece's score then follows Zipf's law, minus the logarithm of its rank.
        """
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(processor.get_piece_size())
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i) for i in ids]
        pieces = [processor.id_to_piece(i) for i in ids]
        byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        raw = [processor.get_score(i) for i in ids]
        usable = [raw[i] for i in ids if not special[i]]
        if usable and all(s == int(s) for s in usable):
            total = float(np.log(np.sum(1 / np.arange(1, len(usable) + 1))))
            raw = [-float(np.log(min(-s, len(usable)) + 1)) - total for s in raw]
        return cls(pieces, raw, [not s for s in special], byte_ids)


class Trie:
    """Double-array trie: child c of state s is base[s] + c, if check there is s."""

    def __init__(self, words: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, word in enumerate(words):
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        size = 4 * len(children) + 8192
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.word = np.full(size, -1, np.int32)
        free = np.ones(size, bool)
        free[0] = False
        place, queue = {0: 0}, [0]
        low, fork = 256, 256  # where the search for one child and for several starts
        for node in queue:
            if node in ends:
                self.word[place[node]] = ends[node]
            codes = np.array(sorted(children[node]), np.int64)
            if not len(codes):
                continue
            if len(codes) == 1:
                low += int(free[low:].argmax())
                base = low - int(codes[0])
            else:
                base = self._gap(free, codes, fork)
                fork = max(fork, base - 2000)
            slots = base + codes
            free[slots] = False
            self.base[place[node]] = base
            self.check[slots] = place[node]
            for c, slot in zip(codes.tolist(), slots.tolist(), strict=True):
                place[children[node][c]] = slot
                queue.append(children[node][c])

    @staticmethod
    def _gap(free: np.ndarray, codes: np.ndarray, start: int) -> int:
        """The first base from ``start`` on at which all children find a free slot."""
        while True:
            bases = np.arange(start, start + 2048)
            fits = free[bases[:, None] + codes].all(1)
            if fits.any():
                return int(bases[fits.argmax()])
            start += 2048

    def follow(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next state of each state, or -1."""
        to = self.base[state] + byte
        return np.where((self.base[state] > 0) & (self.check[to] == state), to, -1)


class Unigram:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        usable = [i for i, ok in enumerate(vocabulary.ordinary) if ok]
        self.ids = np.array(usable, np.int32)
        self.scores = np.array([vocabulary.scores[i] for i in usable])
        self.trie = Trie([vocabulary.pieces[i].encode() for i in usable])
        self.fallback = float(self.scores.min()) - 10 if usable else -10.0
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        body = [p.replace(MARKER, " ").encode() if ok else b"" for p, ok in zip(vocabulary.pieces, vocabulary.ordinary, strict=True)]
        for byte, at in enumerate(vocabulary.byte_ids):
            body[at] = bytes([byte])
        self.spelled = pa.array(body, pa.binary())

    def solve(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each) in the best split of each word; words are sorted by length."""
        ids, counts, k = [np.empty(0, np.int32)], [np.empty(0, np.int64)], 0
        while k < len(words):
            n = 1
            while k + n < len(words) and (n + 1) * len(words[k + n]) <= _CELLS:
                n += 1
            found, sizes = self._solve(words[k : k + n]) if n >= _TOGETHER else self._solve_singly(words[k : k + n])
            ids.append(found)
            counts.append(sizes)
            k += n
        return np.concatenate(ids), np.concatenate(counts)

    def _solve_singly(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        base, check, ends = (a.tolist() for a in (self.trie.base, self.trie.check, self.trie.word))
        scores = self.scores.tolist()
        solved = [self._path(word, *self._best_ends(word, base, check, ends, scores)) for word in words]
        return np.array([i for ids in solved for i in ids], np.int32), np.array([len(ids) for ids in solved], np.int64)

    def _best_ends(self, word: bytes, base: list, check: list, ends: list, scores: list) -> tuple[array, array]:
        """For each end of a piece on the best split, where the piece starts and which it is; -1 spells a character."""
        best = array("d", [-np.inf]) * (len(word) + 5)
        back, piece = array("i", [0]) * (len(word) + 5), array("i", [-1]) * (len(word) + 5)
        best[0] = 0.0
        for i, head in enumerate(word):
            here = best[i]
            if here == -np.inf:
                continue
            end = i + (1 if head < 0xC0 or head == _OWN_MARKER else 2 + (head >= 0xE0) + (head >= 0xF0))
            if here + self.fallback > best[end]:
                best[end], back[end], piece[end] = here + self.fallback, i, -1
            state = 0
            for j in range(i, len(word)):
                to = base[state] + word[j]
                if base[state] <= 0 or check[to] != state:
                    break
                state, found = to, ends[to]
                if found >= 0 and here + scores[found] > best[j + 1]:
                    best[j + 1], back[j + 1], piece[j + 1] = here + scores[found], i, found
        return back, piece

    def _path(self, word: bytes, back: array, piece: array) -> list[int]:
        ids, at = [], len(word)
        while at > 0:
            start = back[at]
            if piece[at] >= 0:
                ids.append(int(self.ids[piece[at]]))
            else:
                own = word[start:at].replace(bytes([_OWN_MARKER]), MARKER.encode())
                ids.extend(self.byte_ids[list(own)][::-1].tolist())
            at = start
        return ids[::-1]

    def _solve(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w) for w in words])
        long, rows = int(sizes.max()), np.arange(len(words))
        text = np.zeros((long + 4, len(words)), np.uint8)
        flat = np.frombuffer(b"".join(words), np.uint8)
        column = np.repeat(rows, sizes)
        text[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), column] = flat
        best = np.full((long + 5, len(words)), -np.inf)
        best[0] = 0.0
        back = np.zeros((long + 5, len(words)), np.int32)
        piece = np.full((long + 5, len(words)), -1, np.int32)
        for i in range(long):
            live = rows[(sizes > i) & (best[i] > -np.inf)]
            if not len(live):
                continue
            head = text[i, live]
            step = 1 + (head >= 0xC0).astype(int) + (head >= 0xE0) + (head >= 0xF0)
            step[head == _OWN_MARKER] = 1
            self._offer(best, back, piece, i, i + step, live, best[i, live] + self.fallback, np.full(len(live), -1, np.int32))
            state, j = np.zeros(len(live), np.int32), i
            while len(live) and j < long:
                state = self.trie.follow(state, text[j, live])
                on = (state >= 0) & (sizes[live] > j)
                live, state, j = live[on], state[on], j + 1
                word = self.trie.word[state]
                end = word >= 0
                if end.any():
                    at = live[end]
                    self._offer(best, back, piece, i, np.full(len(at), j), at, best[i, at] + self.scores[word[end]], word[end])
        return self._trace(words, sizes, back, piece)

    @staticmethod
    def _offer(best, back, piece, start, end, at, score, word) -> None:
        better = score > best[end, at]
        end, at = end[better], at[better]
        best[end, at], back[end, at], piece[end, at] = score[better], start, word[better]

    def _trace(self, words, sizes, back, piece) -> tuple[np.ndarray, np.ndarray]:
        """Ids from the last piece to the first, for all words at once."""
        at, rows, found = sizes.copy(), np.arange(len(words)), []
        while len(rows := rows[at[rows] > 0]):
            word, start = piece[at[rows], rows], back[at[rows], rows]
            spelled = word < 0
            found.append((rows[~spelled], self.ids[word[~spelled]]))
            for row, a, b in zip(rows[spelled].tolist(), start[spelled].tolist(), at[rows[spelled]].tolist(), strict=True):
                own = words[row][a:b].replace(bytes([_OWN_MARKER]), MARKER.encode())
                codes = self.byte_ids[np.frombuffer(own, np.uint8)][::-1]
                found.append((np.full(len(codes), row), codes))
            at[rows] = start
        owner = np.concatenate([f[0] for f in found]) if found else np.empty(0, int)
        ids = np.concatenate([f[1] for f in found]) if found else np.empty(0, np.int32)
        order = np.argsort(owner[::-1], kind="stable")
        return ids[::-1][order], np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as a list array; null and empty texts have none."""
        safe = pc.fill_null(texts, "")
        own = pc.any(pc.match_substring(safe, MARKER)).as_py()
        words, counts = self._words(safe)
        coded = pc.dictionary_encode(words)
        by_length = np.argsort(pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False), kind="stable")
        written = []
        for word in coded.dictionary.take(pa.array(by_length)).to_pylist():
            word = word.replace(MARKER.encode(), bytes([_OWN_MARKER])) if own else word
            written.append(word.replace(b" ", MARKER.encode()))
        solved, sizes = self.solve(written)
        table = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(solved, pa.int32()))
        place = np.empty(len(by_length), np.int64)
        place[by_length] = np.arange(len(by_length))
        at = place[coded.indices.to_numpy(zero_copy_only=False)]
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.take(pa.array(at)).flatten())

    @staticmethod
    def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words with the spaces before them, and how many each text has; the dummy space is added."""
        filled = pc.if_else(pc.greater(pc.binary_length(texts), 0), pc.binary_join_element_wise("", texts, " "), "")
        data = np.frombuffer(b"".join(filled.cast(pa.binary()).to_pylist()), np.uint8)
        sizes = pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
        space = data == 32
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        starts[first] = True
        line = np.flatnonzero(data == 10)  # nothing reaches over a line feed either
        starts[line] = True
        starts[line[line + 1 < len(data)] + 1] = True
        at = np.flatnonzero(starts)
        counts = np.bincount(np.searchsorted(np.cumsum(sizes), at, "right"), minlength=len(sizes))
        words = pa.Array.from_buffers(
            pa.binary(), len(at), [None, pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data)]
        )
        return words, counts

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for, as bytes; the space before the text is dropped."""
        spelled = self.spelled.take(ids.flatten())
        if not len(spelled):
            return pa.array([b""] * len(ids), pa.binary())
        _, offsets, data = spelled.buffers()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        ends, data = np.frombuffer(offsets, np.int32)[bounds], memoryview(data)
        return pa.array([bytes(data[a + 1 : b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, int(batch.num_rows * _SLICE_BYTES / max(batch.nbytes, 1)))
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, pieces (ids), n_pieces, text_crc32, round_trip.

    ``round_trip`` says whether the decoded pieces are the text again, byte for
    byte.  Null counts as empty and has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Unigram(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in _slices(batches):
            ids = coder.encode(batch.column("text"))
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            back = coder.decode(ids).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "pieces": ids, "n_pieces": pc.list_value_length(ids).cast(pa.int64()),
                "text_crc32": pa.array(map(zlib.crc32, texts), pa.int64()),
                "round_trip": pa.array([a == b for a, b in zip(texts, back, strict=True)]),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, pieces array<int>, n_pieces bigint, text_crc32 bigint, round_trip boolean"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """(id, text) of encoded documents; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Unigram(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            ids = pa.array([p or [] for p in batch.column("pieces").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": coder.decode(ids).cast(pa.string())})

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("pieces"))
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The pieces of all documents, checked by decoding them."""
    return encode_documents(read_table(spark, data_dir, "documents"), Vocabulary.read(model or model_path()))
