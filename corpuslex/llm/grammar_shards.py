"""Token id files compressed by Re-Pair grammars.

Documents are encoded in id order and grouped into blocks.  In each block the
most frequent pairs of neighbouring ids are replaced by new symbols, again and
again, until no pair is frequent.  A block stores its rules, how many ids each
rule expands to, and the remaining sequence, so any range of ids can be read
without expanding what lies before it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.sources.tables import fresh_folder, read_table

#: Symbols from here on are rules; ids are below.
FIRST_RULE = 1 << 20
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = (
    "shard int, shard_start bigint, n_ids bigint, doc_ids array<bigint>, sizes binary, "
    "rules binary, expansions binary, sequence binary"
)
_CACHED_WORDS = 400_000
_LINE_WORDS = 100
_BINS = 18


def compress(ids: np.ndarray, sizes: np.ndarray, least: int = 24, step: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, expansion lengths, sequence) of the ids of some documents.

    Each round replaces all pairs at least 1/``step`` as frequent as the most
    frequent one; it ends when no pair occurs ``least`` times.  Pairs never
    cross from one document into the next, so every document starts at a symbol.
    """
    seq = ids.astype(np.uint32)
    opens = np.zeros(len(seq) + 1, bool)
    opens[np.cumsum(sizes) - sizes] = True
    opens = opens[: len(seq)]
    rules, lengths = [np.empty((0, 2), np.int32)], [np.empty(0, np.int64)]
    made, level = 0, None
    while len(seq) > 1:
        mixed = seq[:-1] * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        mixed += seq[1:]
        mixed *= np.uint32(0x85EBCA77)
        slots = (mixed >> np.uint32(32 - _BINS)).astype(np.int64)
        slots[opens[1:]] = 1 << _BINS
        counts = np.bincount(slots, minlength=(1 << _BINS) + 1)
        counts[-1] = 0
        level = min(level or counts.max(), counts.max())
        if level < least:
            break
        at = np.flatnonzero((counts >= max(least, level // step))[slots])
        pairs = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[at + 1]
        found, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = times >= max(least, level // step)
        if not frequent.any():  # the slots were full of rarer pairs
            if level // step <= least:
                break
            level //= step
            continue
        symbols = np.cumsum(frequent) - 1 + FIRST_RULE + made
        use = frequent[which]
        at, symbol = at[use], symbols[which[use]]
        # Of overlapping places every second one is replaced, from the left.
        heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        even = (np.arange(len(at)) - np.repeat(heads, np.diff(heads, append=len(at)))) % 2 == 0
        at, symbol = at[even], symbol[even]
        new = np.stack([found[frequent] >> np.uint64(32), found[frequent] & np.uint64(0xFFFFFFFF)], 1).astype(np.int32)
        known = np.concatenate(lengths)
        part = np.where(new < FIRST_RULE, 1, known[np.maximum(new - FIRST_RULE, 0)] if made else 1)
        rules.append(new)
        lengths.append(part.sum(1))
        made += len(new)
        seq[at] = symbol.astype(np.uint32)
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        seq, opens = seq[stay], opens[stay]
    return np.concatenate(rules), np.concatenate(lengths).astype(np.int32), seq.astype(np.int32)


def expand(rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that cover them are expanded."""
    sizes = np.ones(len(sequence), np.int64)
    sizes[sequence >= FIRST_RULE] = lengths[sequence[sequence >= FIRST_RULE] - FIRST_RULE]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else (stop or 0)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - (int(ends[first - 1]) if first else 0)
    seq = sequence[first:last]
    while (high := seq >= FIRST_RULE).any():
        out = np.repeat(seq, 1 + high)
        left = np.flatnonzero(high) + np.arange(high.sum())
        out[left], out[left + 1] = rules[seq[high] - FIRST_RULE].T
        seq = out
    return seq[skipped : skipped + stop - start]


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Correct for tokenizers that ignore case, drop white space, make one token
    of each digit, and never join letters with what is neither letter nor digit.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        (self.mark,) = self.tokenizer.encode("0", add_special_tokens=False).ids
        # Words met lately; when these are many, they replace the older ones.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words.

        Lower-case ASCII letters are neither rewritten nor split, so such words
        go straight to the tokenizer's merges.  Others are encoded in lines,
        parted by a zero, as a call for each costs more than its tokens do;
        those that hold a zero go alone.
        """
        lined, alone = [], []
        for word in words:
            if word.isascii() and word.isalpha():
                self.known[word] = array("i", [token.id for token in self.merge(word)]).tobytes()
            else:
                (alone if "0" in word else lined).append(word)
        for group, size in ((lined, _LINE_WORDS), (alone, 1)):
            lines = [group[k : k + size] for k in range(0, len(group), size)]
            for k in range(0, len(lines), 10_000):
                texts = [" 0 ".join(line) for line in lines[k : k + 10_000]]
                for line, code in zip(lines[k:], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=False):
                    ids = np.array(code.ids, np.int32)
                    marks = np.flatnonzero(ids == self.mark).tolist() if size > 1 else []
                    data = ids.tobytes()
                    for word, a, b in zip(line, [-1, *marks], [*marks, len(ids)], strict=True):
                        self.known[word] = data[4 * a + 4 : 4 * b]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text); null is empty.

        Texts that hold a special token, in any case of letters, are encoded whole.
        """
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        marked = np.zeros(len(texts), bool)
        for token in self.special:
            marked |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_words(lower)
        ids, sizes = self._encode_words(pc.if_else(pa.array(marked), "", lower))
        whole = [np.array(code.ids, np.int32) for code in self.tokenizer.encode_batch_fast(texts.filter(pa.array(marked)).to_pylist(), add_special_tokens=False)]
        at = np.repeat((np.cumsum(sizes) - sizes)[marked], [len(code) for code in whole])
        sizes[marked] = [len(code) for code in whole]
        return np.insert(ids, at, np.concatenate(whole)), sizes

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts in lower case without special tokens, word by word."""
        # A full stop or comma after a letter makes no other tokens, only more distinct words.
        spaced = pc.replace_substring(texts, "\n", " ")
        spaced = pc.replace_substring_regex(spaced, r"([a-z])([.,](?: |$))", r"\1 \2")
        words = pc.split_pattern(spaced, " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > _CACHED_WORDS:
            self.known, self.older = {}, self.known
        for word in distinct:
            if word not in self.known and word in self.older:
                self.known[word] = self.older[word]
        new = [w for w in distinct if w not in self.known]
        self._learn(new)
        codes = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        table = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.frombuffer(b"".join(codes), np.int32))
        )
        at = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return table.take(coded.indices).flatten().to_numpy(), np.diff(ends[bounds])


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python process, so words stay known from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Batches of up to ``most`` bytes, or of one row."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def _block(shard: int, start: int, docs: list[np.ndarray], ids: np.ndarray, sizes: np.ndarray) -> dict:
    rules, lengths, sequence = compress(ids, sizes)
    return {
        "shard": shard, "shard_start": start, "n_ids": len(ids), "doc_ids": docs, "sizes": sizes.astype("<i4").tobytes(),
        "rules": rules.astype("<i4").tobytes(), "expansions": lengths.astype("<i4").tobytes(),
        "sequence": sequence.astype("<i4").tobytes(),
    }


def block_writer(definition: str, end_id: int, schema: pa.Schema) -> Callable:
    """Turns (id, text) rows in id order into blocks of about ``BLOCK_IDS`` token ids."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(definition), TaskContext.get().partitionId(), 0
        docs, parts, sizes = [], [], []

        def flush() -> pa.RecordBatch:
            row = _block(shard, start, docs, np.concatenate(parts), np.concatenate(sizes))
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in _slices(batches):
            ids, counts = encoder.encode(batch.column(1))
            ended = np.full(len(ids) + len(counts), end_id, np.int32)
            body = np.ones(len(ended), bool)
            body[np.cumsum(counts + 1) - 1] = False
            ended[body] = ids
            docs += batch.column(0).to_pylist()
            parts.append(ended)
            sizes.append(counts + 1)
            if sum(map(len, parts)) >= BLOCK_IDS:
                yield flush()
                start += sum(map(len, parts))
                docs, parts, sizes = [], [], []
        if docs:
            yield flush()

    return write


def write_token_blocks(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write compressed blocks in ascending id order.

    Each shard is a range of ids, so shards and the blocks in them follow the
    order of ids; null ids come first.  Null texts are empty.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).repartitionByRange(shards, id_col)
    ordered = rows.sortWithinPartitions(id_col)
    ordered.mapInArrow(block_writer(definition, end_id, schema), BLOCK_SCHEMA).write.parquet(path)


def read_block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ids per document) of a stored block."""
    rules, lengths, sequence, sizes = (np.frombuffer(row[k], "<i4") for k in ("rules", "expansions", "sequence", "sizes"))
    return expand(rules.reshape(-1, 2), lengths, sequence), sizes


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            ids, sizes = read_block(row)
            ends = np.cumsum(sizes, dtype=np.int64)
            data = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "shard": pa.array([row["shard"]] * len(sizes), pa.int32()),
                "start": pa.array(ends - sizes + row["shard_start"], pa.int64()),
                "n_tokens": pa.array(sizes.astype(np.int64)), "ids_crc32": pa.array(crcs, pa.int64()),
            })


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back from the blocks: doc_id, start, n_tokens, ids_crc32."""
    blocks = spark.read.parquet(path)
    # One row per shard, as many as the writing job had partitions.
    ends = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("shard")
    starts = dict(zip(ends["shard"].tolist(), (ends["n"].cumsum() - ends["n"]).tolist(), strict=True))
    base = spark.createDataFrame([(int(s), int(n)) for s, n in starts.items()], "shard int, base bigint")
    rows = blocks.mapInArrow(_digests, "doc_id bigint, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(F.broadcast(base), "shard").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_blocks(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as compressed token id blocks, and what reading them back gives."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    path = fresh_folder(spark, "token-blocks")
    write_token_blocks(read_table(spark, data_dir, "documents"), path, definition, end_id=1)
    return read_token_digests(spark, path)
