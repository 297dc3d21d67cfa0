"""Near duplicates by a chosen-path join on word n-grams.

A document is the set of its five-word shingles.  Each set follows random
paths: at every node a few of its sampled tokens are chosen, and it goes on to
the children named by them, so similar sets meet again and again while others
part.  Buckets of sets on the same path are split further until they are
small; small ones are compared by brute force on their samples.  Runs with
other paths are repeated until a pair at the threshold is met with the target
probability.

That yields groups that hold every likely link.  Each group is then compared
exactly on whole texts, in blocks, so no group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.llm import text as T
from corpuslex.operators.components import connected_components
from corpuslex.sources.tables import materialize, read_table

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.99
#: Tokens in a set's sample, levels of splitting, and the size up to which a bucket is compared.
SAMPLE = 128
LEVELS = 6
FIRST_LEVELS = 2
SMALL = 64
#: How far below the threshold a similarity estimated from samples may lie: over three standard deviations, however short the texts.
MARGIN = 0.12
#: Sets, and shingles in them, that a block of the exact comparison holds on average at most.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 19

_EMPTY = np.uint32(0xFFFFFFFF)
#: Where each range of hashes begins.
_CELLS = np.arange(SAMPLE, dtype=np.uint64) << np.uint64(57)
#: What makes the hash of each range its own.
_SEEDS = T.mix(np.arange(1, SAMPLE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def runs_needed(threshold: float = THRESHOLD, levels: int = LEVELS, recall: float = RECALL) -> int:
    """Runs until a pair at the threshold is found with probability ``recall``, even where it has to share a path of all levels.

    A node chooses 1 / threshold tokens on average, so one token shared by the
    pair is expected at each level.  All runs use the same samples, so the
    probability is averaged over how many places of its samples the pair may share.
    """
    few = int(1 / threshold)
    more, places = 1 / threshold - few, np.arange(SAMPLE + 1)
    chance = np.array([comb(SAMPLE, k) * threshold**k * (1 - threshold) ** (SAMPLE - k) for k in places.tolist()])
    shared = places / SAMPLE
    chance, shared = chance[shared >= threshold - MARGIN], shared[shared >= threshold - MARGIN]
    met = np.ones(len(shared))
    for _ in range(levels):
        part = 1 - shared * met
        met = 1 - (1 - more) * part**few - more * part ** (few + 1)
    if chance.sum() <= recall:
        raise ValueError(f"samples of {SAMPLE} tokens cannot give a recall of {recall}")
    runs = 1
    while chance @ (1 - (1 - met) ** runs) < recall:
        runs += 1
    return runs


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; a shorter text with words is one shingle."""
    data = T.text_bytes(text)
    words = T.word_hashes(data, *T.word_spans(data))
    return np.unique(T.window_hashes(words, min(SHINGLE, max(len(words), 1))))


def sample(found: np.ndarray) -> np.ndarray:
    """One token per range of hashes, the lowest; an empty range takes the lowest of all by a hash of its own.

    Two sets share each place with a probability of their similarity.  As empty
    ranges choose independently, a small set's sample is as telling as a large one's.
    """
    if not len(found):
        return np.full(SAMPLE, _EMPTY)
    bounds = np.searchsorted(found, _CELLS)
    empty = np.flatnonzero(np.diff(bounds, append=len(found)) == 0)
    chosen = found[np.minimum(bounds, len(found) - 1)]
    if len(empty):
        chosen[empty] = found[T.mix(found ^ _SEEDS[empty, None]).argmin(1)]
    return (T.mix(chosen) >> np.uint64(32)).astype(np.uint32)


def extend(paths: np.ndarray, samples: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """(rows, children): each row's path goes on through the tokens chosen at its node."""
    draw = T.mix(paths ^ np.uint64(0x5851F42D4C957F2D))
    some = (1 / threshold + (draw >> np.uint64(11)).astype(float) / 2**53).astype(int)
    rows, children = [], []
    for k in range(int(some.max(initial=0))):
        at = np.flatnonzero(some > k)
        # Places of one node differ, being an odd step apart.
        place = ((draw[at] >> np.uint64(8)) + np.uint64(k) * (draw[at] >> np.uint64(20) | np.uint64(1))) % np.uint64(SAMPLE)
        token = samples[at, place.astype(int)].astype(np.uint64)
        rows.append(at)
        children.append(T.mix(paths[at] + T.mix(token * np.uint64(SAMPLE) + place)))
    return np.concatenate([np.empty(0, int), *rows]), np.concatenate([np.empty(0, np.uint64), *children])


def _signer(runs: int, threshold: float) -> Callable:
    roots = T.mix(np.arange(1, runs + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, taken, counts = [], [], [], []
            for value, text in zip(batch.column("id").to_pylist(), T.texts(batch, "text"), strict=True):
                found = shingles(text)
                if value is not None and len(found):
                    ids.append(value)
                    keys.append((np.bitwise_xor.reduce(found), T.mix(found).sum()))
                    taken.append(sample(found))
                    counts.append(len(found))
            if not ids:
                continue
            samples, owner = np.stack(taken), np.repeat(np.arange(len(ids)), runs)
            paths = np.tile(roots, len(ids))
            for _ in range(FIRST_LEVELS):
                rows, paths = extend(paths, samples[owner], threshold)
                owner = owner[rows]
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))])
            keys = np.array(keys, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "key_a": pa.array(keys[:, 0]), "key_b": pa.array(keys[:, 1]),
                "sample": pa.array([s.tobytes() for s in taken], pa.binary()), "size": pa.array(counts, pa.int64()),
                "paths": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths[order].view(np.int64))),
            })

    return sign


def _samples(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SAMPLE)


def _extender(threshold: float) -> Callable:
    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_numpy().view(np.uint64)
            rows, children = extend(paths, _samples(batch.column("sample")), threshold)
            yield pa.RecordBatch.from_pydict({"set_id": batch.column("set_id").take(pa.array(rows)), "path": pa.array(children.view(np.int64))})

    return go_on


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys stand together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if held and (values[a] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)


def _together(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row it is connected with."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(reach, label, len(label)).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _bucket_links(threshold: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            u, v = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found, strict=True)) if found else ([], [])
            return pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

        for bucket in by_group(batches, ["path"]):
            ids, taken = bucket["set_id"].to_numpy(), _samples(bucket["sample"])
            same = np.stack([(taken == row).mean(1) for row in taken])
            label = _together(same >= threshold - MARGIN)
            moved = np.flatnonzero(label != np.arange(len(label)))
            found.append((ids[moved], ids[label[moved]]))
            if len(found) > 5000:
                yield flush()
                found = []
        yield flush()

    return compare


def _keyed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def candidate_links(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(u, v) links that connect all sets likely to be similar, from (set_id, sample, paths)."""
    samples = sets.select("set_id", "sample")
    rows = sets.select("set_id", F.explode("paths").alias("path")).distinct()
    small, links = [], []
    for level in range(FIRST_LEVELS, LEVELS + 1):
        rows = materialize(rows, "paths")
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("least")).where("n > 1")
        met = materialize(rows.join(materialize(sizes, "buckets"), "path"), "met")
        small.append(met.where(F.col("n") <= SMALL).select("set_id", "path"))
        large = met.where(F.col("n") > SMALL)
        if level == LEVELS:  # still together after all levels: the exact comparison decides
            links.append(large.where("set_id <> least").select(F.col("set_id").alias("u"), F.col("least").alias("v")))
        elif large.isEmpty():
            break
        else:
            rows = large.select("set_id", "path").join(samples, "set_id").mapInArrow(_extender(threshold), "set_id bigint, path bigint").distinct()
    buckets = _keyed(reduce(DataFrame.union, small).join(samples, "set_id"), ["path"])
    links.append(buckets.mapInArrow(_bucket_links(threshold), "u bigint, v bigint"))
    return materialize(reduce(DataFrame.union, links).distinct(), "links")


def common_shingles(sets: list[np.ndarray], left: int | None = None) -> np.ndarray:
    """How many shingles each two sets share: the first ``left`` sets with the others, or all with all."""
    sizes = [len(s) for s in sets]
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[which] > 1
    column = (np.cumsum(times > 1) - 1)[which[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    above, below = (slice(None), slice(None)) if left is None else (slice(left), slice(left, None))
    total = np.zeros((len(sets[above]), len(sets[below])), np.float32)
    width = 4096
    bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - k * width] = 1
        total += held[above] @ held[below].T
    return total


def _exact_links(threshold: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["component", "a", "b"]):
            _, once = np.unique(group["set_id"].to_numpy(), return_index=True)  # an id may be repeated
            once = once[np.argsort(group["block"].to_numpy()[once], kind="stable")]
            group = group.take(pa.array(once))
            ids, block = group["set_id"].to_numpy(), group["block"].to_numpy()
            sets = [shingles(t) for t in group["text"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            if group["a"][0] == group["b"][0]:
                common = common_shingles(sets)
                linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
                np.fill_diagonal(linked, False)
            else:  # pairs within one block are counted where it meets itself
                left = int((block == block[0]).sum()) if block[0] != block[-1] else len(ids)
                common = common_shingles(sets, left)
                linked = np.zeros((len(ids), len(ids)), bool)
                linked[:left, left:] = common >= threshold * (sizes[:left, None] + sizes[left:] - common) - 1e-6
                linked |= linked.T
            label = _together(linked)
            yield pa.RecordBatch.from_pydict({"u": pa.array(ids), "v": pa.array(ids[label]), "n": pa.array(linked.sum(1))})

    return compare


def exact_links(docs: DataFrame, groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(u, v, n): set u has n similar sets in one pair of blocks, and is connected with v there.

    ``groups`` holds (id, component, size), where size is the number of shingles,
    and ``docs`` (id, text).  A group is dealt into blocks that fit a task's
    memory, and every pair of its blocks is one piece of work.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sizes = materialize(groups.groupBy("component").agg(blocks.alias("blocks")), "group-sizes")
    placed = groups.drop("size").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = placed.join(docs, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = met.select(
        "component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block",
        F.col("id").alias("set_id"), "text",
    )
    return _keyed(work, ["component", "a", "b"]).mapInArrow(_exact_links(threshold), "u bigint, v bigint, n bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: id, class_id, set_id, n_links.

    Documents with equal shingle sets share ``set_id``, their smallest id.
    ``n_links`` counts the other sets with a Jaccard similarity of ``threshold``
    or more; ``class_id`` is the smallest id that such links lead to.  Texts with
    fewer than five words are compared as a whole.  A text without words, or a row
    with a null id, is in a class of its own and links to none.  Of rows with one
    id and different texts, the first set in hash order stands for the id.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        texts.mapInArrow(_signer(runs_needed(threshold), threshold), "id bigint, key_a bigint, key_b bigint, sample binary, size bigint, paths array<bigint>"),
        "signed",
    )
    ids = signed.groupBy("id").agg(F.min(F.struct("key_a", "key_b")).alias("key"))
    keyed = materialize(ids.select("id", "key.*"), "set-keys")
    firsts = materialize(keyed.groupBy("key_a", "key_b").agg(F.min("id").alias("set_id")), "sets")
    members = keyed.join(firsts, ["key_a", "key_b"]).select("id", "set_id")
    sets = materialize(
        signed.join(firsts.withColumnRenamed("set_id", "id"), ["id", "key_a", "key_b"]).dropDuplicates(["id"])
        .select(F.col("id").alias("set_id"), "sample", "size", "paths"),
        "samples",
    )
    linked = connected_components(candidate_links(sets, threshold))
    groups = materialize(linked.join(sets.select(F.col("set_id").alias("id"), "size"), "id"), "groups")
    compared = materialize(exact_links(texts, groups, threshold), "exact-links")
    links = compared.groupBy("u").agg(F.sum("n").alias("n_links"))
    classes = connected_components(compared.where("u <> v").select("u", "v"))
    known = materialize(
        links.join(classes.withColumnRenamed("id", "u"), "u", "left").select(F.col("u").alias("set_id"), "n_links", "component"), "classes"
    )
    found = materialize(members, "members").join(known, "set_id", "left").select(
        "id", "set_id", F.coalesce("component", "set_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    row = F.col("__row")
    return docs.select(F.col(id_col).alias("__row")).join(found, row == F.col("id"), "left").select(
        row.alias(id_col), F.coalesce("class_id", row).alias("class_id"), F.coalesce("set_id", row).alias("set_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is its class's smallest, with their columns.

    Rows with a null id stay, and so do all rows of an id that has different
    texts, as only one of them was compared.
    """
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    unclear = docs.groupBy(F.col(id_col).alias("__id")).agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a <> b").select("__id")
    copies = near_duplicates(docs, id_col, text_col).where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias("__id")).distinct()
    gone = materialize(copies.join(unclear, "__id", "left_anti"), "near-copies")
    return docs.join(gone, F.col(id_col) == F.col("__id"), "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
