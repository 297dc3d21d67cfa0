"""Shards by a hierarchical weighted hash tree.

Every document walks down the levels region, rack and shard.  At each node it
draws a number for every child from a hash of its id and the child's name,
divided by the child's weight, and follows the lowest.  A child therefore
receives its weight's share, and a changed weight moves documents only into or
out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.sources.tables import read_table

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, in racks and regions of a fixed size."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[s] = 1.0
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No other subtree changes its weight, so documents move only into the new shard.
    """
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: F.Column, children: dict[str, float]) -> F.Column:
    """The position of the child with the lowest weighted draw."""
    scores = []
    for place, (name, weight) in enumerate(children.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((-F.ln(uniform) / F.lit(weight)).alias("score"), F.lit(place).alias("place")))
    return F.array_min(F.array(*scores))["place"] if len(scores) > 1 else F.lit(0)


def _choose(place: F.Column, options: list[F.Column]) -> F.Column:
    chosen = F.when(place == 0, options[0])
    for k, option in enumerate(options[1:], start=1):
        chosen = chosen.when(place == k, option)
    return chosen


def shard_of(key: F.Column, tree: Tree) -> F.Column:
    """The shard of a key: three weighted draws, each among the children of the node reached."""
    regions = []
    for region, racks in tree.items():
        shards = [
            _choose(_draw(key, {f"{region}/{rack}/{s}": w for s, w in leaves.items()}), [F.lit(s) for s in leaves])
            for rack, leaves in racks.items()
        ]
        weights = {f"{region}/{rack}": sum(leaves.values()) for rack, leaves in racks.items()}
        regions.append(_choose(_draw(key, weights), shards))
    weights = {region: sum(sum(leaves.values()) for leaves in racks.values()) for region, racks in tree.items()}
    return _choose(_draw(key, weights), regions)


def number_slots(rows: DataFrame, keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """Add ``slot``, gapless from 0 within each shard.

    Rows are numbered within (shard, block of the key's hash); the blocks'
    counts, shards x ``blocks`` rows at most and therefore broadcast, give each
    block its first slot.  ``keys`` holds shard and key of the same rows.
    """
    block = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(blocks)).alias("block")
    counts = keys.select("shard", block).groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy(key, *[c for c in rows.columns if c not in (key, "shard")])
    numbered = rows.select("*", block).select("*", F.row_number().over(within).alias("nth"))
    return numbered.join(F.broadcast(first), ["shard", "block"]).select(
        *rows.columns, (F.col("first") + F.col("nth") - 1).alias("slot")
    )


def assign_shards(
    docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text", blocks: int = 512
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, grown_shard, slot.

    ``grown_shard`` is the shard under the ``grown`` tree.  Size is the text's
    UTF-8 length plus 1; null counts as empty.  Rows with the same id, null
    included, share a shard.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        id_col, (F.octet_length(body) + 1).cast("bigint").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"), shard_of(key, grown).alias("grown_shard"),
    )
    return number_slots(rows, docs.select(id_col, shard_of(key, tree).alias("shard")), id_col, blocks)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 shards, and where they would be with a seventeenth."""
    tree = even_tree(16)
    placed = assign_shards(read_table(spark, data_dir, "documents"), tree, with_region(tree, 16))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
