"""Connected components of graphs held as edge tables."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslex.sources.tables import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (two columns of ids); component is the smallest id.

    Alternating star steps shorten every chain by a constant factor each round,
    so long chains need few rounds.  The loop ends when a round changes
    nothing.  Every round is written to the shared folder, so a lost executor
    costs one round at most.  Loops, repeated edges and null ends are ignored.
    """
    u, v = edges.columns
    linked = edges.where(F.col(u).isNotNull() & F.col(v).isNotNull())
    start = linked.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    current = materialize(start.where("u > v").distinct(), "components")
    before = _state(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "components")
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _settled_labels(edges: DataFrame) -> DataFrame:
    """(id, ahead, behind): the smallest node that each node can reach, and that reaches it, or itself.

    Labels flow along the edges, and every round a node also takes the label
    of the node that it is labelled with, so labels cross long paths quickly.
    """
    arcs = edges.selectExpr("true as ahead", "v as u", "u as v").union(edges.selectExpr("false", "u", "v"))
    labels = materialize(arcs.selectExpr("ahead", "explode(array(u, v)) as id").distinct().withColumn("label", F.col("id")), "labels")
    before = None
    while True:
        flow = arcs.join(labels.withColumnRenamed("id", "u"), ["ahead", "u"]).selectExpr("ahead", "v as id", "label")
        least = flow.union(labels).groupBy("ahead", "id").agg(F.min("label").alias("label"))
        onward = labels.selectExpr("ahead", "id as label", "label as onward")
        labels = materialize(
            least.join(onward, ["ahead", "label"]).select("ahead", "id", F.least("label", "onward").alias("label")), "labels"
        )
        after = labels.agg(F.bit_xor(F.xxhash64("ahead", "id", "label")), F.sum(F.hash("ahead", "id", "label"))).first()
        if after == before:
            return labels.groupBy("id").agg(
                F.max(F.when(F.col("ahead"), F.col("label"))).alias("ahead"), F.max(F.when(~F.col("ahead"), F.col("label"))).alias("behind")
            )
        before = after


def _cycles_of_graph(edges: DataFrame) -> DataFrame:
    """(id, component) of every node on a cycle of one graph of any size, with edges (u, v).

    Nodes that can reach each other also reach, and are reached by, the same
    smallest node, in an order drawn by hash.  Where both are one node, its
    component is found; edges between nodes that differ in either are on no
    cycle.  Both leave the graph, which thus falls apart in few rounds.  Every
    round is written to the shared folder.
    """
    ends = [F.struct(F.xxhash64(c).alias("draw"), F.col(c).alias("node")).alias(c) for c in ("u", "v")]
    current = materialize(edges.select(*ends).distinct(), "edges")
    own = current.where("u = v").selectExpr("u as id")
    found = own.selectExpr("id", "id as root").limit(0)
    current = current.where("u <> v")
    while True:
        # No cycle passes a node that nothing leads to or from.
        inner = current.join(current.selectExpr("v as u").distinct(), "u", "left_semi").join(current.selectExpr("u as v").distinct(), "v", "left_semi")
        current = materialize(inner.select("u", "v"), "edges")
        if current.isEmpty():
            break
        labels = materialize(_settled_labels(current), "settled-labels")
        found = found.union(labels.where("ahead = behind").selectExpr("id", "ahead as root"))
        left = labels.where("ahead <> behind")
        starts, stops = (left.withColumnRenamed("id", c) for c in "uv")
        current = current.join(starts, "u").join(stops, ["v", "ahead", "behind"]).select("u", "v")
    groups = found.groupBy("root").agg(F.min("id.node").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = found.join(groups, "root").select("id", "component")
    alone = own.join(joined, "id", "left_anti").selectExpr("id", "id.node as component")
    return joined.union(alone).select(F.col("id.node").alias("id"), "component")


def _finished(start, onward: dict, seen: set) -> list:
    """Unseen nodes that ``start`` leads to, each after all that it leads to."""
    done, path = [], [(start, iter(onward[start]))]
    seen.add(start)
    while path:
        node, ways = path[-1]
        following = next((n for n in ways if n not in seen), None)
        if following is None:
            done.append(node)
            path.pop()
        else:
            seen.add(following)
            path.append((following, iter(onward[following])))
    return done


def _cycles_in_memory(rows: pd.DataFrame) -> pd.DataFrame:
    """The cycles of one group's graph: nodes in the order they finish, gathered backwards from the last."""
    group, u, v = rows.columns
    ahead, behind = defaultdict(list), defaultdict(list)
    for a, b in zip(rows[u], rows[v], strict=True):
        ahead[a].append(b)
        behind[b].append(a)
    seen, order = set(), []
    for node in list(ahead):
        if node not in seen:
            order += _finished(node, ahead, seen)
    seen, found = set(), []
    for node in reversed(order):
        if node not in seen:
            members = _finished(node, behind, seen)
            if len(members) > 1 or node in ahead[node]:
                found += [(member, min(members)) for member in members]
    return pd.DataFrame([(rows[group].iloc[0], *pair) for pair in found], columns=[group, "id", "component"], dtype=object)


#: Edges of a group's graph that one task may hold.
EDGES_IN_MEMORY = 2_000_000


def strongly_connected(edges: DataFrame, in_memory: int = EDGES_IN_MEMORY) -> DataFrame:
    """(group, id, component) of every node on a cycle of the directed graphs ``edges`` (group, from, to).

    Nodes of a group that can reach each other share a component, named by its
    smallest id; a node with an edge to itself is a component even alone.
    Graphs of up to ``in_memory`` edges are searched by one task each, larger
    ones by joins over the cluster.  Edges with a null are ignored.
    """
    group, u, v = edges.columns
    once = materialize(edges.dropna().distinct(), "graphs")
    large = once.groupBy(group).count().where(F.col("count") > in_memory).select(group)
    schema = StructType([edges.schema[group]]).add("id", edges.schema[u].dataType).add("component", edges.schema[u].dataType)
    small = once.join(large, group, "left_anti").groupBy(group).applyInPandas(_cycles_in_memory, schema)
    rest = once.join(large, group, "left_semi").select(*[F.struct(group, F.col(c).alias("id")).alias(n) for c, n in ((u, "u"), (v, "v"))])
    found = _cycles_of_graph(rest)
    return small.union(found.select(f"id.{group}", "id.id", "component.id"))
