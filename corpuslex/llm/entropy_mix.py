"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all rates between 0 and a
cap that meet the targets, entropy balancing takes the ones that stay closest
to an even mix.  The dual of that problem is convex and has one multiplier per
source; its solution tilts documents exponentially:

    rate = cap * e / (1 + e),  e = exp(multiplier * size ** tilt)

``tilt`` says how strongly a document's size sways its rate.  At 1 every
document counts alike in the entropy, and a source that must shrink would lose
its long documents first; at 0 all documents of a source get one rate.

The Newton steps for the multipliers run over counts per (source, size), not
over documents.  Rates are rounded to whole copies by a hash of the id, with a
cut per source that brings the words taken next to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.llm.text import WHITESPACE_CLASS
from corpuslex.sources.tables import materialize, read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
BINS = 4096
#: Hashes tried for each source.
DRAWS = 8


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{WHITESPACE_CLASS}]+")), F.lit(0)).cast("bigint")


def same(left: str, right: str) -> F.Column:
    return F.col(left).eqNullSafe(F.col(right))


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP
) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights``, repeating, and
    share ``share`` of all words.  No target exceeds ``cap`` times its source;
    what is over goes to the others by weight, again and again until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = materialize(
        sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight")),
        "source-weights",
    )
    limit = F.col("source_size") * F.lit(float(cap))
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # the words that one unit of weight gets; sources above their limit only become more
        over = limit <= F.lit(level) * F.col("weight")
        capped, weight, now = weighed.agg(
            F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if not weight or now == full:
            break
        level, full = (total - (capped or 0.0)) / weight, now
    return weighed.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def _tilted(multiplier: F.Column, size: F.Column, cap: float, tilt: float) -> F.Column:
    return F.lit(float(cap)) / (F.lit(1.0) + F.exp(-multiplier * F.pow(size, F.lit(tilt))))


def solve_multipliers(
    cells: DataFrame, targets: DataFrame, cap: float = CAP, tilt: float = 0.5, tolerance: float = 1e-6
) -> DataFrame:
    """Add ``multiplier`` to the targets; null where the target is the cap, whose rate needs none.

    ``cells`` holds (source, size, docs).  From 0 the Newton steps approach the
    solution from one side, so they need no damping and always end.
    """
    open_end = F.col("target") < F.col("source_size") * F.lit(cap * (1 - 1e-9))
    state = materialize(
        targets.withColumn("multiplier", F.when(open_end, F.lit(0.0))), "multipliers"
    )
    while True:
        size, rate = F.col("size"), _tilted(F.col("multiplier"), F.col("size"), cap, tilt)
        slope = rate * (1 - rate / F.lit(float(cap))) * F.pow(size, F.lit(tilt))
        live = state.where("multiplier is not null").select(F.col("source").alias("s"), "multiplier")
        sums = cells.join(live, same("source", "s")).groupBy("s").agg(
            F.sum(F.col("docs") * size * rate).alias("words"), F.sum(F.col("docs") * size * slope).alias("slope")
        )
        gap = F.col("target") - F.col("words")
        stepped = materialize(
            state.join(sums, same("source", "s"), "left").select(
                "source", "source_size", "target",
                (F.col("multiplier") + F.coalesce(gap / F.col("slope"), F.lit(0.0))).alias("multiplier"),
                F.coalesce(F.abs(gap) / F.col("source_size"), F.lit(0.0)).alias("gap"),
            ),
            "multipliers",
        )
        if (stepped.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            return state
        state = stepped.drop("gap")


def _priority(id_col: str, rate: F.Column, draw: str) -> F.Column:
    """Places documents from 0 to ``BINS``: the lower, the sooner one gets its rate rounded up."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(draw), F.col(id_col)), 11) / F.lit(float(2**53))
    return F.floor((draw - (rate - F.floor(rate)) + 1) * F.lit(BINS / 2)).cast("int")


def copies(id_col: str, size: F.Column, plan: str, cap: int = CAP, tilt: float = 0.5) -> F.Column:
    """Whole copies of a document by its source's plan, a struct of multiplier, draw and cut."""
    rate = _tilted(F.col(f"{plan}.multiplier"), size, cap, tilt)
    rounded = F.floor(rate) + (_priority(id_col, rate, f"{plan}.draw") <= F.col(f"{plan}.cut")).cast("int")
    return F.when(F.col(f"{plan}.multiplier").isNull(), F.lit(int(cap))).otherwise(rounded).cast("int")


def plan_mix(sized: DataFrame, id_col: str = "doc_id", cap: int = CAP, tilt: float = 0.5) -> DataFrame:
    """(source, source_size, target, multiplier, draw, cut), one row per source of (id, source, size)."""
    cells = materialize(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "cells")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    solved = materialize(solve_multipliers(cells, source_targets(sources, cap=cap), cap, tilt), "solved")
    rate = _tilted(F.col("multiplier"), F.col("size"), cap, tilt)
    live = solved.where("multiplier is not null").select(F.col("source").alias("s"), "target", "multiplier")
    drawn = sized.join(live, same("source", "s")).withColumn("draw", F.explode(F.array(*map(F.lit, range(DRAWS)))))
    binned = drawn.groupBy("s", "target", "draw", _priority(id_col, rate, "draw").alias("bin")).agg(
        F.sum(F.col("size") * F.floor(rate)).alias("whole"), F.sum("size").alias("more")
    )
    # At most BINS + 1 rows per source and draw from here on.
    each = Window.partitionBy("s", "draw")
    over = F.sum("whole").over(each) + F.sum("more").over(each.orderBy("bin")) - F.col("target")
    # A cut lies after a bin or just before it.
    cuts = binned.select("s", "draw", "bin", "more", over.alias("over")).select(
        "s", "draw", F.explode(F.array(
            F.struct(F.abs("over").alias("off"), F.col("bin").alias("cut")),
            F.struct(F.abs(F.col("over") - F.col("more")).alias("off"), (F.col("bin") - 1).alias("cut")),
        )).alias("at"),
    )
    best = cuts.groupBy("s").agg(F.min(F.struct("at.off", "draw", "at.cut")).alias("best")).select("s", "best.draw", "best.cut")
    return solved.join(best, same("source", "s"), "left").drop("s")


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    cap: int = CAP, tilt: float = 0.5,
) -> DataFrame:
    """One row per document: id, size, source, source_size, target, copies, taken.

    A size is the number of words; null and empty texts have none, and their
    copies, though defined, take nothing.  Null is a source of its own.  Rows
    with the same id, source and size get the same copies.  An empty table
    gives an empty result.
    """
    sized = materialize(
        docs.select(F.col(id_col), word_count(text_col).alias("size"), F.col(source_col).alias("source")), "sizes"
    )
    solved = plan_mix(sized, id_col, cap, tilt)
    plan = solved.select(F.col("source").alias("s"), "source_size", "target", F.struct("multiplier", "draw", "cut").alias("plan"))
    rows = sized.join(materialize(plan, "mix-plan"), same("source", "s"))
    rows = rows.withColumn("copies", copies(id_col, F.col("size"), "plan", cap, tilt))
    return rows.select(
        id_col, "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its columns.

    The plan has one row per source, so documents meet it without being moved by id.
    """
    sized = materialize(
        docs.select(F.col(id_col), word_count(text_col).alias("size"), F.col(source_col).alias("source")), "sizes"
    )
    plan = plan_mix(sized, id_col).select(F.struct("source", "multiplier", "draw", "cut").alias("__plan"))
    met = docs.join(materialize(plan, "mix-plan"), F.col(source_col).eqNullSafe(F.col("__plan.source")))
    times = copies(id_col, word_count(text_col), "__plan")
    return met.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times)).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: three weights in turn, 150% of all words, no source above twice its size."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", F.col("taken").cast("bigint"), "source", "copies")
