"""Who calls whom: functions and calls found in the token stream of each file.

A file's tokens are written one to a line, and its definitions are replaced by
marks that split the text into bodies.  Every body starts with its function's
name, so calls know their caller without any token being moved or numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslex.functions import grammar as G
from corpuslex.operators.components import strongly_connected
from corpuslex.plans.snapshot import source_files
from corpuslex.sources.tables import materialize

# Regular expressions over text with one token per line.  A line that starts
# with a parenthesis is that parenthesis; Invalid tokens may hold others.
_NAME = rf"(?!(?:{'|'.join(G.KEYWORDS)})\n)[A-Za-z_]\w*+"
_DEFINITION = rf"(?md)^(?:int|char)\n({_NAME})\n\(\n(?:[^()\n][^\n]*+\n)*+\)\n\{{\n"
_CALL = rf"(?md)^(?:(?:int|char)\n{_NAME}|({_NAME}))\n(?=\(\n)"
#: Begins a body.  It lies outside the byte view, so no token holds it.
_MARK = "→"


def function_bodies(view: F.Column) -> F.Column:
    """Array of the function bodies of a byte view: the name on the first line, then one token per line.

    A definition is ``int`` or ``char``, a name, parentheses without others
    between them, and an opening brace.  A body runs to the next definition.
    """
    lines = F.concat(F.array_join(G.token_pieces(view), "\n"), F.lit("\n"))
    marked = F.regexp_replace(lines, _DEFINITION, f"{_MARK}$1\n{{\n")
    return F.slice(F.split(marked, _MARK), 2, 2**31 - 1)


def calls_in(body: F.Column) -> F.Column:
    """Names that a body calls, in order: identifiers before ``(`` that are not being declared."""
    return F.array_remove(F.regexp_extract_all(body, F.lit(_CALL), 1), "")


def find_calls(files: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """(group, caller, callee, calls, defined) of every pair of functions of a group of files."""
    bodies = files.select(group_col, F.explode(function_bodies(G.byte_view(F.col(text_col)))).alias("body"))
    # A null callee stands for the definition itself.
    callees = F.concat(F.array(F.lit(None).cast("string")), calls_in(F.col("body")))
    found = bodies.select(group_col, F.substring_index("body", "\n", 1).alias("caller"), F.explode(callees).alias("callee"))
    kept = [F.substring(c, 1, G.MAX_TOKEN_LEN).alias(c) for c in ("caller", "callee")]
    counted = materialize(found.groupBy(group_col, *kept).agg(F.count(F.lit(1)).alias("calls")), "calls")
    known = counted.where("callee is null").select(group_col, F.col("caller").alias("callee"), F.lit(True).alias("defined"))
    return counted.where("callee is not null").join(known, [group_col, "callee"], "left").select(
        group_col, "caller", "callee", "calls", F.coalesce("defined", F.lit(False)).alias("defined")
    )


def call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's calls from function to function, with their number."""
    return find_calls(source_files(spark, data_dir, "repo_id", "content"), "repo_id", "content")


def recursive_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functions that can end up calling themselves, in groups that can all reach each other."""
    found = strongly_connected(call_graph(spark, data_dir).select("repo_id", "caller", "callee"))
    sizes = found.groupBy("repo_id", "component").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, ["repo_id", "component"]).select(
        "repo_id", F.col("id").alias("function_name"), F.col("component").alias("group_name"), "group_size"
    )
