"""File-kind classification, style clusters and token-mix outliers.

Features come from each file's own bytes and path only: token-class shares
(from the per-file summary), byte statistics and the file-name extension.
Model fitting and scoring use Spark ML, which trains on distributed
partial aggregates and scores row by row in the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslex.operators.summary import summarize_documents
from corpuslex.plans.snapshot import file_extension, source_files
from corpuslex.sources.tables import materialize, read_table

# The five file kinds reviewers tag.
KINDS = ("c_source", "header", "prose", "generated", "binary")
MIX_CLASSES = (
    ("keywords", "kw_share"),
    ("identifiers", "id_share"),
    ("numeric_literals", "num_share"),
    ("operators", "op_share"),
    ("delimiters", "delim_share"),
    ("invalid_tokens", "invalid_share"),
)
# Extensions given their own indicator feature.
KNOWN_EXTENSIONS = ("c", "h", "md", "txt", "")


def _shares(summary: DataFrame) -> list[F.Column]:
    total = F.col("total_tokens")
    return [
        F.when(total > 0, F.col(name) / total).otherwise(F.lit(0.0)).cast("double").alias(alias)
        for name, alias in MIX_CLASSES
    ]


def file_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file with numeric features of its content and path."""
    files = source_files(spark, data_dir, "file_id", "repo_id", "path", "content")
    content = F.col("content")
    latin = F.coalesce(F.decode(content, "ISO-8859-1"), F.lit(""))
    n = F.greatest(F.length(latin), F.lit(1))

    def share_of(pattern: str) -> F.Column:
        return ((F.length(latin) - F.length(F.regexp_replace(latin, pattern, ""))) / n).cast("double")

    byte_stats = files.select(
        "file_id",
        F.log1p(F.coalesce(F.length(content), F.lit(0))).alias("log_bytes"),
        share_of("[\u0080-\u00ff]").alias("high_share"),
        share_of("[\u0000-\u0008\u000e-\u001f]").alias("control_share"),
        share_of("[ \t]").alias("blank_share"),
        share_of("[0-9]").alias("digit_share"),
        share_of("[A-Za-z]").alias("letter_share"),
        share_of("[;{}()]").alias("punct_share"),
        share_of("#").alias("hash_share"),
        content.isNull().cast("double").alias("is_null"),
    )
    summary = summarize_documents(files, "file_id", "content", keep=["repo_id", "path"])
    ext = file_extension(F.col("path"))
    base = summary.select(
        "file_id",
        "repo_id",
        "total_tokens",
        *_shares(summary),
        F.log1p("total_tokens").alias("log_tokens"),
        (F.col("line_count") / F.greatest(F.col("total_tokens"), F.lit(1))).cast("double").alias("lines_per_token"),
        F.log1p("longest_token").alias("log_longest"),
        *[(ext == e).cast("double").alias(f"ext_{e or 'none'}") for e in KNOWN_EXTENSIONS],
        F.upper(F.regexp_extract(F.col("path"), r"([^/\\]*)$", 1)).contains("README").cast("double").alias("readme_name"),
    )
    return base.join(byte_stats, "file_id")


FEATURES = (
    *[alias for _, alias in MIX_CLASSES],
    "log_tokens", "lines_per_token", "log_longest",
    *[f"ext_{e or 'none'}" for e in KNOWN_EXTENSIONS],
    "readme_name", "log_bytes", "high_share", "control_share", "blank_share",
    "digit_share", "letter_share", "punct_share", "hash_share", "is_null",
)


def normalized_tag(tag: F.Column) -> F.Column:
    """Trim blanks, lower-case ASCII letters, read '-' as '_'."""
    trimmed = F.regexp_replace(tag, r"^[ \t]+|[ \t]+$", "")
    lowered = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.translate(lowered, "-", "_")


def file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per tagged file: its most frequent valid tag; ties give none."""
    tags = read_table(spark, data_dir, "file_tags").dropDuplicates()
    valid = tags.select("file_id", normalized_tag(F.col("tag")).alias("label")).where(
        F.col("label").isin(*KINDS)
    )
    counts = valid.groupBy("file_id", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("file_id").agg(F.max("n").alias("top"), F.max_by("label", "n").alias("label"))
    ties = counts.join(best.select("file_id", "top"), "file_id").where(F.col("n") == F.col("top")).groupBy(
        "file_id"
    ).agg(F.count(F.lit(1)).alias("at_top"))
    return best.join(ties, "file_id").where(F.col("at_top") == 1).select("file_id", "label")


def file_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every file as one of the five kinds, learned from reviewer tags."""
    features = materialize(file_features(spark, data_dir), "file-features")
    labelled = features.join(file_labels(spark, data_dir), "file_id")
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(labelled)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(
                labelCol="label_index", featuresCol="features", numTrees=60, maxDepth=10, seed=11
            ),
        ]
    ).fit(indexer.transform(labelled))
    scored = model.transform(features)
    to_kind = IndexToString(inputCol="prediction", outputCol="kind", labels=indexer.labelsArray[0])
    return to_kind.transform(scored).select("file_id", "kind")


def file_mix_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster files by token-class mix and size into ``k`` style groups.

    Returns each file's cluster and its mix, with the cluster's size, so that
    groups such as clean code, prose-like and machine-generated files can be
    told apart by their average mix.
    """
    features = file_features(spark, data_dir)
    cols = [alias for _, alias in MIX_CLASSES] + ["log_tokens", "lines_per_token", "high_share"]
    model = Pipeline(
        stages=[VectorAssembler(inputCols=cols, outputCol="features"), KMeans(k=k, seed=5, featuresCol="features")]
    ).fit(features)
    clustered = model.transform(features).withColumn("cluster", F.col("prediction").cast("int"))
    # k rows at most, so broadcasting the sizes is bounded by the parameter.
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return clustered.join(F.broadcast(sizes), "cluster").select(
        "file_id", "repo_id", "cluster", "cluster_size", "total_tokens", *[alias for _, alias in MIX_CLASSES]
    )


def token_mix_outliers(spark: SparkSession, data_dir: str, k: int = 100, min_tokens: int = 50) -> DataFrame:
    """Files whose token-class mix is farthest from their repository's average mix."""
    files = source_files(spark, data_dir, "file_id", "repo_id", "content")
    summary = summarize_documents(files, "file_id", "content", keep=["repo_id"]).where(
        F.col("total_tokens") >= min_tokens
    )
    mixes = summary.select("file_id", "repo_id", *_shares(summary))
    names = [alias for _, alias in MIX_CLASSES]
    repo_mix = mixes.groupBy("repo_id").agg(*[F.avg(c).alias(f"repo_{c}") for c in names])
    joined = mixes.join(repo_mix, "repo_id")
    distance = sum((F.abs(F.col(c) - F.col(f"repo_{c}")) for c in names), F.lit(0.0))
    scored = joined.select("file_id", "repo_id", distance.cast("double").alias("distance"))
    order = [F.desc("distance"), F.asc("file_id")]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "file_id", "repo_id", "distance"
    )
