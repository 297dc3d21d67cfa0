"""The stages of the corpus pipeline and its operators' keep and drop forms, on rows made up here."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from corpuslex.llm import chosen_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def test_near_copies_go_whatever_the_id_column_is_called(spark):
    text = prose(1)
    rows = [(1, text), (2, text + " more"), (3, prose(2)), (4, prose(3)), (4, text), (None, text)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r.class_id for r in chosen_path.near_duplicates(docs.where("id < 4"), "id").collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    # Both texts of id 4 stay, as either may be the only one of its kind.
    kept = [(r.id, r.text) for r in chosen_path.drop_near_duplicates(docs, "id").collect()]
    assert sorted(kept, key=str) == sorted([row for row in rows if row[0] != 2], key=str)


def test_pipeline_keeps_one_of_each_good_text(spark, scratch):
    # Made-up labels: texts full of symbols are bad.
    rows = [(k, prose(k) if k % 4 else prose(k).replace(" ", " $# "), "en", f"s{k % 3}", 1) for k in range(240)]
    rows += [(300, prose(1).replace(" ", "  "), "en", "s1", 1), (301, prose(2) + " more", "en", "s2", 1), (302, None, None, None, None), (303, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(scratch + "/documents.parquet")
    docs.where("doc_id < 240").select("doc_id", F.expr("int(doc_id % 4 > 0)").alias("quality")).write.parquet(scratch + "/labels.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    good = {k for k in range(240) if k % 4}
    assert ids <= good and len(ids) >= 0.9 * len(good)
    docs.limit(0).write.parquet(scratch + "/empty/documents.parquet")
    spark.read.parquet(scratch + "/labels.parquet").write.parquet(scratch + "/empty/labels.parquet")
    assert corpus_pipeline.run(spark, scratch + "/empty").count() == 0
