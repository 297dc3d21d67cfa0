"""Token counts, fill-in-the-middle frames and spelling variants against plain versions, on rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuslex.llm import framed_infill, spelling_variants, token_counts

UNIT = re.compile("[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+")
SCHEMA = "doc_id long, text string, n_tokens string, frames string, word string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    bits = ["a", "the ", "ing", " ", "  ", "\n", "\t", "漢字", "▁", "é", "<s>", "<P", ">", "\x00", "7"]
    made = ["".join(draw.choices(bits, k=draw.randint(1, 80))) for _ in range(120)]
    return [None, "", " ", "one", "<P> in a text", "word " * 9000, "漢字仮名" * 9000, "x" * 40000, *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*((k, t, "c", "c", "c") for k, t in enumerate(texts)), (None, "null id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_token_counts_are_those_of_whole_texts(docs, no_docs, texts, model):
    whole = token_counts.PieceCounter(model).processor
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert found.pop(None) == (7, len(whole.encode("null id")))
    assert found == {k: (len((t or "").encode()), len(whole.encode(t or ""))) for k, t in enumerate(texts)}
    assert token_counts.count_tokens(no_docs, model).count() == 0


def test_no_piece_crosses_a_cut(texts, model, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 3)
    counter = token_counts.PieceCounter(model)
    for text in texts[8:]:
        parts = list(counter.parts(text))
        assert sum(len(counter.processor.encode(part)) - surplus for part, surplus in parts) == len(counter.processor.encode(text))
    assert len(list(counter.parts("some words in a row"))) > 3


def _infill(doc_id, text):
    """The same form made from the list of units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 50, framed_infill.FRAME_BYTES])
def test_infills_match_plain_cuts_and_give_back_the_text(docs, no_docs, texts, scratch, frame_bytes):
    stored = framed_infill.store_frames(docs, scratch + "/frames", frame_bytes=frame_bytes)
    made = framed_infill.fill_in_middle(stored)
    outputs = {r.doc_id: r.text for r in framed_infill.output_texts(made).collect()}
    found = {r.doc_id: r for r in framed_infill.digest_outputs(made).collect()}
    assert len(found) == len(texts) + 1
    for doc_id, text in [*enumerate(texts), ("null", "null id")]:
        expected, row = _infill(doc_id, text), found[None if doc_id == "null" else doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, outputs[row.doc_id]) == expected
        assert row.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in found.values()} == {"plain", "spm", "psm"}
    empty = framed_infill.store_frames(no_docs, scratch + "/none")
    assert framed_infill.digest_outputs(framed_infill.fill_in_middle(empty)).count() == 0


def _one_edit_apart(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_match_comparing_all_words(spark, no_docs):
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))): draw.choice([1, 2, 3, 4, 6, 7, 13, 30]) for _ in range(900)}
    words |= {"a" * k: 2**k for k in range(5, 12)} | {"x" * 60: 3, "x" * 61: 9}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,)] * 9
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in kept if _one_edit_apart(w, x)] for w in kept}
    best = {w: min(near[w], key=lambda x: (-kept[x], x)) for w in kept if near[w]}
    form = {w: b for w, b in best.items() if kept[b] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {tuple(r) for r in spelling_variants.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert root("aaaaa") == "a" * 11
    assert spelling_variants.group_variants(no_docs).count() == 0


def test_letter_runs_fold_only_ascii_case(spark, docs):
    rows = spark.createDataFrame([(1, "Ça VA-bien×2 ÉTÉ日x"), (2, None), (3, "")], "doc_id long, text string")
    assert Counter(r.word for r in spelling_variants.letter_runs(rows).collect()) == Counter(["Ça", "va", "bien×", "ÉtÉ", "x"])
    assert [r.word for r in spelling_variants.letter_runs(rows, least_chars=5).collect()] == ["bien×"]
    assert spelling_variants.letter_runs(docs).where(F.col("doc_id") == 3).first().word == "one"


def test_no_vocabulary_is_held_by_the_driver(spark):
    words = spark.createDataFrame([("spelling",)] * 9 + [("speling",)] * 3, "word string")
    counts = words.groupBy("word").agg(F.count("word").alias("n"))
    for joined in (spelling_variants.near_pairs(counts), spelling_variants.group_variants(words)):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
