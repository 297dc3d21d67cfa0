"""Texts in scripts without spaces, made up from random characters."""

import os
import random
import time

import pyarrow as pa
import pytest

from corpuslex.llm import chunk_dedup, unigram_pieces


def unspaced(first, count, size, seed=1):
    return "".join(chr(first + k) for k in random.Random(seed).choices(range(count), k=size))


@pytest.mark.parametrize(("first", "count"), [(0x4E00, 3000), (0x430, 32), (0x3041, 80), (0x1F600, 60)])
def test_an_insertion_changes_only_nearby_chunks(spark, first, count):
    text = unspaced(first, count, 20_000)
    edited = text[:500] + chr(first) + text[500:]
    rows = spark.createDataFrame([(text,), (edited,)], "text string")
    before, after = (r[0] for r in rows.select(chunk_dedup._chunks(rows.text)).collect())
    assert "".join(after).encode("latin-1").decode() == edited
    assert len(before) > 50
    assert len(set(after) - set(before)) <= 4


def test_long_words_are_split_as_words_solved_together():
    coder = unigram_pieces.Unigram(unigram_pieces.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    words = [unspaced(*script, 300, seed).encode() for seed in range(12) for script in ((97, 26), (0x4E00, 3000), (0x430, 32))]
    words = sorted([*words, b"\xff" * 9, "▁the".encode()], key=len)
    together, alone = coder._solve(words), coder._solve_singly(words)
    assert [a.tolist() for a in together] == [a.tolist() for a in alone]
    long = unspaced(0x4E00, 3000, 200_000) + unspaced(97, 26, 400_000)  # 1 MB
    began = time.process_time()
    ids = coder.encode(pa.array([long]))
    assert time.process_time() - began < 30
    assert coder.decode(ids).to_pylist() == [long.encode()]
