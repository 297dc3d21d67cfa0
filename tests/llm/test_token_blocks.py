"""Token id blocks against encoding each whole text with the tokenizer library."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from corpuslex.llm import grammar_shards


def test_blocks_hold_what_the_library_gives(spark, scratch):
    draw = random.Random(4)
    bits = ["<|ENDOFTEXT|>", "<|endoftext|>", "the ", "A", "a", " ", "\n", "0", "10", "it's", "É", "日本", "x.", ", ", "ing ", "\t"]
    texts = [None, "", "word " * 30000, *("".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(300))]
    docs = spark.createDataFrame([(7 * k - 50, t, "c") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    grammar_shards.write_token_blocks(docs.repartition(5), scratch + "/blocks", definition, end_id=1)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in grammar_shards.read_token_digests(spark, scratch + "/blocks").collect()}
    library, start = Tokenizer.from_str(definition), 0
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[7 * k - 50] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(texts)
    grammar_shards.write_token_blocks(docs.limit(0), scratch + "/none", definition, end_id=1)
    assert grammar_shards.read_token_digests(spark, scratch + "/none").count() == 0
