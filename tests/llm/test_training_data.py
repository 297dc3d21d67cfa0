"""Each operator against a plain version of itself, on small rows made up here."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpuslex.llm import (
    chosen_path,
    chunk_dedup,
    cross_parsing,
    entropy_mix,
    grammar_shards,
    hash_tree,
    neighbour_vote,
    quality_rules,
    surrogates,
    unigram_pieces,
)
from corpuslex.llm import text as T

WORD = re.compile("[^ \t\n\r\x0b\x0c]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, shard string"


def sentence(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and columns with clashing names."""
    long = sentence(1, 3000)
    near = long.replace(" ", "  ", 5)
    texts = [None, "", " \t\n", "one", "ONE\x00two ▁ é 日本", long, near, long, long[:-9] + "changed", sentence(2), sentence(2) + " more"]
    rows = [(k, t, "xx" if k % 2 else None, f"s{k % 3}" if k else None, 1, "i", "s") for k, t in enumerate(texts)]
    rows += [rows[-1], (None, "null id", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_match_plain_grouping(odd_docs, no_docs, bits):
    if bits == 3:  # so few identifiers clash until a seed separates the chunks
        odd_docs = odd_docs.where("doc_id in (3, 4, 9)")
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[re.sub("[ \t\n\r\x0b\x0c]+", " ", r.text or "")].append(r.doc_id)
    found = chunk_dedup.exact_duplicates(odd_docs, bits=bits).collect()
    named = {i: (min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert len(found) == odd_docs.count()
    assert all((r.keep_id, r.group_size) == named[r.doc_id] for r in found)
    assert sum(r.kept for r in found) == len(groups)
    assert chunk_dedup.drop_exact_duplicates(odd_docs).count() == len(groups)
    assert chunk_dedup.exact_duplicates(no_docs).count() == 0


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark, odd_docs, no_docs):
    tree = hash_tree.even_tree(16)
    docs = spark.range(4000).selectExpr("id as doc_id", "string(id) as text")
    rows = hash_tree.assign_shards(docs, tree, hash_tree.with_region(tree, 16), blocks=8).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
        assert (r.size, r.text_crc32) == (len(str(r.doc_id)) + 1, zlib.crc32(str(r.doc_id).encode()))
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 340
    assert hash_tree.assign_shards(odd_docs, tree, tree).count() == odd_docs.count()
    assert hash_tree.assign_shards(no_docs, tree, tree).count() == 0


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', int(id % 90)) as text", "case when id % 7 < 4 then 'a' when id % 7 = 6 then null else 'b' end as source")
    taken, target, total = Counter(), {}, 0
    for r in entropy_mix.mix_documents(docs).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        total += r.size
        assert r.size == r.doc_id % 90 and r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(taken[s] == pytest.approx(t, rel=0.01) for s, t in target.items())
    assert entropy_mix.mix_documents(odd_docs).count() == odd_docs.count()
    assert entropy_mix.mix_documents(no_docs).count() == 0
    copies = sum(r.copies for r in entropy_mix.mix_documents(odd_docs).collect())
    assert entropy_mix.repeat_by_mix(odd_docs).count() == copies


def test_grammar_blocks_give_back_any_range():
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 9, 5000), np.full(1001, 7), rng.integers(0, 9, 500)])
    sizes = np.array([1, 999, 4000, 1001, 500])
    block = grammar_shards.compress(ids, sizes, least=8)
    assert len(block[2]) < len(ids) / 2
    assert (grammar_shards.expand(*block) == ids).all()
    assert (grammar_shards.expand(*block, 1234, 5678) == ids[1234:5678]).all()


def test_pieces_decode_to_the_text_and_split_best():
    pieces = ["<unk>", *[f"<0x{b:02X}>" for b in range(256)], "▁", "a", "b", "▁a", "ab", "▁ab", "ba"]
    scores = [0.0] * 257 + [-2.0, -3.0, -3.5, -2.5, -3.2, -5.0, -2.9]
    coder = unigram_pieces.Unigram(unigram_pieces.Vocabulary(pieces, scores, [k > 256 for k in range(len(pieces))], list(range(1, 257))))
    texts = ["abab ba", None, "", " a", "a\n\n b ", "▁é\x00", "ab" * 3000]
    ids = coder.encode(pa.array(texts, pa.string()))
    assert coder.decode(ids).to_pylist() == [(t or "").encode() for t in texts]
    score = dict(zip(pieces[257:], scores[257:], strict=True))

    def best(word):
        top = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            top[end] = max(top[start] + score.get(word[start:end], -1e9) for start in range(end))
        return top[-1]

    for word in ("abab", "ba", "abba", "aabbab"):
        split = coder.encode(pa.array([word]))[0].as_py()
        assert "".join(pieces[i] for i in split) == "▁" + word
        assert sum(scores[i] for i in split) == pytest.approx(best("▁" + word))


@pytest.mark.parametrize("block", [chosen_path.BLOCK, 6])
def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(chosen_path, "BLOCK", block)
    base = [sentence(k, 120).split() for k in range(6)]
    texts = {}
    for k in range(90):
        words = list(base[k % 6])
        words[k % 100] = f"x{k % 40}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {k: frozenset(zip(*[t.split()[i:] for i in range(5)], strict=False)) for k, t in texts.items()}
    links = {k: {s for s in set(sets.values()) if s != sets[k] and len(s & sets[k]) >= 0.8 * len(s | sets[k])} for k in sets}
    found = {r.doc_id: r for r in chosen_path.near_duplicates(docs).collect()}
    assert all(found[k].n_links == len(links[k]) for k in sets)
    assert all(found[k].class_id == k % 6 for k in sets)
    assert chosen_path.near_duplicates(odd_docs).count() == odd_docs.count()
    assert chosen_path.near_duplicates(no_docs).count() == 0


def test_short_near_copies_are_found(spark):
    texts = []
    for k in range(3000):
        words = sentence(k, 14 + k % 47).split()
        cut = (len(words) - 4) // 9  # as many changed shingles as the threshold allows
        texts += [" ".join(words), " ".join(words[:-cut] + [f"new{j}" for j in range(cut)])]
    sets = [set(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in texts]
    similar = [k for k in range(0, len(sets), 2) if len(sets[k] & sets[k + 1]) >= 0.8 * len(sets[k] | sets[k + 1])]
    found = {r.doc_id: r.class_id for r in chosen_path.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(similar) == 3000
    assert sum(found[k] == found[k + 1] for k in similar) >= chosen_path.RECALL * len(similar)


def test_rule_counts_match_plain_counts():
    for text in ("", "one", "a b c\na b c\n\n a b c", sentence(5, 30) + "\n" + sentence(5, 30) + " é# $"):
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        model = quality_rules.QualityModel(np.zeros(1 << quality_rules.BITS), 1.0, 0.0)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), 0.5)
        assert quality_rules._measure(text.encode(), model) == expected


def test_classifiers_hold_on_unseen_rows(spark, odd_docs, no_docs):
    rows = [(k, sentence(k, 50).replace(" ", " " if k % 3 else "$$$ "), None, None, None, None, None) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality")
    known = labels.where("doc_id < 200")
    model, voters = quality_rules.train(docs, known), neighbour_vote.fit_neighbours(docs, known)
    ruled = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, model).collect()}
    voted = {r.doc_id: r.score for r in neighbour_vote.score_quality(docs, voters).collect()}
    assert all(ruled[k] == (k % 3 > 0) == (voted[k] > 0.5) for k in range(200, 400))
    assert neighbour_vote.score_quality(odd_docs, voters).count() == quality_rules.apply_rules(odd_docs, model).count() == odd_docs.count()
    nothing = quality_rules.train(no_docs, known), neighbour_vote.fit_neighbours(no_docs, known)
    assert quality_rules.apply_rules(odd_docs, nothing[0]).count() == neighbour_vote.score_quality(odd_docs, nothing[1]).count()


def test_languages(spark, odd_docs, no_docs):
    made = {"p": "kalo mira sute ponda", "q": "grish wolk thump strand"}  # two invented languages
    rng = np.random.default_rng(0)
    rows = [(k, " ".join(rng.choice(made["pq"[k % 2]].split(), 30)), "pq"[k % 2]) for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, "12 !", "p"), (61, None, "q")], "doc_id long, text string, lang string")
    parser = cross_parsing.learn_languages(docs.where("doc_id < 30"))
    found = {r.doc_id: r.lang_pred for r in cross_parsing.predict_languages(docs, parser).collect()}
    assert found == {k: "pq"[k % 2] for k in range(60)} | {60: "und", 61: "und"}
    assert cross_parsing.predict_languages(odd_docs, cross_parsing.learn_languages(no_docs)).count() == odd_docs.count()


def test_languages_with_many_letters(spark):
    # Three invented languages: one fills the common letters, two have 700 ideographs each.
    rng = np.random.default_rng(0)
    scripts = {"a": [*range(0x61, 0x7B), *range(0x3B1, 0x3C2), *range(0x430, 0x450)], "p": range(0x4E00, 0x50BC), "q": range(0x50BC, 0x5378)}
    rows = [(k, "".join(map(chr, rng.choice(scripts["apq"[k % 3]], 3000 if k % 3 == 0 else 900))), "apq"[k % 3]) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    parser = cross_parsing.learn_languages(docs.where("doc_id < 30"))
    assert {r.doc_id: r.lang_pred for r in cross_parsing.predict_languages(docs, parser).collect()} == {k: "apq"[k % 3] for k in range(60)}


def test_languages_are_learned_from_whole_documents(spark):
    made = {"p": "kalo mira sute ponda", "q": "grish wolk thump strand"}  # two invented languages
    rng = np.random.default_rng(0)
    texts = {k: " ".join(rng.choice(made["pq"[k % 2]].split(), 3000)) for k in range(60)}
    header = " ".join(rng.choice(made["p"].split(), 500))  # in one language before texts of both
    docs = spark.createDataFrame([(k, header + " " + t, "pq"[k % 2]) for k, t in texts.items()], "doc_id long, text string, lang string")
    bare = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = cross_parsing.predict_languages(bare, cross_parsing.learn_languages(docs)).collect()
    assert all(r.lang_pred == "pq"[r.doc_id % 2] and r.score > 0.2 for r in found)
    assert cross_parsing._share([10, 10**6, 10**6]) == (cross_parsing.SAMPLE_CHARS - 10) // 2


def test_surrogates_are_consistent_distinct_and_alike(spark, odd_docs, no_docs):
    # All personal data here is made up for the test.
    text = 'Frau Anna Berg, ann.b7@mail1.example.com, +1 (017) 555-7713, 4111111111111111, 10.2.3.4, token = "04dbebab91ab85687d33"'
    docs = spark.createDataFrame([(1, text), (2, text.upper().lower() + " Frau Anna Berg"), (3, None)], "doc_id long, text string")
    one, two, three = (r for r in surrogates.replace_private(docs, b"k").orderBy("doc_id").collect())
    for private in ("Anna", "Berg", "ann.b7", "555-7713", "4111111111111111", "10.2.3.4", "04dbebab"):
        assert private not in one.text
    name = re.search(r"Frau (\w+a \w+g),", one.text)[1]
    assert name in two.text and three.text is None and one.n_entities == 7
    card = re.search(r"\d{16}", one.text)[0]
    assert surrogates._luhn(card[:-1]) == int(card[-1])
    phones = {surrogates.surrogate("phone", f"{k:04d}", b"k") for k in range(10000)}
    assert len(phones) == 10000
    assert surrogates.replace_private(odd_docs, b"k").count() == odd_docs.count()
    assert surrogates.replace_private(no_docs, b"k").count() == 0


def test_surrogates_settle_where_a_format_has_no_free_string(spark):
    # All names, numbers and secrets here are made up for the test.
    texts = ["Dr. J. Smith", "Prof. Dr. A. B. Klein", "Dr. 王", "Dr. 王小明", "Dr. राम", "Dr. J", "password: --------", "call ٠١٢٣٤٥ 1"]
    texts += [f"Dr. {c}" for c in "BCDFGHJKLMNPQRSTVWXYZ"]  # every consonant is someone's name
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_private(docs, b"k").collect()}
    real = {t.split(". ", 1)[-1] for t in texts}
    assert all(found[k] != t and found[k].split(". ", 1)[-1] not in real for k, t in enumerate(texts))
    assert len({found[k] for k in range(8, len(texts))}) == 21 and found[5] == found[8 + "BCDFGHJ".index("J")]
    for k, private in enumerate(("Smith", "Klein", "王", "王", "राम")):
        assert private not in found[k]


def test_surrogates_settle_when_most_numbers_are_taken(spark):
    # Short made-up numbers stand for a corpus that holds most strings of a format.
    found = spark.range(900).selectExpr("'phone' as kind", "lpad(string(id), 3, '0') as entity")
    attempts = {r.entity: r.attempt for r in surrogates.settle_collisions(found, b"k").collect()}
    real = {f"{k:03d}" for k in range(900)}
    made = {surrogates.surrogate("phone", n, b"k", attempts.get(n, 0)) for n in real}
    assert len(made) == 900 and not made & real


def test_equal_words_have_equal_hashes_wherever_they_stand():
    data = T.text_bytes("ab  cab\tab\n")
    hashes = T.word_hashes(data, *T.word_spans(data))
    assert hashes[0] == hashes[2] != hashes[1]
