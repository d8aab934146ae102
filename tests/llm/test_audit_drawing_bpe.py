"""Filter audits, importance resampling and byte-pair encoding, each against a plain version."""

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vigil.llm import bpe, filter_audit, target_resampling

DOCS = "doc_id long, text string, lang string, score double"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text, copied):
    words = WORDS.findall(text)
    rules = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text) is not None, copied)
    return {name for name, failed in zip("ABCDE", rules) if failed}


def test_every_order_of_the_filters(spark):
    many = " ".join(f"w{i}" for i in range(210))
    texts = [many, many, None, "", "short", many + " $", "UP " * 210, "a b " * 120, many + " É", many.upper() + " #", many]
    rows = [(i, t, [None, "en", "de"][i % 3], 0.0) for i, t in enumerate(texts)]
    marks = {0: (1, 0), 1: (1, 1), 4: (None, 1), 5: (1, None), 7: (0, 1), 9: (1, 1)}
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(
        filter_audit.count_failures(docs, labels, "lang")).collect()}
    assert len(got) == 3 * 120 * 5

    failed = {i: fails(t or "", any((t or "") == (u or "") for u in texts[:i])) for i, t in enumerate(texts)}
    total = Counter()
    for part in ("", "en", "de"):
        mine = [i for i, _, lang, _ in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = list(mine)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                redundant = sum(name in failed[i] for i in mine) - len(gone)
                left = [i for i in left if i not in gone]
                r = got[part, "".join(order), step]
                assert [r[c] for c in filter_audit.RESULTS[:-1]] == [
                    len(left), len(gone), redundant, sum(failed[i] == {name} for i in mine),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in gone), sum(marks.get(i, (0, 0))[1] == 1 for i in gone)]
                total[part, name] += len(gone)
    assert all(r["shapley"] == total[part, order[step - 1]] for (part, order, step), r in got.items())
    assert filter_audit.audit_orders(filter_audit.count_failures(docs.limit(0), labels, "lang")).count() == 0


def test_long_texts_are_measured_in_stretches():
    text = "one two\tthree  " * 200
    assert filter_audit.failed_filters(text, at_once=50) == filter_audit.failed_filters(text) == 0b10


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_drawing_documents_like_a_target(spark):
    texts = ["The Cat sat, on the mat! " * 5, "Ünï cödé ٣ zwei " * 9, None, "", "a", "a b", "x" * 300 + " y " * 40,
             *(f"word{i % 7} river stone {i} " * (i % 9) for i in range(60))]
    docs = spark.createDataFrame([(i, t, "en", 0.0) for i, t in enumerate(texts)], DOCS).repartition(3)
    target = spark.createDataFrame([("the river sat on a stone",), (None,), ("the cat",)], "text string")
    buckets = 50

    def count(many):
        return np.bincount([zlib.crc32(f.encode()) % buckets for t in many for f in features(t)[1]], minlength=buckets)

    s, t = count(texts), count(["the river sat on a stone", None, "the cat"])
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets))))
             for a, b in zip(s.tolist(), t.tolist())]
    want = {}
    for i, text in enumerate(texts):
        n_words, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    rank = {i: n for n, i in enumerate(able[:len(able) * 30 // 100], 1)}
    got = target_resampling.draw_like(docs, target, share=(30, 100), buckets=buckets).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*want[i], rank.get(i)) for i in want}
    assert target_resampling.draw_like(docs.limit(0), target.limit(0)).count() == 0


def test_long_texts_keep_their_features():
    text = "ab Cd é1, " * 50
    zeros = target_resampling.zero_tables()
    column = target_resampling.pa.array(["x y", text, None])
    whole, cut = ([np.concatenate([x[i] for x in target_resampling.text_features(column, 97, zeros, n)])
                   for i in (3, 4)] for n in (1 << 20, 64))
    assert len(whole[0]) == len(cut[0]) == 3 + 3 * 150 - 3
    assert sorted(whole[1]) == sorted(cut[1])


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_and_decoding(spark, word_file):
    texts = [None, "", " \t\n", "Hello, WORLD's 123 don't", "<|endoftext|> a<|startoftext|>b <|END", "ΣΑΣ İstanbul ǅ ﬁ é ٣²",
             "a b c\x1cd\x85e", "x" * 5000, "the " * 3000, "日本語テキスト 🎉🎉🎉!!!???", "aaaaaaa bbbbbbbb hahahahaha", "naïve-coöperate//__--"]
    docs = spark.createDataFrame([(i, t, "en", 0.0) for i, t in enumerate(texts)], DOCS).repartition(2)
    rules = Tokenizer.from_file(word_file)
    for at_once in (1 << 22, 10):
        got = bpe.decode_ids(bpe.encode_texts(docs, word_file, at_once=at_once), word_file).collect()
        assert len(got) == len(texts)
        for r in got:
            ids = rules.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids
            assert r["decoded"] == rules.decode(ids, skip_special_tokens=False)


def test_a_word_is_encoded_once(word_file, monkeypatch):
    """Pieces that share a word share its tokens, also in a later batch (made-up text)."""
    asked, encode_words = [], bpe.encode_words
    monkeypatch.setattr(bpe, "encode_words", lambda v, words: asked.extend(words) or encode_words(v, words))
    encoder, rules = bpe.Encoder(bpe.read_file(word_file)), Tokenizer.from_file(word_file)
    for pieces in (["River,", "stone", "", "don't"], ["river.", "(stone)", "é-river"]):
        want = [rules.encode(p, add_special_tokens=False).ids for p in pieces]
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode_pieces(pieces)] == want
    assert len(asked) == len(set(asked))
    encoder.forget(3, pieces)
    assert list(encoder.known) == pieces
    encoder.forget(2, pieces)
    assert list(encoder.known) == pieces[:2]


@pytest.fixture(scope="module")
def vocabulary(word_file):
    return bpe.read_vocabulary(json.loads(bpe.read_file(word_file)))


@settings(max_examples=300, deadline=None)
@given(words=st.lists(st.text(alphabet="abehinorst'0Ã©", min_size=1, max_size=25), max_size=20))
def test_guessed_tokens_are_those_of_merging(vocabulary, words):
    assert bpe.encode_words(vocabulary, words) == [bpe.merge_pairs(vocabulary, w) for w in words]
