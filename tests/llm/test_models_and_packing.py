"""Scores on held-out text, and packing as an exact round trip."""

import functools
import math
import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from vigil.llm import context_model, packing, toxicity, word_model

SCHEMA = "doc_id long, text string, score double"


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a", "tab\t\n  two  ", "<|endoftext|> named", "Ünïcode ٣ ²", "long text " * 900, "long text " * 900,
             *(f"word{i} " * (7 * i) for i in range(60))]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    got = packing.pack_documents(docs, path, width=256).toPandas()
    encode = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = got[got.doc_id == i].sort_values("start")
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    used = []
    for _, window in got.sort_values("offset").groupby("sequence_id"):
        assert (window.offset == window.length.cumsum() - window.length).all()
        used.append(window.length.sum())
    assert max(used) <= 256 and sum(256 - u for u in used) < 2 * 256  # less than a window for each partition


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert window.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_toxic_texts_are_told_apart(spark):
    # made-up examples: a harmless invented word plays the insult
    rows = [(i, f"text number{i % 17} about topic{i % 23}" + (f" you blorfing{i}" if i % 4 == 0 else ""), 0.0)
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, 0.0), (401, "", 0.0)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 if i % 4 == 0 else None if i % 4 == 1 else 0) for i in range(200)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, *model).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(200, 400))
    assert got[400] == got[401] < 0.3
    clean = toxicity.drop_toxic(docs, *model, 0.3)
    assert clean.columns == docs.columns and clean.count() == 302
    assert toxicity.fit_toxicity(docs, labels.limit(0))[0] == {}
    assert toxicity.score_toxicity(docs.limit(0), *model).count() == 0


def test_context_model_predicts_held_out_text(spark):
    words = ["river", "stone", "cloud", "light", "under"]
    texts = [" ".join(words[(i * k + k * k) % 5] for k in range(1, 30)) for i in range(80)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, None, "", "QZX " * 9])], SCHEMA)
    model = context_model.train_model(docs.filter("doc_id < 60").select("text"))
    got = {r["doc_id"]: r for r in context_model.score_texts(docs, model).collect()}
    assert max(got[i]["bits_per_byte"] for i in range(60, 80)) < 1
    assert got[82]["bits_per_byte"] > 4 and got[80]["log10_probability"] == got[81]["log10_probability"] < 0
    blank = context_model.train_model(docs.limit(0).select("text"))
    assert abs(context_model.score_texts(docs.filter("doc_id = 81"), blank).first()["bits_per_byte"] - 8) < 1e-6


def test_long_texts_give_the_same_strings():
    texts = ["short", "a longer text than the others " * 3, None, "x" * 21, "end"]
    whole, cut = (list(context_model.strings(texts, 5, n)) for n in (1000, 20))
    assert len(whole) == 1 and len(cut) > 6
    assert np.concatenate([c for _, c, _ in cut]).tolist() == whole[0][1].tolist()
    sizes = Counter()
    for first, _, ends in cut:
        for i, n in enumerate(np.diff(ends, prepend=0)):
            sizes[first + i] += int(n)
    assert sizes == {i: len(t or "") + 1 for i, t in enumerate(texts)}


def tree_log_probability(texts, text, depth):
    """Context-tree weighting node by node, as the formulas have it."""
    zeros, ones = Counter(), Counter()

    def decisions(t):
        data = bytes(depth) + (t or "").lower().encode() + b"\0"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth:i][::-1], f"{data[i]:08b}"[:k], f"{data[i]:08b}"[k] == "1"

    for t in texts:
        for context, so_far, one in decisions(t):
            for d in range(depth + 1):
                (ones if one else zeros)[context[:d], so_far] += 1

    def estimate(node):
        a, b = zeros[node], ones[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    children = {}
    for context, so_far in zeros.keys() | ones.keys():
        if context:
            children.setdefault((context[:-1], so_far), []).append((context, so_far))

    @functools.cache
    def weighted(node):
        if len(node[0]) == depth:
            return estimate(node)
        return np.logaddexp(estimate(node), sum(map(weighted, children[node]))) - math.log(2)

    total = 0.0
    for context, so_far, one in decisions(text):
        p, left = 0.0, 1.0
        for d in range(depth + 1):
            node = context[:d], so_far
            if not zeros[node] + ones[node]:
                break
            own = 1.0 if d == depth else math.exp(estimate(node) - math.log(2) - weighted(node))
            p += left * own * (ones[node] + 0.5) / (zeros[node] + ones[node] + 1)
            left *= 1 - own
        p += left / 2
        total += math.log10(p if one else 1 - p)
    return total


def test_context_model_equals_the_formulas(spark):
    texts = ["abracadabra, abracadabra", "the cat sat on the mat", "The bat sat", None, "é"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*texts, "a new text on the mat"])], SCHEMA)
    for depth in (3, 5):
        model = context_model.train_model(docs.filter("doc_id < 5").select("text"), depth=depth, part_strings=20)
        for block_contexts in (1 << 23, 500):
            got = context_model.score_texts(docs, model, block_contexts=block_contexts).collect()
            for r in got:
                text = [*texts, "a new text on the mat"][r["doc_id"]]
                want = tree_log_probability(texts, text, depth)
                assert abs(r["log10_probability"] - want) < 0.002 * len((text or "") + " ")


def test_word_scores(spark):
    texts = ["a b A", "b\tc", None, "", "d d d"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], SCHEMA)
    counts = Counter(w for t in texts[:3] for w in [*(t or "").lower().split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for block_words in (8_000_000, 1):
        got = {r["doc_id"]: r for r in word_model.score_by_words(docs, docs.filter("doc_id < 3"),
                                                                 block_words=block_words).collect()}
        for i, t in enumerate(texts):
            tokens = [*(t or "").lower().split(), None]
            want = sum(math.log10((counts[w] + 1) / total) for w in tokens)
            assert abs(got[i]["base_score"] - want) < 1e-9
            assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
            assert got[i]["train_tokens"] == sum(counts.values())
