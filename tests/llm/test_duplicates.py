"""Near-duplicates and repeated passages against brute force, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from vigil.llm import embedding_dedup, near_dedup, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, id string"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words, with edited copies, shared passages, and odd texts."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(r.choices(words, k=70))
    texts = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(n)]
    for i in range(0, n, 3):
        copy = texts[r.randrange(n)].split()
        copy[r.randrange(len(copy))] = "Edited"
        texts[i] = " ".join(copy)
    texts[5], texts[11] = f"x {passage} y", f"{passage}\t{passage}  z"
    return [*texts, None, "", " \n ", "one two", "One  two", "a " * 3000, "ab" * 700, "é" * 900, texts[7], texts[7]]


def components(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("group_shingles", [4_000_000, 300])
def test_near_duplicates(spark, group_shingles):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = components(links, list(range(len(texts))))
    got = near_dedup.near_duplicates(docs, group_shingles=group_shingles).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in enumerate(sets)}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, c in want.items() if i == c}


@pytest.mark.parametrize("frequent_from", [2_000, 3])
def test_repeated_passages(spark, frequent_from):
    texts = made_up_texts(2)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_passages(docs, frequent_from=frequent_from).collect()}
    seen = set()
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert got[i]["kept_text"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def test_repeated_strings(spark):
    texts = [(t or "").encode() for t in made_up_texts(3)]
    docs = spark.createDataFrame([(i, t.decode() or None, "other") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in suffix_dedup.drop_repeated_strings(docs, length=100, parts=3).collect()}
    seen = Counter(t[k:k + 100] for t in texts for k in range(len(t) - 99))
    for i, t in enumerate(texts):
        gone = bytearray(len(t))
        for k in range(len(t) - 99):
            if seen[t[k:k + 100]] > 1:
                gone[k:k + 100] = b"\1" * 100
        assert bytes(got[i]["kept"]) == bytes(c for c, g in zip(t, gone, strict=True) if not g)
        assert got[i]["n_removed"] == sum(gone)
        assert got[i]["n_spans"] == len([s for s in bytes(gone).split(b"\0") if s])


def test_passages_around_the_length_of_a_string(spark):
    """Passages of 50 to 120 words, each in two texts: those of 400 bytes or more go, shorter ones stay."""
    r = random.Random(9)

    def some(n: int) -> str:
        return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))

    passages = [some(n) for n in range(50, 121, 5)]
    # The digits beside a passage differ, so that no neighbouring letter is shared by chance.
    docs = [(2 * i + k, f"{some(80)} {k} {p} {k} {some(60)}", None) for i, p in enumerate(passages) for k in (0, 1)]
    got = {r["doc_id"]: r for r in suffix_dedup.drop_repeated_strings(spark.createDataFrame(docs, SCHEMA)).collect()}
    for i, p in enumerate(passages):
        shared = len(f" {p} ")
        assert [got[2 * i + k]["n_removed"] for k in (0, 1)] == [shared if shared >= 400 else 0] * 2
    assert {len(p) >= 400 for p in passages} == {False, True}


def test_merge_never_needs_known_prefixes():
    r = random.Random(4)
    runs = [sorted(bytes(r.choices(b"ab", k=r.randint(1, 12))) for _ in range(r.randint(0, 30))) for _ in range(7)]

    def coded(run):
        last = b""
        for s in run:
            shared = suffix_dedup.common_prefix(last, s)
            yield shared, s[shared:], ()
            last = s

    merged = list(suffix_dedup.merge_runs([coded(run) for run in runs]))
    assert [m[1] for m in merged] == sorted(s for run in runs for s in run)
    assert all(b[0] == suffix_dedup.common_prefix(a[1], b[1]) for a, b in zip(merged, merged[1:]))


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(5)
    base = r.standard_normal((150, 16))
    near = base[:40] + 0.05 * r.standard_normal((40, 16))
    rows = [v.tolist() for v in np.concatenate([base, near, base[:5] * 3])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*rows, *odd])],
                                  "vec_id long, embedding array<float>, component int")
    unit = np.array(rows, "f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = components([(int(a), int(b)) for a, b in np.argwhere(linked)], list(range(len(rows) + len(odd))))
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    assert {x["vec_id"]: x["component_id"] for x in got} == want
    assert [x["n_links"] for x in sorted(got)] == [*linked.sum(axis=1).tolist(), *[0] * len(odd)]


def test_groups_of_copies_link_with_each_other(spark):
    """Each group has more members than a neighbour list holds, so its lists are full of its own."""
    r = np.random.default_rng(6)
    base, side = np.linalg.qr(r.standard_normal((16, 4)))[0].T.reshape(2, 2, 16)
    other = 0.92 * base + np.sqrt(1 - 0.92 ** 2) * side
    equal = np.repeat([base[0], other[0]], 20, axis=0)
    close = np.repeat([base[1], other[1]], 20, axis=0) + 1e-4 * r.standard_normal((40, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([equal, close]))],
                                  "vec_id long, embedding array<float>")
    got = sorted(embedding_dedup.near_duplicate_vectors(table).collect())
    assert [(x["n_links"], x["component_id"]) for x in got] == [(39, 0)] * 40 + [(39, 40)] * 40
    assert [x["vec_id"] for x in got if x["kept"]] == [0, 40]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(docs).count() == 0
    assert substring_dedup.drop_repeated_passages(docs).count() == 0
    assert suffix_dedup.drop_repeated_strings(docs).count() == 0
    assert embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
