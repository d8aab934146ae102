"""The corpus pipeline's stages, one after another, on a small corpus with copies and odd rows."""

import os
import random

import pytest

import corpus_pipeline
from vigil.session import materialize

#: Made up for the test: edited copies of one text and of another, exact copies, and texts without words.
WORDS = [f"word{i}" for i in range(300)]
LONG = random.Random(3).choices(WORDS, k=200)
ODD = [" ".join(LONG), " ".join(LONG), " ".join([*LONG[:-1], "edited"]), " ".join(["edited", *LONG[1:]]), None, None, "", "one", "one"]
FIRST_ODD = 10**9


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """Each stage's input and result, by the stage's name."""
    data_dir = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    added = [tuple({"doc_id": FIRST_ODD + i, "text": t}.get(c) for c in docs.columns) for i, t in enumerate(ODD)]
    docs, found = docs.unionByName(spark.createDataFrame(added, docs.schema)), {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        found[name] = docs, result
        docs = result
    return found


def ids(df) -> list[int]:
    return [r[0] for r in df.select("doc_id").collect()]


def test_stages_before_packing_return_documents(stages):
    for name, (docs, result) in stages.items():
        if name != "packing":
            assert result.columns == docs.columns
            assert 0 < len(set(ids(result))) and set(ids(result)) <= set(ids(docs))


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root, stages):
    docs, kept = stages["toxicity"]
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    toxic = {r["doc_id"] for r in labels.collect() if r["toxic"] == 1} & set(ids(docs))
    clean = {r["doc_id"] for r in labels.collect() if r["toxic"] == 0} & set(ids(docs))
    assert len(toxic - set(ids(kept))) > 0.6 * len(toxic)
    assert len(clean & set(ids(kept))) > 0.95 * len(clean)


def test_one_of_equal_texts_stays(stages):
    docs, kept = stages["exact dedup"]
    texts = [r["text"] or "" for r in kept.select("text").collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {r["text"] or "" for r in docs.select("text").collect()}


def test_one_of_near_copies_stays(stages):
    before, after = (set(ids(df)) for df in stages["near dedup"])
    edited = {FIRST_ODD + i for i in range(4)}
    assert len(edited & before) == 3 and len(edited & after) == 1


def test_packing_holds_all_tokens_of_the_mix(stages):
    docs, pieces = stages["packing"]
    assert set(ids(pieces)) == set(ids(docs))
    assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
