"""Exact copies, shards and source mixing on small tables, odd rows included."""

import hashlib

from pyspark.sql import functions as F

from vigil.llm import exact_dedup, mixing, sharding

DOCS = "doc_id long, text string, source string, keep_id string"


def test_copies(spark):
    rows = [(5, "a", "x", "own"), (2, "a", None, None), (9, None, "x", None), (4, "", "x", None), (7, "a ", "y", None)]
    docs = spark.createDataFrame(rows, DOCS)
    # lengths clash, so only the comparison of texts tells "a" from other single letters
    for content_hash in (F.md5, lambda t: F.length(t)):
        got = {r["doc_id"]: r for r in exact_dedup.label_copies(docs, content_hash=content_hash).collect()}
        assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == {
            5: (2, 2, False), 2: (2, 2, True), 9: (4, 2, False), 4: (4, 2, True), 7: (7, 1, True)}
        assert got[5]["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    largest = exact_dedup.label_copies(docs, keep="largest").filter("kept").select("doc_id").collect()
    assert sorted(r[0] for r in largest) == [5, 7, 9]
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[:2] for r in kept.collect()) == [(2, "a"), (4, ""), (7, "a ")]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.label_copies(empty).count() == 0
    assert sharding.shard_records(empty, "doc_id", [1.0, 1.0]).count() == 0
    assert mixing.mix_documents(empty, [1], 1.0, 2.0).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(4000).select(F.col("id").alias("key"))
    got = sharding.shard_records(keys, "key", [1.0, 3.0]).toPandas()
    moved = got[got["shard"] != got["grown_shard"]]
    assert set(moved["grown_shard"]) == {2} and 600 < len(moved) < 1000
    assert 2800 < (got["shard"] == 1).sum() < 3200  # three quarters of the weight
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_slots_over_many_blocks(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("g"), F.when(F.col("id") > 5, F.col("id")).alias("key"))
    got = sharding.number_within(rows, "g", "key", rows_per_block=20).toPandas()
    for _, part in got.groupby("g"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_targets_share_by_weight_up_to_the_limit(spark):
    sized = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("c", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sized, [3, 1, 2], 1.0, 2.0).collect()}
    # a stops at 200; the other 1900 words go to b and the null source, which both have weight 1 and 3
    assert got["a"] == 200 and got["c"] == 0
    assert abs(got["b"] + got[None] - 1900) < 1e-6 and abs(got[None] / got["b"] - 3) < 1e-6


def test_mix_comes_close_to_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 40))").alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"), F.lit(1).alias("copies"))
    mixed = mixing.mix_documents(docs, [1, 5], 1.2, 2.0)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    sizes = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [1, 5], 1.2, 2.0).collect()}
    taken = mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert all(abs(r["n"] - targets[r["source"]]) <= 80 for r in taken)
    blocks = mixing.count_copies(sizes.withColumn("doc_id", F.monotonically_increasing_id()),
                                 mixing.source_targets(sizes, [1, 5], 1.2, 2.0), rows_per_block=100)
    for r in blocks.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert abs(r["n"] - targets[r["source"]]) <= 80
