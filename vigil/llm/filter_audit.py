"""What quality filters remove, in every order in which they could be applied.

A document fails some of the filters and is removed by the first of them in line.  With a
matrix of masks (0 where a document fails a filter, else infinity) and a matrix of
positions (where each order puts each filter), the step that removes it is the smallest
sum of its mask and the positions: a matrix product with minimum for sum and plus for
product.  Documents with equal masks share one row, so after counting, the product has at
most 32 rows for each part of the corpus, however large that is.

1. Tasks measure whole texts and send a narrow row each: id, part, mask and text digest.
2. A copy fails the last filter.  Counting all documents and, apart from that, the first
   of each distinct text tells how many copies there are without joining them back.
3. Each part's counts meet all orders in one matrix product.

Defined results: a null text is empty, a null part the empty string; a document without
labels is neither good nor toxic, of several labels the greatest counts; a null id is
smaller than all others, and a repeated row is a copy of itself; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.shingles import word_hashes
from vigil.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = re.compile(rb"[#$%&*|]")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def stretches(text: bytes, at_once: int) -> Iterator[bytes]:
    """``text`` in pieces of about ``at_once`` bytes, cut at white space."""
    at = 0
    while found := _SPACE.search(text, at + at_once):
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def failed_filters(text: str, at_once: int = 1 << 20) -> int:
    """Bit set of the filters that a text fails on its own.

    A: under 200 words; B: under half of the words distinct; C: more than 3 % capitals A-Z;
    D: holds one of ``#$%&*|``.
    """
    data = text.encode()
    words = np.concatenate([h for piece in stretches(data, at_once) for h in word_hashes([piece])])
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(np.unique(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text)) << 2 | (_SYMBOLS.search(data) is not None) << 3)


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``part``, ``mask`` (the filters failed, copies included) and the number of ``documents``, and of
    those labelled ``good`` and ``toxic``.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``; 1 marks a good or toxic document.
    """
    def measure(batches):
        for b in batches:
            texts = [t or "" for t in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())],
                ["id", "part", "mask", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    measured = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text_col)
                .mapInArrow(measure, f"id {kind}, part string, mask int, digest binary"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = materialize(measured.join(marks, "id", "left").na.fill(0, ["good", "toxic"])
                       .withColumn("documents", F.lit(1).cast("long")))
    counts = ["documents", "good", "toxic"]

    def total(of: DataFrame) -> DataFrame:
        return of.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in counts])

    every = total(rows)
    firsts = total(rows.groupBy("digest").agg(F.min(F.struct("id", "part", "mask", *counts)).alias("first"))
                   .select("first.*"))
    copy = F.col("mask").bitwiseOR(COPY).alias("mask")
    return total(firsts.unionByName(every.select("part", copy, *counts))
                 .unionByName(firsts.select("part", copy, *[(-F.col(c)).alias(c) for c in counts])))


def removal_steps(fails: np.ndarray) -> np.ndarray:
    """The step at which each order of the filters removes each row of ``fails``, counted from 0; the
    number of filters if it never does."""
    n = fails.shape[1]
    positions = np.argsort(np.array(list(permutations(range(n)))), axis=1)
    masks = np.where(fails, 0, n)
    return np.minimum((masks[:, None, :] + positions[None, :, :]).min(axis=2), n)


def audit_part(part: str, masks: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Results of every order and step for the documents of one part.

    ``weights`` has a row for each mask: documents, good ones, toxic ones.
    """
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    fails = (masks[:, None] >> np.arange(n) & 1).astype(bool)
    steps = removal_steps(fails)
    place = (np.arange(len(orders)) * (n + 1) + steps).ravel()
    lost = [np.bincount(place, np.repeat(w, len(orders)), len(orders) * (n + 1)).reshape(-1, n + 1)[:, :n].astype("i8")
            for w in weights.T]
    removed, documents = lost[0], weights[:, 0]
    only = np.array([documents[masks == 1 << f].sum() for f in range(n)])
    shares = np.bincount(orders.ravel(), removed.ravel(), n).astype("i8")
    columns = [documents.sum() - removed.cumsum(axis=1), removed, (documents @ fails)[orders] - removed, only[orders],
               lost[1], lost[2], shares[orders]]
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    return pa.table({"part": [part] * orders.size, "filter_order": np.repeat(names, n),
                     "step": np.tile(np.arange(1, n + 1, dtype="i4"), len(orders)),
                     **{c: v.ravel().astype("i8") for c, v in zip(RESULTS, columns, strict=True)}})


def audit_orders(failures: DataFrame) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``, in documents: ``kept`` after the step and ``removed`` by it,
    ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail its filter only), ``good_lost``,
    ``toxic_lost``, and ``shapley``: what its filter removes, summed over all orders.

    ``failures`` comes from :func:`count_failures`."""
    def audit(table: pa.Table) -> pa.Table:
        weights = np.stack([table[c].to_numpy() for c in ("documents", "good", "toxic")], axis=1)
        return audit_part(table["part"][0].as_py(), table["mask"].to_numpy(), weights)

    results = ", ".join(f"{c} long" for c in RESULTS)
    return failures.groupBy("part").applyInArrow(audit, f"part string, filter_order string, step int, {results}")
