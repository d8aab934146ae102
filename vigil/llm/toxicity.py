"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text.

Only positive marks are trusted: a document that nobody marked may still be
toxic.  The classifier is logistic regression on the words of a text and
their first letters, trained with the non-negative positive-unlabelled risk:

    prior * loss(toxic examples as 1)
    + max(0, loss(unlabelled as 0) - prior * loss(toxic examples as 0))

so unlabelled texts count as clean except for the share that the class prior
says is toxic.  When the second term turns negative, the step undoes it
instead, which keeps a flexible model from memorizing the examples.

Training uses a bounded sample (``max_examples`` labelled rows, chosen by id
hash); scoring reads every whole text where it lies, with no shuffle.

Defined results: a null or empty text gets the score of a text without known
words; a null mark counts as unlabelled; repeated rows get equal scores; with
no toxic example the score is the prior everywhere; an empty table stays empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: The first letters of a longer word are a feature too: they carry over to unseen endings.
STEM = 4


def text_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and word beginnings marked by a hyphen."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def train_classifier(examples: list[np.ndarray], toxic: np.ndarray, n_features: int, prior: float,
                     steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias.  ``examples`` are the feature numbers of each text; those marked
    ``toxic`` are the confirmed ones, and all of them together stand for unlabelled text."""
    n = len(examples)
    w, bias = np.zeros(n_features), float(np.log(prior / (1 - prior)))
    if not toxic.any():
        return w, bias
    row, col = np.repeat(np.arange(n), [len(e) for e in examples]), np.concatenate(examples).astype("i8")
    unlabelled, confirmed = np.full(n, 1 / n), toxic / toxic.sum()
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for t in range(1, steps + 1):
        z = np.bincount(row, weights=w[col], minlength=n) + bias
        s = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)  # loss of calling a text clean
        clean_risk = unlabelled @ as_clean - prior * (confirmed @ as_clean)
        clean_slope = (unlabelled - prior * confirmed) * s
        slope = clean_slope - prior * confirmed * (1 - s) if clean_risk >= 0 else -clean_slope
        g = np.append(np.bincount(col, weights=slope[row], minlength=n_features) + decay * w, slope.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        move = rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_examples: int = 20_000,
                 max_features: int = 3_000, least_surprise: float = 3.0, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[dict[str, float], float]:
    """Feature weights and bias, from at most ``max_examples`` rows of ``labels`` (id and
    ``toxic``, 1 if confirmed) and their texts in ``docs``.

    ``prior`` is the share of toxic texts; without it, the share of confirmed ones is taken.
    Features are those whose share among the toxic examples surely differs from their
    share in all texts: by ``least_surprise`` standard deviations, the ``max_features``
    surest at most.  Only those reach the driver.
    """
    sample = (labels.select(id_col, (F.coalesce(F.col("toxic"), F.lit(0)) == 1).alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_examples))

    def features(batches):
        for b in batches:
            found = [sorted(text_features(t)) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.string())), b.column(2)],
                                             ["id", "features", "toxic"])

    examples = materialize(docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
                           .select(F.col(id_col).cast("long").alias("id"), text_col, "toxic")
                           .mapInArrow(features, "id long, features array<string>, toxic boolean"))
    n, p = examples.agg(F.count("*"), F.count_if("toxic")).first()
    prior = min(max(p / max(n, 1) if prior is None else prior, 1e-4), 1 - 1e-4)
    expected = F.col("n") * p / max(n, 1)
    surprise = F.abs(F.col("hits") - expected) / F.sqrt(expected + 1)
    chosen = (examples.select(F.explode("features").alias("feature"), "toxic")
              .groupBy("feature").agg(F.count("*").alias("n"), F.count_if("toxic").alias("hits"))
              .filter(surprise >= least_surprise).orderBy(surprise.desc(), "feature").limit(max_features))
    number = {r["feature"]: i for i, r in enumerate(chosen.collect())}

    def numbered(batches):
        for b in batches:
            found = [[number[f] for f in t if f in number] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(pa.int32())), b.column(2)],
                                             ["id", "features", "toxic"])

    rows = examples.mapInArrow(numbered, "id long, features array<int>, toxic boolean").orderBy("id").toArrow()
    w, bias = train_classifier([np.array(f, "i8") for f in rows["features"].to_pylist()],
                               np.array(rows["toxic"].to_pylist(), bool), len(number), prior)
    return {f: float(w[i]) for f, i in number.items()}, bias


def scores(texts: Iterable[str | None], weights: dict[str, float], bias: float) -> np.ndarray:
    """Score (0 to 1) of each text."""
    z = [bias + sum(weights[f] for f in sorted(text_features(t) & weights.keys())) for t in texts]
    return 1 / (1 + np.exp(-np.array(z, "f8")))


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every row."""
    def score(batches):
        for b in batches:
            found = scores(b.column(1).to_pylist(), weights, bias)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found)], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def drop_toxic(docs: DataFrame, weights: dict[str, float], bias: float, threshold: float,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, filtered where they lie."""
    at = docs.columns.index(text_col)

    def clean(batches):
        for b in batches:
            yield b.filter(pa.array(scores(b.column(at).to_pylist(), weights, bias) < threshold))

    return docs.mapInArrow(clean, docs.schema)
