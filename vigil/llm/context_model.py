"""Language-model scoring by context-tree weighting over bytes.

A byte is eight binary decisions.  Each decision has one context per depth: the bits of the
byte so far and the last 0, 1, ... ``depth`` bytes.  Every context predicts with the
Krichevsky-Trofimov estimate of its counts, and the context-tree weights mix the
depths: a context that explains its own data better than its longer contexts do gets
more weight.

1. Tasks count (context, byte) strings; Spark adds them up over the whole corpus.
2. Contexts are split by their last three bytes.  Each part weighs its subtrees from the
   leaves up and sends one row per two-byte context; those are weighed together.
3. From the top down, each context's mixed prediction follows.  Predictions for up to two
   bytes are a table that fits in memory.  Those of longer contexts grow with the corpus:
   they are sent to all executors in blocks of a fixed size, one pass over the texts each,
   and every position of a text belongs to one block.  No context is left out.
4. Texts are scored where they lie; each distinct string of a batch is looked up once.

Defined results: bytes A-Z are lower-cased; the end of a text is coded as a zero byte; a null
text is empty and costs its end alone; repeated rows count each time in training; rows that
repeat an id give one result; with an empty training table every decision has probability
one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.shingles import scramble
from vigil.session import materialize

_CHUNK = 1 << 20
_AREAS = 1 << 20
#: Log-odds are stored in units of 1/1000.
_ODDS = 1000.0


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x >= 0.5``: Stirling's series after eight steps up."""
    steps = np.log(x)
    for i in range(1, 8):
        steps = steps + np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - steps


def string_codes(stream: bytes, depth: int) -> np.ndarray:
    """A code for every byte after the first ``depth``: the last byte before it first, then the earlier ones, then
    the byte itself."""
    data = np.frombuffer(stream, "u1").astype("u8")
    n = len(data) - depth
    code = data[depth:].copy()
    for back in range(1, depth + 1):
        code |= data[depth - back:depth - back + n] << np.uint64(8 * (depth + 1 - back))
    return code


def strings(texts: list[str | None], depth: int, at_once: int = _CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, string codes, end of each text in them)`` for stretches of about ``at_once`` bytes.

    A longer text comes alone, in several stretches.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate([*texts, None]):
        data = (text or "").encode().lower()
        if held and (i == len(texts) or size + len(data) > at_once):
            code = string_codes(bytes(depth) + bytes(depth).join([*held, b""]), depth)
            lengths = np.array([len(h) for h in held])
            stops = np.cumsum(lengths + depth)
            counted = np.ones(len(code) + 1, bool)
            for pad in range(1, depth):  # of the zero bytes between texts, the first ends a text
                counted[stops - pad] = False
            yield first, code[counted[:-1]], np.cumsum(lengths + 1)
            first, size, held = i, 0, []
        if len(data) > at_once:
            data = bytes(depth) + data + b"\0"
            for at in range(depth, len(data), at_once):
                piece = data[at - depth:at + at_once]
                yield i, string_codes(piece, depth), np.array([len(piece) - depth])
            first = i + 1
        else:
            held.append(data)
            size += len(data) + depth


def count_strings(texts: DataFrame, depth: int) -> DataFrame:
    """``code`` and ``n`` of every string in the corpus."""
    def count(batches):
        codes, counts, waiting = np.zeros(0, "u8"), np.zeros(0, "i8"), []
        for b in batches:
            waiting += [np.unique(c, return_counts=True) for _, c, _ in strings(b.column(0).to_pylist(), depth)]
            if sum(len(c) for c, _ in waiting) > _CHUNK:
                codes, counts, waiting = *add_up([(codes, counts), *waiting]), []
            if len(codes) > _CHUNK:  # Spark adds up what a task sends in parts
                yield from in_batches(codes, counts)
                codes, counts = codes[:0], counts[:0]
        yield from in_batches(*add_up([(codes, counts), *waiting]))

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def in_batches(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(codes), 1 << 18):
        yield pa.RecordBatch.from_arrays([pa.array(codes[at:at + (1 << 18)].view("i8")),
                                          pa.array(counts[at:at + (1 << 18)])], ["code", "n"])


def add_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = (np.concatenate([c[i] for c in counted]) for i in (0, 1))
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Level(NamedTuple):
    """The decisions of one depth.  A key is the byte's bits so far, led by a 1, then the context."""
    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    estimate: np.ndarray  # log-probability of the counts by the estimator
    weighted: np.ndarray  # and by the weighted tree below


def weigh(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
    """Merge sorted equal keys.  ``below`` is the log-probability by longer contexts, if there are any."""
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
    zeros, ones = np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
    estimate = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    weighted = estimate if below is None else np.logaddexp(estimate, np.add.reduceat(below, first)) - np.log(2)
    return Level(key[first], zeros, ones, estimate, weighted)


def climb(level: Level, steps: int) -> list[Level]:
    """``level`` and those of ``steps`` shorter contexts."""
    out = [level]
    for _ in range(steps):
        last = out[-1]
        out.append(weigh(last.key >> np.uint64(8), last.zeros, last.ones, last.weighted))
    return out


def subtrees(codes: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """Levels ``depth`` to 3 of the given strings."""
    context, byte = codes >> np.uint64(8), codes & np.uint64(255)
    keys, bits = [], []
    for k in range(8):
        so_far = (np.uint64(256) | byte) >> np.uint64(8 - k)
        keys.append(so_far << np.uint64(8 * depth) | context)
        bits.append((byte >> np.uint64(7 - k)) & np.uint64(1))
    key, one, n = np.concatenate(keys), np.concatenate(bits).astype("f8"), np.tile(counts, 8).astype("f8")
    order = np.argsort(key, kind="stable")
    key, one, n = key[order], one[order], n[order]
    return climb(weigh(key, n * (1 - one), n * one, None), depth - 3)


def descend(levels: list[Level], sure: np.ndarray, left: np.ndarray, leaves: bool) -> Iterator[tuple]:
    """``(level, sure, left)`` from the shortest context on: the probability of a 1 mixed so far,
    and the weight that longer contexts still have.  ``sure`` and ``left`` start with the
    values of each first-level decision's shorter context."""
    for i, level in reversed(list(enumerate(levels))):
        own = np.ones(len(level.key)) if leaves and not i else np.exp(level.estimate - np.log(2) - level.weighted)
        sure = sure + left * own * (level.ones + 0.5) / (level.zeros + level.ones + 1)
        left = left * (1 - own)
        yield level, sure, left
        if i:
            up = np.searchsorted(level.key, levels[i - 1].key >> np.uint64(8))
            sure, left = sure[up], left[up]


def log_odds(sure: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Of a 1, when no longer context is known: its weight then goes half to each bit."""
    p = np.clip(sure + left / 2, 1e-12, 1 - 1e-12)
    return np.clip(np.round(_ODDS * np.log(p / (1 - p))), -32_000, 32_000).astype("i2")


class ContextModel(NamedTuple):
    """Log-odds of a 1 for every decision."""
    depth: int
    short: np.ndarray  # by the byte's bits so far and two bytes of context
    long: DataFrame  # area and entry of longer contexts: 48 bits of hash, 16 of log-odds
    contexts: int  # how many there are of those


class Block(NamedTuple):
    """Longer contexts of some areas: those with the same first bits of their hash lie together."""
    starts: np.ndarray
    cells: np.ndarray  # 16 bits of the hash to tell contexts apart, and the log-odds

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which contexts the block has, and their log-odds."""
        found, odds = np.zeros(len(hashes), bool), np.zeros(len(hashes), "i2")
        bits = (len(self.starts) - 1).bit_length() - 1
        slot = (hashes >> np.uint64(64 - bits)).astype("i8")
        check = (hashes >> np.uint64(48 - bits) & np.uint64(65_535)).astype("u4")
        at, end = self.starts[slot], self.starts[slot + 1]
        rest = np.flatnonzero(at < end)
        while len(rest):
            cell = self.cells[at[rest]]
            hit = cell >> 16 == check[rest]
            found[rest[hit]], odds[rest[hit]] = True, (cell[hit] & 65_535).astype("u2").view("i2")
            rest = rest[~hit]
            at[rest] += 1
            rest = rest[at[rest] < end[rest]]
        return found, odds


def hash_contexts(key: np.ndarray, depth: int) -> np.ndarray:
    return scramble(key * np.uint64(16) + np.uint64(depth))


def area_of(last_bytes: np.ndarray) -> np.ndarray:
    """The area of a context, from its last three bytes."""
    return (scramble(last_bytes) % np.uint64(_AREAS)).astype("i4")


def make_block(entries: np.ndarray) -> Block:
    """A block of up to 2**31 entries."""
    entries = np.sort(entries)
    bits = min(32, max(1, len(entries).bit_length()))
    starts = np.searchsorted(entries, np.arange(1 << bits, dtype="u8") << np.uint64(64 - bits)).astype("i4")
    cells = (entries >> np.uint64(48 - bits)).astype("u4") << 16
    cells |= entries.astype("u2")
    return Block(np.append(starts, np.int32(len(entries))), cells)


def weigh_short(top: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(log-odds by up to two bytes of context, decisions with two, their sure, their left)``."""
    short = np.zeros((256, 256, 256), "i2")
    if not len(top):
        return short.ravel(), *(np.zeros(0, t) for t in ("u8", "f8", "f8"))
    key, zeros, ones, below = (c.to_numpy() for c in top.columns)
    levels = climb(weigh(key.view("u8"), zeros, ones, below), 2)
    n = len(levels[-1].key)
    for depth, (level, sure, left) in enumerate(descend(levels, np.zeros(n), np.ones(n), False)):
        short.reshape(256 ** (depth + 1), -1)[level.key.astype("i8")] = log_odds(sure, left)[:, None]
    return short.ravel(), level.key, sure, left


def train_model(texts: DataFrame, depth: int = 5, part_strings: int = 100_000) -> ContextModel:
    """Learn from the first column of ``texts``, with contexts of 3 to 6 bytes.  A task weighs about
    ``part_strings`` strings."""
    grams = materialize(count_strings(texts, depth))
    parts = grams.repartition(max(1, math.ceil(grams.count() / part_strings)), F.shiftright("code", 8 * (depth - 2)))

    def read(batches) -> list[Level]:
        found = [b for b in batches if len(b)]
        if not found:
            return []
        table = pa.Table.from_batches(found)
        return subtrees(table["code"].to_numpy().view("u8"), table["n"].to_numpy(), depth)

    def weigh_part(batches):
        for last in read(batches)[-1:]:
            yield pa.RecordBatch.from_arrays(
                [pa.array((last.key >> np.uint64(8)).view("i8")), *map(pa.array, (last.zeros, last.ones, last.weighted))],
                ["key", "zeros", "ones", "below"])

    short, above, sure, left = weigh_short(
        parts.mapInArrow(weigh_part, "key long, zeros double, ones double, below double")
        .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).orderBy("key").toArrow())

    def predict_part(batches):
        levels = read(batches)
        if not levels:
            return
        up = np.searchsorted(above, levels[-1].key >> np.uint64(8))
        for i, (level, s, r) in enumerate(descend(levels, sure[up], left[up], True)):
            area = area_of(level.key >> np.uint64(8 * i) & np.uint64(0xFFFFFF))
            entry = hash_contexts(level.key, i + 3) & ~np.uint64(65_535) | log_odds(s, r).view("u2")
            yield from pa.table({"area": area, "entry": entry.view("i8")}).to_batches(1 << 18)

    long = materialize(parts.mapInArrow(predict_part, "area int, entry long"))
    return ContextModel(depth, short, long, long.count())


def code_lengths(codes: np.ndarray, depth: int, short: np.ndarray, block: Block) -> np.ndarray:
    """Natural logarithm of the probability of each string's last byte."""
    context, byte, total = codes >> np.uint64(8), codes & np.uint64(255), np.zeros(len(codes))
    for k in range(8):
        so_far = (np.uint64(256) | byte) >> np.uint64(8 - k)
        odds = short[(so_far << np.uint64(16) | context >> np.uint64(8 * (depth - 2))).astype("i8")]
        open_ = np.arange(len(codes))
        for d in range(depth, 2, -1):
            key = so_far[open_] << np.uint64(8 * d) | context[open_] >> np.uint64(8 * (depth - d))
            known, value = block.find(hash_contexts(key, d))
            odds[open_[known]] = value[known]
            open_ = open_[~known]
        one = (byte >> np.uint64(7 - k)) & np.uint64(1) > 0
        total -= np.logaddexp(0, np.where(one, -odds, odds) / _ODDS)
    return total


def score_block(docs: DataFrame, model: ContextModel, number: int, blocks: int) -> DataFrame:
    """``id``, ``size`` and the ``logs`` that one block of contexts adds to each text."""
    entries = model.long.filter(F.pmod("area", F.lit(blocks)) == number).select("entry").toArrow()["entry"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast((model.short, *make_block(entries.view("u8"))))
    depth = model.depth

    def score(batches):
        short, *block = shared.value
        for b in batches:
            logs, sizes = np.zeros(len(b)), np.zeros(len(b), "i8")
            for first, codes, ends in strings(b.column(1).to_pylist(), depth):
                mine = area_of(codes >> np.uint64(8 * (depth - 2))) % blocks == number
                distinct, place = np.unique(codes[mine], return_inverse=True)
                values = np.zeros(len(codes))
                values[mine] = code_lengths(distinct, depth, short, Block(*block))[place]
                starts = np.append(0, ends[:-1])
                logs[first:first + len(ends)] += np.add.reduceat(values, starts)
                sizes[first:first + len(ends)] += ends - starts
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes), pa.array(logs)], ["id", "size", "logs"])

    kind = docs.schema["id"].dataType.simpleString()
    scored = materialize(docs.mapInArrow(score, f"id {kind}, size long, logs double").dropDuplicates(["id"]))
    shared.destroy()  # one block at a time is held in memory
    return scored


def score_texts(docs: DataFrame, model: ContextModel, id_col: str = "doc_id", text_col: str = "text",
                block_contexts: int = 1 << 23) -> DataFrame:
    """``id_col``, ``log10_probability`` of the lower-cased text, and ``bits_per_byte`` (its end counts as one byte).

    Contexts are looked up in blocks of about ``block_contexts``."""
    blocks = max(1, math.ceil(model.contexts / block_contexts))
    texts = docs.select(F.col(id_col).alias("id"), text_col)
    scored = reduce(DataFrame.unionByName, [score_block(texts, model, i, blocks) for i in range(blocks)])
    logs = F.sum("logs")
    return scored.groupBy(F.col("id").alias(id_col)).agg(
        (logs / math.log(10)).alias("log10_probability"), (-logs / math.log(2) / F.max("size")).alias("bits_per_byte"))
