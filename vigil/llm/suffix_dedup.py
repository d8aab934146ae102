"""Removal of long byte strings that occur more than once.

Every byte goes that is covered by a string of ``length`` bytes which also starts
elsewhere, in another document or the same one.

Sorting all suffixes of a corpus would move each byte hundreds of times.  It is enough
to sort one suffix per *anchor*: the piece of half the length with the smallest hash in
a window.  Equal windows have equal anchors at the same place, so they meet when the
suffixes that start at anchors are sorted:

1. anchors that occur once in the corpus are dismissed (``repeats``);
2. each task sorts the suffixes at its other anchors and sends them front-coded: the
   length of the prefix shared with the suffix before, and the rest;
3. a loser tree merges the runs.  It knows how much each head shares with the last
   suffix written, so a known common prefix is never compared again, and the merged
   run comes out with its common-prefix lengths;
4. from these lengths, and the same for the text left of the anchors, follows which
   windows around an anchor occur twice.

Defined results: a null text is empty; texts shorter than ``length`` stay whole; copies,
repeated rows included, are removed entirely when long enough; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.repeats import in_filter, repeated_filter, sliding_least
from vigil.llm.shingles import piece_hashes

#: Long texts are searched in stretches of this many windows; places within one fit 24 bits.
_STRETCH = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_RUN = ("part int, shared array<int>, rest array<binary>, left array<binary>, id array<long>, "
        "at array<long>, known array<boolean>")


def find_anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hashes, their places, and the first and last window start each one serves."""
    piece = length // 2
    for at in range(0, len(text) - length + 1, _STRETCH):
        pieces = piece_hashes(text[at:at + _STRETCH + length - 1], piece)
        keys = (pieces & ~_PLACE) | np.arange(len(pieces), dtype="u8")
        place = (sliding_least(keys, length - piece + 1) & _PLACE).astype("i8")
        first = np.flatnonzero(np.diff(place, prepend=-1))
        yield pieces[place[first]], at + place[first], at + first, at + np.append(first[1:], len(place)) - 1


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of which ``known`` bytes are known already."""
    n = min(len(a), len(b))
    x = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (x.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted front-coded runs of ``(shared, rest, payload)`` into ``(shared, suffix, payload)``.

    The loser tree keeps, for each head, the prefix it shares with the last suffix written.  Of
    two heads, the one that shares more is smaller; only when both share the same are
    bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    last: list[bytes] = [b""] * size

    def head(run: int) -> tuple[int, bytes, tuple, int] | None:
        found = next(runs[run], None) if run < len(runs) else None
        if found is None:
            return None
        shared, rest, payload = found
        last[run] = last[run][:shared] + rest
        return shared, last[run], payload, run

    def play(a, b):
        """Winner and loser; the loser's shared prefix is then that with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        same = common_prefix(a[1], b[1], a[0])
        if a[1][same:same + 1] <= b[1][same:same + 1]:
            return a, (same, *b[1:])
        return b, (same, *a[1:])

    losers: list = [None] * size

    def build(node: int):
        if node >= size:
            return head(node - size)
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while winner is not None:
        yield winner[:3]
        node = (winner[3] + size) >> 1
        winner = head(winner[3])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def repeated_spans(shared: list[int], rights: list[bytes], lefts: list[bytes],
                   length: int) -> Iterator[tuple[int, int, int]]:
    """``(member, before, after)``: bytes before and after a member's anchor that repeated windows cover.

    Members have equal anchors and are sorted by the text from the anchor on; ``shared`` are their
    common prefixes.  A window starts ``t`` bytes before the anchor; two are equal if both the
    last ``t`` bytes on the left and the first ``length - t`` on the right are.
    """
    m = len(rights)
    if all(r == rights[0] for r in rights) and all(x == lefts[0] for x in lefts):
        yield from ((i, len(lefts[0]), len(rights[0])) for i in range(m))
        return
    right_size, left_size = np.array([len(r) for r in rights]), np.array([len(x) for x in lefts])
    mirrored = [x[::-1] for x in lefts]
    order = sorted(range(m), key=mirrored.__getitem__)
    left_shared = np.array([0, *(common_prefix(mirrored[i], mirrored[j]) for i, j in zip(order, order[1:]))])
    right_shared, place = np.array([0, *shared[1:]]), np.argsort(order)
    most, least = np.full(m, -1), np.full(m, length)
    step = max(1, (1 << 21) // m)
    for first in range(0, int(left_size.max()) + 1, step):
        t = np.arange(first, min(first + step, int(left_size.max()) + 1))
        same = (right_shared[:, None] < length - t).cumsum(0) * (m + 1) + (left_shared[:, None] < t).cumsum(0)[place]
        real = (left_size[:, None] >= t) & (right_size[:, None] >= length - t)
        same = np.where(real, same, -1 - np.arange(m)[:, None])
        rank = np.argsort(same, axis=0, kind="stable")
        equal = np.diff(np.take_along_axis(same, rank, 0), axis=0) == 0
        twice = np.zeros(same.shape, bool)
        gap = np.zeros((1, len(t)), bool)
        np.put_along_axis(twice, rank, np.concatenate([gap, equal]) | np.concatenate([equal, gap]), 0)
        most = np.maximum(most, np.where(twice, t, -1).max(1))
        least = np.minimum(least, np.where(twice, t, length).min(1))
    yield from ((i, int(most[i]), int(length - least[i])) for i in np.flatnonzero(most >= 0).tolist())


def anchor_counts(texts: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``n``, its number of places, for each batch of texts."""
    def count(batches):
        for b in batches:
            found = [a[0] for t in b.column(1).to_pylist() for a in find_anchors((t or "").encode(), length)]
            values, n = np.unique(np.concatenate([np.zeros(0, "u8"), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view("i8")), pa.array(n.astype("i8"))], ["anchor", "n"])

    return texts.mapInArrow(count, "anchor long, n long")


def sorted_runs(texts: DataFrame, length: int, bitmap, parts: int) -> DataFrame:
    """One front-coded run per task and part.  Suffixes that stand in the task twice are sent
    once; the others are known repeats and come as places alone, in a run without suffixes."""
    def sort(batches):
        suffixes: dict[tuple[int, bytes, bytes], list] = {}
        again: list[tuple[int, int, int]] = []
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                text = (text or "").encode()
                for anchors, places, firsts, lasts in find_anchors(text, length):
                    some = in_filter(anchors, bitmap.value)
                    for part, at, lo, hi in zip((anchors[some] % np.uint64(parts)).tolist(), places[some].tolist(),
                                                firsts[some].tolist(), lasts[some].tolist(), strict=True):
                        key = part, text[at:hi + length], text[lo:at]
                        if key in suffixes:
                            suffixes[key][2] = True
                            again.append((doc, lo, hi + length))
                        else:
                            suffixes[key] = [doc, at, False]
        runs: dict[int, list] = {}
        previous, in_part = b"", -1
        for (part, right, left), (doc, at, known) in sorted(suffixes.items(), key=lambda x: x[0]):
            shared = common_prefix(previous, right) if part == in_part else 0
            runs.setdefault(part, []).append((shared, right[shared:], left, doc, at, known))
            previous, in_part = right, part
        suffixes.clear()
        if again:
            doc, lo, hi = zip(*again, strict=True)
            yield to_run(doc[0] % parts, [lo, [], [], doc, hi, []])
        for part in list(runs):
            yield to_run(part, list(zip(*runs.pop(part), strict=True)))

    return texts.mapInArrow(sort, _RUN)


def to_run(part: int, columns: list) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *(pa.array([list(c)], pa.list_(k)) for c, k in zip(columns, kinds, strict=True))],
        ["part", "shared", "rest", "left", "id", "at", "known"])


def find_repeats(runs: pa.Table, length: int) -> Iterator[tuple[int, int, int]]:
    """``(id, start, end)`` of the bytes that repeated windows cover, from all runs of one part."""
    def read(row: dict) -> Iterator[tuple[int, bytes, tuple]]:
        for shared, rest, *payload in zip(row["shared"], row["rest"], row["left"], row["id"], row["at"], row["known"],
                                          strict=True):
            yield shared, rest, tuple(payload)

    def settle(group: list) -> Iterator[tuple[int, int, int]]:
        for _, right, (left, doc, at, known) in group:
            if known:
                yield doc, at - len(left), at + len(right)
        if len(group) > 1:
            for i, before, after in repeated_spans([g[0] for g in group], [g[1] for g in group],
                                                   [g[2][0] for g in group], length):
                yield group[i][2][1], group[i][2][2] - before, group[i][2][2] + after

    group: list = []
    rows = runs.to_pylist()
    for row in rows:
        if not row["rest"]:
            yield from zip(row["id"], row["shared"], row["at"], strict=True)
    for item in merge_runs([read(row) for row in rows if row["rest"]]):
        if item[0] < length // 2 and group:  # another anchor starts
            yield from settle(group)
            group = []
        group.append(item)
    yield from settle(group)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                          parts: int | None = None) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes that stay.

    ``parts`` is the number of merges; by default four for each shuffle partition.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bitmap = spark.sparkContext.broadcast(repeated_filter(anchor_counts(texts, length)))
    runs = sorted_runs(texts, length, bitmap, parts)

    def merge(table: pa.Table) -> pa.Table:
        spans = list(find_repeats(table, length))
        ids, starts, ends = zip(*spans, strict=True) if spans else ((), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                         "end": pa.array(ends, pa.int64())})

    removed = (runs.groupBy("part").applyInArrow(merge, "id long, start long, end long")
               .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def strip(batches):
        for b in batches:
            out = []
            for text, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                text, kept, end, runs, gone = (text or "").encode(), [], 0, 0, 0
                for start, stop in sorted((s["start"], s["end"]) for s in spans or []):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                        end = start
                    gone += max(0, stop - end)
                    end = max(end, stop)
                out.append((len(text), gone, runs, b"".join([*kept, text[end:]])))
            columns = zip(*out, strict=True) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(removed, "id", "left").select("id", "text", "spans")
            .mapInArrow(strip, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
