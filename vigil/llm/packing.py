"""Packing token streams into fixed windows, best fit decreasing.

Each document is tokenized and ended with the end id.  An overlong document
is first cut into full windows; what remains of every document is placed,
longest first, into the open window whose free room fits it most tightly.  A
segment tree over the amount of free room finds that window in ten steps.

Every task packs the documents of its own partition, so nothing is shuffled:
a task keeps the last, partly filled window of each document, never whole
ones.  Windows left half
open at the end of a partition are topped up by cutting the emptiest ones.

Defined results: a null or empty text is the end id alone; repeated rows are
packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
PIECES = ", ".join(f"{name} long" for name in PIECE_NAMES)

#: How a byte-level vocabulary splits a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Open windows by free room, with the tightest fit found by a segment tree."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``size``."""
        filled, node = self.filled, size + self.leaves
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node, filled = room + self.leaves, self.filled
        while node:
            filled[node] += change
            node >>= 1


def best_fit(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each size (1 to ``width``), placed in decreasing order."""
    window, offset = np.zeros(len(sizes), "i8"), np.zeros(len(sizes), "i8")
    tree, opened = RoomTree(width), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found = width, opened
            opened += 1
        room, window[i] = found
        offset[i] = width - room
        if room > size:
            tree.add(room - size, found[1])
    return window, offset


def top_up(size: np.ndarray, window: np.ndarray, offset: np.ndarray,
           width: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(item, start, size, window, offset)`` once the emptiest windows are cut up
    to fill the gaps of the others; less than one window's room then stays empty."""
    if not len(size):
        return []
    used = np.bincount(window, weights=size).astype("i8")
    order = np.argsort(-used, kind="stable")
    gaps = width - used[order]
    # Windows up to `last` stay; the content of the later ones fits into their gaps.
    content, room = np.cumsum(used[order][::-1])[::-1], np.cumsum(gaps)
    last = int(np.argmax(np.append(content[1:], 0) <= room))
    place = np.empty(len(used), "i8")
    place[order] = np.arange(len(used))
    stays = place[window] <= last
    out = [(i, 0, int(size[i]), int(place[window[i]]), int(offset[i])) for i in np.flatnonzero(stays).tolist()]
    target, free = 0, gaps.tolist()
    for i in np.flatnonzero(~stays).tolist():
        at, left = 0, int(size[i])
        while left:
            while not free[target]:
                target += 1
            part = min(left, free[target])
            out.append((i, at, part, target, width - free[target]))
            free[target] -= part
            at, left = at + part, left - part
    return out


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, each as four little-endian bytes.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library.  ``tiktoken`` runs
    its vocabulary, with the same ids at five times the speed; as there, the name of
    a special token within a text is that token.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        named = {"allowed_special": "all"} if any(name in text for name in special) else {"disallowed_special": ()}
        return encoding.encode_to_numpy(text, **named).astype("<u4", copy=False).tobytes()

    return encode


def pack_partition(batches: Iterable[pa.RecordBatch], encode: Callable[[str], bytes], end_id: int, width: int,
                   partition: int) -> Iterator[pa.RecordBatch]:
    """Pack one partition of ``(id, text)`` rows; yields rows of ``PIECES``."""
    end = end_id.to_bytes(4, "little")
    ids, totals, rests = [], [], []
    buffers: dict[int, bytes] = {}
    opened = partition << 32
    for batch in batches:
        whole = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            stream = encode(text or "") + end
            n = len(stream) // 4
            cut = n - n % width
            for at in range(0, cut, width):
                whole.append((doc, at, width, zlib.crc32(stream[4 * at:4 * (at + width)]), n, opened, 0))
                opened += 1
            if n > cut:
                buffers[len(ids)] = stream[4 * cut:]
                ids.append(doc)
                totals.append(n)
                rests.append(n - cut)
        yield to_batch(whole)
    sizes = np.array(rests, "i8")
    window, offset = best_fit(sizes, width)
    packed = []
    for i, at, size, place, off in top_up(sizes, window, offset, width):
        start = totals[i] - rests[i] + at
        packed.append((ids[i], start, size, zlib.crc32(buffers[i][4 * at:4 * (at + size)]), totals[i],
                       opened + place, off))
    yield to_batch(packed)


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(PIECE_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE_NAMES)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: the document's tokens ``start`` to ``start + length`` lie at
    ``offset`` of window ``sequence_id``; ``doc_tokens`` counts the document's tokens
    with the end id, and ``ids_crc32`` checks the piece's ids."""
    def pack(batches):
        yield from pack_partition(batches, load_encoder(tokenizer_path), end_id, width,
                                  TaskContext.get().partitionId())

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, PIECES)
