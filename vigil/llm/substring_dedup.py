"""Removal of passages that appeared earlier in the corpus.

A window is ``length`` consecutive words.  A word goes when a window that covers it
also starts earlier: in a document of smaller id, or further up in the same one.

Windows are the suffixes of the texts, cut at ``length`` words.  Two suffixes that
share ``length`` words lie below one internal node of the corpus's suffix tree at that
depth.  The tree is built in parts:

1. suffixes whose anchor occurs once in the corpus cannot repeat (``repeats``); they
   are left out;
2. the others are split by a prefix of variable length, which reaches up to their anchor.
   Neighbouring suffixes mostly have one anchor, so they stay together and their words are sent
   once.  Anchors at many places are split further, by the whole ``length`` words;
3. each part is small and gives one subtree.  It is built from the root down, one word a level, and
   only below nodes that several suffixes share.

Documents are read in batches of about 4 MB of text.  Of equal windows in one batch only the
first is passed on, so a passage found in every document costs one row per batch.

Defined results: a null text has no words; repeated rows with one id count as one
document; texts shorter than a window stay whole; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.repeats import in_filter, repeated_filters, sliding_least
from vigil.llm.shingles import scramble, sequence_hashes, word_hashes

#: ``n`` neighbouring suffixes of document ``id``, the first at word ``start``.  Without ``words`` they are known to repeat.
SUFFIXES = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                      ("words", pa.binary())])


def window_anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half-length pieces, and the anchor (smallest of them) of each window."""
    if len(words) < length:
        return np.zeros(0, "u8"), np.zeros(0, "u8")
    piece = (length + 1) // 2
    pieces = sequence_hashes(words, piece)
    return pieces, sliding_least(pieces, length - piece + 1)


def anchor_counts(texts: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``n``: at how many places of a text the piece stands."""
    def count(batches):
        for b in batches:
            found, times = [np.zeros(0, "u8")], [np.zeros(0, "i8")]
            for words in word_hashes([(t or "").encode() for t in b.column(1).to_pylist()]):
                pieces, anchors = window_anchors(words, length)
                values, n = np.unique(pieces, return_counts=True)
                chosen = np.searchsorted(values, anchors[np.diff(anchors, prepend=~anchors[:1]) != 0])
                chosen = np.unique(chosen)
                found.append(values[chosen])
                times.append(n[chosen])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view("i8")),
                                              pa.array(np.concatenate(times).astype("i8"))], ["anchor", "n"])

    return texts.mapInArrow(count, "anchor long, n long")


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Places at which any of the columns differs from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def candidate_suffixes(ids: list[int], texts: list[bytes], length: int, repeated: np.ndarray,
                       frequent: np.ndarray) -> pa.RecordBatch:
    """The suffixes of one batch that may repeat, as rows of ``SUFFIXES``."""
    rows, places, keys, hashes, checks = [], [], [], [], []
    for row, words in enumerate(word_hashes(texts)):
        anchors = window_anchors(words, length)[1]
        at = np.flatnonzero(in_filter(anchors, repeated))
        if len(at):
            whole = sequence_hashes(words, length)[at]
            rows.append(np.full(len(at), row))
            places.append(at)
            keys.append(np.where(in_filter(anchors[at], frequent), whole, anchors[at]))
            hashes.append(whole)
            checks.append(sequence_hashes(scramble(words + np.uint64(1)), length)[at])
    if not rows:
        return pa.RecordBatch.from_pylist([], SUFFIXES)
    row, at, key, whole, check = (np.concatenate(c) for c in (rows, places, keys, hashes, checks))
    doc = np.array(ids, "i8")[row]
    order = np.lexsort((at, doc, whole))
    lead = starts_of(whole[order], check[order])
    first = np.empty(len(order), "i8")
    first[order] = np.repeat(order[lead], np.diff(lead, append=len(order)))
    kind = np.where(first == np.arange(len(first)), 0, np.where((doc == doc[first]) & (at == at[first]), 2, 1))
    key = np.where(kind == 0, key, scramble(doc.view("u8")))
    runs = starts_of(row, at - np.arange(len(at)), kind, key)
    n = np.diff(runs, append=len(at))
    runs, n = runs[kind[runs] < 2], n[kind[runs] < 2]
    words, of, sent = [], -1, []
    for r, start, count, known in zip(row[runs].tolist(), at[runs].tolist(), n.tolist(), kind[runs].tolist(), strict=True):
        if r != of:
            words, of = texts[r].split(), r
        sent.append(None if known else b" ".join(words[start:start + count + length - 1]))
    return pa.RecordBatch.from_arrays([pa.array(key[runs].view("i8")), pa.array(doc[runs]), pa.array(at[runs].astype("i4")),
                                       pa.array(n.astype("i4")), pa.array(sent, pa.binary())], schema=SUFFIXES)


def shared_nodes(words: np.ndarray, suffixes: np.ndarray, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Walks down the tree of ``suffixes`` (places in ``words``), from ``nodes``, to ``depth``.

    Returns which suffixes reach a node there together with others, and these nodes."""
    left = np.arange(len(suffixes))
    radix = int(words.max(initial=0)) + 1
    for level in range(depth):
        _, nodes, n = np.unique(nodes * radix + words[suffixes[left] + level], return_inverse=True, return_counts=True)
        stay = n[nodes] > 1
        left, nodes = left[stay], nodes[stay]
    return left, nodes


def whole_parts(batches: Iterable[pa.RecordBatch], least: int = 1 << 24) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, put together to about ``least`` bytes, so that no key is cut."""
    held = SUFFIXES.empty_table()
    for b in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([b]).cast(SUFFIXES)])
        if held.nbytes >= least:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield held[:cut]
            held = held[cut:]
    yield held


def repeats_in(part: pa.Table, length: int) -> pa.Table:
    """``id``, ``start`` and ``n`` of the suffixes that start earlier as well."""
    known = part.filter(pc.is_null(part["words"])).select(["id", "start", "n"])
    part = part.filter(pc.is_valid(part["words"])).combine_chunks()
    if not len(part):
        return known
    lists = pc.split_pattern(part["words"].combine_chunks(), b" ")
    words = lists.flatten().dictionary_encode().indices.to_numpy().astype("i8")
    n = part["n"].to_numpy()
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    ids, at = part["id"].to_numpy()[row], part["start"].to_numpy()[row] + step
    first_word = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]])
    roots = np.unique(part["key"].to_numpy(), return_inverse=True)[1]
    left, nodes = shared_nodes(words, first_word[row] + step, roots[row], length)
    left = left[np.lexsort((at[left], ids[left], nodes))] if len(left) else left
    nodes = np.sort(nodes)
    lead = starts_of(nodes)
    first = np.repeat(left[lead], np.diff(lead, append=len(left)))
    later = np.sort(left[(ids[left] != ids[first]) | (at[left] != at[first])])
    runs = starts_of(row[later], later - np.arange(len(later)))
    found = [ids[later[runs]], at[later[runs]].astype("i4"), np.diff(runs, append=len(later)).astype("i4")]
    return pa.concat_tables([known, pa.table([pa.array(c) for c in found], schema=known.schema)])


def repeated_windows(texts: DataFrame, length: int, frequent_from: int) -> DataFrame:
    """``id``, ``start`` and ``n``: neighbouring windows that also start earlier in the corpus."""
    filters = texts.sparkSession.sparkContext.broadcast(repeated_filters(anchor_counts(texts, length), (2, frequent_from)))

    def collect(batches):
        for b in batches:
            ids, docs = b.column(0).to_pylist(), [(t or "").encode() for t in b.column(1).to_pylist()]
            cuts = starts_of(np.cumsum([len(t) for t in docs]) >> 22).tolist()
            for first, end in zip(cuts, [*cuts[1:], len(docs)], strict=True):
                yield candidate_suffixes(ids[first:end], docs[first:end], length, *filters.value)

    def compare(batches):
        for part in whole_parts(batches):
            yield from repeats_in(part, length).to_batches()

    return (texts.mapInArrow(collect, "key long, id long, start int, n int, words binary")
            .repartition("key").sortWithinPartitions("key").mapInArrow(compare, "id long, start int, n int"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                           frequent_from: int = 2_000) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (the words that stay, joined by a space).

    Suffixes whose anchor stands at ``frequent_from`` places or more are split by all their words."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    removed = (repeated_windows(texts, length, frequent_from).groupBy("id")
               .agg(F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("n")).alias("ends")))

    def strip(batches):
        for b in batches:
            out = []
            for text, starts, ends in zip(*(b.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                words = (text or "").encode().split()
                edge = np.zeros(len(words) + 1, "i4")
                np.add.at(edge, np.array(starts or [], "i8"), 1)
                np.add.at(edge, np.array(ends or [], "i8") + length - 1, -1)
                stays = np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()
                out.append((len(words), len(words) - len(stays), b" ".join([words[i] for i in stays]).decode()))
            n, gone, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return (texts.join(removed, "id", "left").select("id", "text", "starts", "ends")
            .mapInArrow(strip, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
