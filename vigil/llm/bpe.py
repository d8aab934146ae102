"""Byte-pair encoding of whole corpora, and decoding.

Merging byte pairs one by one is slow, and rarely needed: cutting a word into the longest
known tokens from left to right mostly gives the same result.  So this is guessed first
and then verified.  A sequence of tokens is what merging gives exactly if every two
neighbours are compatible, that is, if no merge across their border would have come
before the merges that made them.  All neighbours of a batch are tested at once by
undoing, step by step, the later of the two merges at each border.  Only words that fail
are merged pair by pair.

Texts are cut at white space, and each distinct piece of a batch is encoded once.

Defined results: a null text is empty and has no tokens; repeated rows are encoded one by
one; the name of a special token within a text is that token; an empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

_NEVER = 1 << 40
_LETTERS = 512


class TokenTree(NamedTuple):
    """Starts of tokens as nodes of a tree; letter 0 stands for the end of a word."""
    steps: np.ndarray  # node * _LETTERS + next letter, sorted
    to: np.ndarray  # where each step leads
    token: np.ndarray  # the token that ends at a node, or -1


class Vocabulary(NamedTuple):
    """Tokens by id, and how each was merged.  A byte has rank -1 and no halves."""
    names: list[str]
    ids: dict[str, int]
    word_end: str
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    pairs: np.ndarray  # left id * number of tokens + right id, sorted
    pair_rank: np.ndarray
    merges: dict[tuple[int, int], tuple[int, int]]  # (left, right): (rank, merged)
    made: np.ndarray  # token by rank
    sure: np.ndarray  # merging a token's own letters gives that token
    tree: "TokenTree"


def read_vocabulary(spec: dict) -> Vocabulary:
    """The vocabulary and merges of a ``tokenizers`` file."""
    model = spec["model"]
    ids = model["vocab"]
    size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
    names = [""] * size
    for token, i in [*ids.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
        names[i] = token
    merges = {}
    left, right, rank = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    for r, (a, b) in enumerate(model["merges"]):
        merged = ids[a + b]
        merges[ids[a], ids[b]] = r, merged
        left[merged], right[merged], rank[merged] = ids[a], ids[b], r
    codes = np.array([a * size + b for a, b in merges], "i8")
    order = np.argsort(codes)
    vocabulary = Vocabulary(names, ids, model["end_of_word_suffix"] or "", left, right, rank, codes[order],
                            np.array([r for r, _ in merges.values()], "i8")[order], merges,
                            np.array([ids[a + b] for a, b in model["merges"]], "i8"), np.ones(size, bool),
                            token_tree(ids, model["end_of_word_suffix"] or ""))
    made = np.flatnonzero(rank >= 0)
    in_order = (rank[left[made]] < rank[made]) & (rank[right[made]] < rank[made])
    vocabulary.sure[made] = in_order & compatible(vocabulary, left[made], right[made], rank[made])
    for t in made[np.argsort(rank[made])]:
        vocabulary.sure[t] &= vocabulary.sure[left[t]] & vocabulary.sure[right[t]]
    return vocabulary


def token_tree(ids: dict[str, int], word_end: str) -> TokenTree:
    nodes, steps, token = {"": 0}, {}, [-1]
    for name, i in ids.items():
        if word_end and name.endswith(word_end) and name != word_end:
            name = name.removesuffix(word_end) + "\0"
        for n in range(1, len(name) + 1):
            if name[:n] not in nodes:
                nodes[name[:n]] = len(token)
                steps[nodes[name[:n - 1]] * _LETTERS + ord(name[n - 1])] = len(token)
                token.append(-1)
        token[nodes[name]] = i
    order = np.argsort(np.array(list(steps)))
    return TokenTree(np.array(list(steps))[order], np.array(list(steps.values()))[order], np.array(token))


def pair_ranks(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    code = a * len(v.names) + b
    place = np.minimum(np.searchsorted(v.pairs, code), len(v.pairs) - 1)
    return np.where(v.pairs[place] == code, v.pair_rank[place], _NEVER)


def compatible(v: Vocabulary, first: np.ndarray, second: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
    """Whether neighbouring tokens stay apart when their letters are merged together.

    Where ``joined`` gives the rank at which the two are merged in the end, only earlier merges count.
    """
    good = np.ones(len(first), bool)
    at, a, b = np.arange(len(first)), first, second
    # when the merges that take up the tokens at the border happen
    a_gone = np.full(len(first), _NEVER) if joined is None else joined
    b_gone = np.full(len(first), _NEVER) if joined is None else joined - 1
    while len(at):
        meets = pair_ranks(v, a, b)
        # equal merges happen from left to right
        crossed = (meets < a_gone) & (meets <= b_gone) & (meets < _NEVER)
        good[at[crossed]] = False
        a_last = v.rank[a] > v.rank[b]
        go_on = ~crossed & (np.maximum(v.rank[a], v.rank[b]) >= 0)
        a_gone, b_gone = np.where(a_last, v.rank[a], a_gone), np.where(a_last, b_gone, v.rank[b])
        a, b = np.where(a_last, v.right[a], a), np.where(a_last, b, v.left[b])
        at, a, b, a_gone, b_gone = at[go_on], a[go_on], b[go_on], a_gone[go_on], b_gone[go_on]
    return good


def longest_tokens(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(word number, token)``: the words cut from left to right into the longest tokens there are.

    All words walk down the tree of tokens side by side, a letter in each round.
    """
    tree = v.tree
    letters = np.frombuffer("\0".join([*words, "", ""]).encode("utf-32-le"), "<u4")
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    word = np.arange(len(words))
    at = np.append(0, ends + 1)[:-1]
    node, found, stop = (np.zeros(len(words), "i8") for _ in range(3))
    out = []
    while len(word):
        step = node * _LETTERS + letters[at]
        place = np.minimum(np.searchsorted(tree.steps, step), len(tree.steps) - 1)
        on = tree.steps[place] == step
        node, at = np.where(on, tree.to[place], 0), at + on
        # the last letter goes with the end of the word, if the vocabulary has tokens that do
        whole = on & (tree.token[node] >= 0) & ((at != ends[word]) if v.word_end else True)
        found, stop = np.where(whole, tree.token[node], found), np.where(whole, at, stop)
        off = np.flatnonzero(~on)
        out.append((stop[off], word[off], found[off]))
        at[off] = stop[off]
        left = on | (at < ends[word])
        word, at, node, found, stop = (x[left] for x in (word, at, node, found, stop))
    order = np.argsort(np.concatenate([np.zeros(0, "i8"), *(x[0] for x in out)]))
    return tuple(np.concatenate([np.zeros(0, "i8"), *(x[i] for x in out)])[order] for i in (1, 2))


def merge_pairs(v: Vocabulary, word: str) -> list[int]:
    """Merge a word's letters pair by pair, the lowest rank first and from left to right."""
    tokens = [v.ids[c] for c in word[:-1]] + [v.ids[word[-1] + v.word_end]]
    before, after = list(range(-1, len(tokens) - 1)), [*range(1, len(tokens)), -1]
    queue = [(*v.merges[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in v.merges]
    queue = [(rank, i, merged) for rank, merged, i in queue]
    heapq.heapify(queue)
    while queue:
        rank, i, merged = heapq.heappop(queue)
        j = after[i]
        if tokens[i] < 0 or j < 0 or v.merges.get((tokens[i], tokens[j])) != (rank, merged):
            continue  # one of the two has been merged with another since
        tokens[i], tokens[j], after[i] = merged, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0 and (found := v.merges.get((tokens[k], tokens[after[k]]))):
                heapq.heappush(queue, (found[0], k, found[1]))
    return [t for t in tokens if t >= 0]


def merge_together(v: Vocabulary, words: list[str]) -> list[list[int]]:
    """What :func:`merge_pairs` gives for each word.  In every round, each word merges its lowest pair."""
    out: list[list[int]] = [[] for _ in words]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    tokens = np.array([t for w in words for t in (*(v.ids[c] for c in w[:-1]), v.ids[w[-1] + v.word_end])], "i8")
    ranks = np.full(len(tokens), _NEVER)  # of each token with the next one of its word
    inner = np.flatnonzero(word[1:] == word[:-1])
    ranks[inner] = pair_ranks(v, tokens[inner], tokens[inner + 1])
    while len(tokens):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(starts, append=len(word))
        lowest = np.minimum.reduceat(ranks, starts)
        done = np.repeat(lowest == _NEVER, sizes)
        if done.any():
            ended = tokens[done].tolist()
            stops = np.cumsum(sizes[lowest == _NEVER]).tolist()
            for i, a, z in zip(word[starts[lowest == _NEVER]].tolist(), [0, *stops], stops):
                out[i] = ended[a:z]
            word, tokens, ranks, lowest, sizes = word[~done], tokens[~done], ranks[~done], *(
                x[lowest < _NEVER] for x in (lowest, sizes))
            if not len(tokens):
                break
        hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
        at = hits[np.diff(word[hits], prepend=-1) != 0]
        tokens[at] = v.made[ranks[at]]
        kept = np.ones(len(tokens), bool)
        kept[at + 1] = False
        at -= np.arange(len(at))
        word, tokens, ranks = word[kept], tokens[kept], ranks[kept]
        for left in (at, at[at > 0] - 1):
            inside = left + 1 < len(word)
            inside[inside] = word[left[inside]] == word[left[inside] + 1]
            ranks[left] = _NEVER
            ranks[left[inside]] = pair_ranks(v, tokens[left[inside]], tokens[left[inside] + 1])
    return out


def encode_words(v: Vocabulary, words: list[str], together: int = 64) -> list[list[int]]:
    """Token ids of each word: guess all, test all borders at once, and merge those that fail.

    Words of more than ``together`` letters are too rare to work side by side, and merged each alone."""
    short = [i for i, w in enumerate(words) if len(w) <= together]
    word, tokens = longest_tokens(v, [words[i] for i in short])
    inner = np.flatnonzero(word[1:] == word[:-1])
    failed = np.zeros(len(short), bool)
    failed[word[~v.sure[tokens]]] = True
    failed[word[inner[~compatible(v, tokens[inner], tokens[inner + 1])]]] = True
    flat, ends = tokens.tolist(), np.cumsum(np.bincount(word, minlength=len(short))).tolist()
    merged = iter(merge_together(v, [words[i] for i in itertools.compress(short, failed)]))
    out = [[] if len(w) <= together else merge_pairs(v, w) for w in words]
    for i, a, z, again in zip(short, [0, *ends], ends, failed.tolist()):
        out[i] = next(merged) if again else flat[a:z]
    return out


class Encoder:
    """Encodes pieces of text between white space, and remembers them."""

    def __init__(self, file: str):
        spec = json.loads(file)
        self.vocabulary = read_vocabulary(spec)
        rules = Tokenizer.from_str(file)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        sample = string.ascii_letters  # whether letters A-Z are only lower-cased and stay together
        self.letters_stay = self.split(self.normalize(sample)) == [(sample.lower(), (0, len(sample)))]
        visible = string.digits + sample + string.punctuation
        self.only_lowers = self.normalize(visible) == visible.lower()
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.special_names = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def split_words(self, pieces: list[str]) -> dict[str, list[str]]:
        """Pieces without special tokens, normalized and cut into words.  Plain ones are cut together, as one text."""
        found, plain = {}, []
        for p in pieces:
            if self.letters_stay and p.isascii() and p.isalpha():
                found[p] = [p.lower()]
            elif self.only_lowers and p.isascii() and p.isprintable():
                found[p] = []
                plain.append(p)
            else:
                found[p] = [word for word, _ in self.split(self.normalize(p))]
        words = iter(self.split(" ".join(plain).lower()))
        word, (start, _) = next(words, ("", (_NEVER, 0)))
        end = 0
        for p in plain:
            end += len(p) + 1
            while start < end:
                found[p].append(word)
                word, (start, _) = next(words, ("", (_NEVER, 0)))
        return found

    def forget(self, remembered: int, pieces: list[str]) -> None:
        """Above ``remembered`` pieces, keep only ``pieces``, and no more than that."""
        if len(self.known) > remembered:
            self.known = {p: self.known[p] for p in pieces[:remembered]}
        if len(self.known_words) > remembered // 2:
            self.known_words.clear()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each distinct piece, four little-endian bytes each."""
        new = [p for p in pieces if p not in self.known]
        named = {p for p in new if self.special and self.special_names.search(p)}
        split = self.split_words([p for p in new if p not in named])
        for p in named:  # special tokens are found in the text as it stands
            parts = [part for part in self.special_names.split(p) if part]
            self.known[p] = b"".join(self.special.get(part) or self.encode_pieces([part])[0] for part in parts)
        coded = self.known_words
        words = list({w for found in split.values() for w in found if w not in coded})
        ids = encode_words(self.vocabulary, words)
        stream = np.array([t for i in ids for t in i], "<u4").tobytes()
        ends = (4 * np.cumsum([0, *map(len, ids)])).tolist()
        coded.update((w, stream[a:z]) for w, a, z in zip(words, ends, ends[1:]))
        for p, found in split.items():
            self.known[p] = coded[found[0]] if len(found) == 1 else b"".join([coded[w] for w in found])
        return [self.known[p] for p in pieces]


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 at_once: int = 1 << 21, remembered: int = 250_000) -> DataFrame:
    """``id_col`` and ``ids``: each text's token ids, four little-endian bytes each.

    ``path`` is a ``tokenizers`` file with a BPE model whose words hold no white space.  Only the driver reads
    it.  Texts are encoded together up to ``at_once`` bytes, and a task remembers about
    ``remembered`` pieces of text, and half as many words, with their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(path))

    def encode(batches):
        encoder = Encoder(shared.value)
        for b in batches:
            texts = b.column(1).cast(pa.large_string()).fill_null("")
            group = np.cumsum(pc.binary_length(texts).to_numpy()) // at_once
            starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for first, last in zip(starts, [*starts[1:], len(texts)]):
                pieces = pc.split_pattern_regex(texts[first:last], r"[\x20\x09-\x0D]+")
                found = pc.dictionary_encode(pc.list_flatten(pieces))
                distinct = found.dictionary.to_pylist()
                ids = pa.array(encoder.encode_pieces(distinct), pa.large_binary())
                encoder.forget(remembered, distinct)
                ends = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))
                whole = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), ids.take(found.indices)),
                                       pa.scalar(b"", ids.type))
                yield pa.RecordBatch.from_arrays([b.column(0)[first:last], whole.cast(pa.binary())], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids binary")


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the names of its tokens joined by spaces, special ones included.

    This is how texts are decoded by files that name no decoder of their own.
    """
    names = read_vocabulary(json.loads(read_file(path))).names
    shared = encoded.sparkSession.sparkContext.broadcast(names)

    def decode(batches):
        tokens = pa.array(shared.value, pa.large_string())
        for b in batches:
            coded = b.column(b.schema.get_field_index(ids_col)).cast(pa.large_binary()).fill_null(b"")
            ends = np.append(0, np.cumsum(pc.binary_length(coded).to_numpy()) // 4)
            words = tokens.take(pa.array(np.frombuffer(b"".join(coded.to_pylist()), "<u4")))
            texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), words), pa.scalar(" ", words.type))
            yield pa.RecordBatch.from_arrays([*b.columns, texts.cast(pa.string())], [*b.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", StringType())]))
