"""Encodes texts with a SentencePiece model, many words of equal length at a time, and decodes them."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from triplake.llm.hashing import RangeHash, text_blocks

SPACE = 0x2581
NONE = -1e30

#: Distinct words whose tokens a task remembers.
KNOWN = 1_000_000

#: Words of more characters are merged with a queue, one by one.
LONG = 48


@dataclass
class Pieces:
    """A model's vocabulary: sorted hashes of its ordinary pieces with their scores and ids."""

    keys: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    spelled: list[bytes]
    bytes: np.ndarray
    unknown: int
    longest: int
    merges: bool
    prefix: bool
    words: Words = field(default_factory=lambda: Words())

    @classmethod
    def build(cls, pieces: list[tuple[str, float, int]], merges: bool, prefix: bool = True) -> Pieces:
        """``pieces`` are (text, score, type) by id; types are those of the model format: 1 ordinary, 2 unknown, 6 byte."""
        ids = [i for i, (text, _, kind) in enumerate(pieces) if kind in (1, 4) and text]
        codes = [np.array([ord(c) for c in pieces[i][0]]) for i in ids]
        hashes = np.array([RangeHash(c).of(np.array([0]), np.array([len(c)]))[0] for c in codes], np.uint64)
        order = np.argsort(hashes)
        single, spelled = np.full(256, -1, np.int64), [p[0].replace(chr(SPACE), " ").encode() for p in pieces]
        for i, (text, _, kind) in enumerate(pieces):
            if kind == 6:
                single[int(text[3:5], 16)] = i
                spelled[i] = bytes.fromhex(text[3:5])
        unknown = next((i for i, p in enumerate(pieces) if p[2] == 2), 0)
        return cls(hashes[order], np.array([pieces[i][1] for i in ids])[order], np.array(ids)[order], spelled, single, unknown, max(map(len, codes), default=1), merges, prefix)

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if len(rules.precompiled_charsmap) or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is can be decoded exactly")
        return cls.build([(p.piece, p.score, p.type) for p in proto.pieces], proto.trainer_spec.model_type == 2, rules.add_dummy_prefix)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces with these hashes; NONE and -1 where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        hit = self.keys[at] == hashes
        return np.where(hit, self.scores[at], NONE), np.where(hit, self.ids[at], -1)


def best_paths(pieces: Pieces, words: np.ndarray) -> np.ndarray:
    """Marks where pieces begin in the split of largest total score, for words of one length: Viterbi.

    ``words`` has a row of code points for each word. A character that is no piece
    costs ten more than the lowest score.
    """
    n, length = words.shape
    hashes, row = RangeHash(words.ravel()), np.arange(n) * length
    best, back = np.full((n, length + 1), NONE), np.zeros((n, length + 1), np.int64)
    best[:, 0], poor = 0, pieces.scores.min() - 10
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - pieces.longest), end)
        score, _ = pieces.probe(hashes.of((row[:, None] + starts).ravel(), np.repeat(row + end, len(starts))))
        score = score.reshape(n, -1)
        score[:, -1] = np.where(score[:, -1] == NONE, poor, score[:, -1])
        total = best[:, starts] + score
        pick = total.argmax(1)
        best[:, end], back[:, end] = total[np.arange(n), pick], starts[pick]
    heads, word, at = np.zeros((n, length), bool), np.arange(n), np.full(n, length)
    while len(word):
        at = back[word, at]
        heads[word, at] = True
        word, at = word[at > 0], at[at > 0]
    return heads


def merges(pieces: Pieces, words: np.ndarray) -> np.ndarray:
    """Marks where pieces begin after merging, for words of one length.

    Each step joins the neighbours of best score in every word that has any, the
    leftmost on a tie. ``end`` and ``before`` link the pieces by their first characters.
    """
    n, length = words.shape
    hashes, row = RangeHash(words.ravel()), np.arange(n) * length
    end = np.tile(np.arange(1, length + 1), (n, 1))
    before = np.tile(np.arange(-1, length), (n, 1))
    heads, pair = np.ones((n, length), bool), np.full((n, length), NONE)
    left = (row[:, None] + np.arange(length - 1)).ravel()
    pair[:, : length - 1] = pieces.probe(hashes.of(left, left + 2))[0].reshape(n, -1)
    word = np.arange(n)
    while len(word):
        a = pair[word].argmax(1)
        some = pair[word, a] > NONE
        word, a = word[some], a[some]
        b = end[word, a]
        c = end[word, b]
        end[word, a], heads[word, b], pair[word, b], before[word, c] = c, False, NONE, a
        pair[word, a] = NONE
        for first, last, ok in ((a, end[word, np.minimum(c, length - 1)], c < length), (before[word, a], c, a > 0)):
            w, first, last = word[ok], first[ok], last[ok]
            pair[w, first] = pieces.probe(hashes.of(row[w] + first, row[w] + last))[0]
    return heads


def merges_of_long(pieces: Pieces, word: np.ndarray) -> np.ndarray:
    """The same for one long word, with a queue of pairs."""
    hashes, n = RangeHash(word), len(word)
    end, before, heads = list(range(1, n + 1)), list(range(-1, n)), np.ones(n, bool)
    left = np.arange(n - 1)
    queue = [(-s, a, a + 1, a + 2) for a, s in enumerate(pieces.probe(hashes.of(left, left + 2))[0].tolist()) if s > NONE]
    heapq.heapify(queue)
    while queue:
        _, a, b, c = heapq.heappop(queue)
        if not heads[a] or end[a] != b or not heads[b] or end[b] != c:
            continue
        end[a], heads[b], before[c] = c, False, a
        for x, y, z in ((a, c, end[c] if c < n else 0), (before[a], a, c)):
            if x >= 0 and z:
                score = pieces.probe(hashes.of(np.array([x]), np.array([z])))[0][0]
                if score > NONE:
                    heapq.heappush(queue, (-score, x, y, z))
    return heads


class Words:
    """Token ids of the words met so far, sorted by the words' hashes; forgotten when there are too many."""

    def __init__(self):
        self.keys, self.begins, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes are or belong, and whether they are there."""
        at = np.searchsorted(self.keys, keys)
        return at, np.append(self.keys, np.uint64(0))[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        begins, order = len(self.ids) + np.cumsum(counts) - counts, np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.begins, self.counts = (
            np.insert(old, at, new[order]) for old, new in ((self.keys, keys), (self.begins, begins), (self.counts, counts))
        )
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


def encode_words(pieces: Pieces, codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the words from ``a`` to ``b``, which do not overlap and ascend, and how many each has."""
    heads = np.zeros(len(codes), bool)
    for length in np.unique(b - a):
        same = a[b - a == length]
        for at in range(0, len(same), 1 << 14):
            places = same[at : at + (1 << 14), None] + np.arange(length)
            if not pieces.merges:
                heads[places] = best_paths(pieces, codes[places])
            elif length <= LONG:
                heads[places] = merges(pieces, codes[places])
            else:
                for place in places:
                    heads[place] = merges_of_long(pieces, codes[place])
    start = np.flatnonzero(heads)
    first = np.searchsorted(start, a)
    stop = np.append(start[1:], 0)
    stop[np.append(first[1:], len(start)) - 1] = b
    ids = pieces.probe(RangeHash(codes).of(start, stop))[1]
    sizes, missing = np.ones(len(ids), np.int64), np.flatnonzero(ids < 0)
    if not len(missing):
        return ids, np.add.reduceat(sizes, first)
    spelled = [pieces.bytes[list(chr(codes[start[i]]).encode())] if pieces.bytes[0] >= 0 else [pieces.unknown] for i in missing]
    sizes[missing] = [len(s) for s in spelled]
    ids, at = np.repeat(ids, sizes), np.cumsum(sizes) - sizes
    ids[np.concatenate([np.arange(at[i], at[i] + sizes[i]) for i in missing])] = np.concatenate(spelled)
    return ids, np.add.reduceat(sizes, first)


def encode(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the texts' offsets among them.

    No piece goes on after a blank that follows another character, so texts are cut
    there into words, and each distinct word is encoded once.
    """
    lead = " " if pieces.prefix else ""
    texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
    texts = [lead + t if t else "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[codes == 32] = SPACE
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
    begins = np.zeros(len(codes) + 1, bool)
    begins[1:-1] = (codes[1:] == SPACE) & (codes[:-1] != SPACE)
    begins[first] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts[1:], len(codes))
    which, keys = pd.factorize(RangeHash(codes).of(starts, ends))
    words = pieces.words
    if len(words.keys) > KNOWN:
        words = pieces.words = Words()
    new = np.flatnonzero(~words.find(keys)[1])
    if len(new):
        once = np.full(len(keys), -1)
        once[which[::-1]] = np.arange(len(which))[::-1]
        words.add(keys[new], *encode_words(pieces, codes, starts[once[new]], ends[once[new]]))
    at = words.find(keys)[0]
    counts = words.counts[at][which]
    stop = np.cumsum(counts)
    tokens = words.ids[np.arange(stop[-1]) + np.repeat(words.begins[at][which] - (stop - counts), counts)]
    return tokens, np.concatenate([[0], stop])[np.searchsorted(starts, first)]


def decode(pieces: Pieces, tokens: np.ndarray) -> str:
    """The text of a row of token ids."""
    text = b"".join([pieces.spelled[t] for t in tokens.tolist()]).decode("utf-8", "replace")
    return text[1:] if pieces.prefix and text.startswith(" ") else text


def _encoded(pieces: Pieces, texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, list[str | None]]]:
    """For each run of texts: its first and last row (exclusive), token ids and decoded texts; null texts have neither."""
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for first, last, data, offsets in text_blocks(texts):
        tokens, cuts = encode(pieces, data, offsets)
        ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(tokens))
        text = [decode(pieces, tokens[a:b]) if ok else None for a, b, ok in zip(cuts[:-1], cuts[1:], valid[first:last])]
        yield first, last, pa.compute.if_else(pa.array(valid[first:last]), ids, pa.scalar(None, ids.type)), text


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Adds to each row its token ids and their decoded text: row, ids, decoded.

    ``docs`` has a text column; ``row`` holds all columns, whatever their names. ``model``
    is the content of a SentencePiece model file. A null text has null ids, an empty
    one none. Decoding gives the text back, but for a blank in place of U+2581, the
    mark by which the format stores blanks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, text in _encoded(shared.value, batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, last - first), ids, pa.array(text, pa.string())], names=["row", "ids", "decoded"])

    return docs.selectExpr("struct(*) row", "text").mapInArrow(run, f"row {docs.schema.simpleString()}, ids array<int>, decoded string")


def encode_checked(docs: DataFrame, model: bytes) -> DataFrame:
    """The columns of ``docs`` without the text, its token ids, and whether they decode to it: row, ids, exact.

    As ``encode_documents``, but texts are decoded and compared where they are encoded, so they
    do not travel back. A null text has null ids and counts as exact.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, text in _encoded(shared.value, batch.column("text")):
                own = batch.column("text").slice(first, last - first)
                exact = pa.compute.fill_null(pa.compute.equal(pa.array(text, own.type), own), True)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, last - first), ids, exact], names=["row", "ids", "exact"])

    rows = docs.selectExpr(f"struct({', '.join(f'`{c}`' for c in docs.columns if c != 'text')}) row", "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, exact boolean")
