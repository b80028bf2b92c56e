"""Counts the tokens of texts under a byte-level BPE tokenizer by finite-state transducers.

One small transducer cuts a text into pieces, as the tokenizer's pattern does. Chunks of
the text run side by side from every state, and their state maps are composed by a parallel
prefix scan. A second one reads a piece byte by byte; each transition carries by how much
the number of tokens changes. It has one state for every way in which tokens can still
grow or join, so transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from triplake.llm.hashing import RangeHash, text_blocks

#: Classes of characters, then of those whose successors matter: an apostrophe before one or
#: two letters of a contraction, a blank before another character, other space before one.
LETTER, NUMBER, OTHER, SPACE, SHORT, LONG, JOINED, ALONE = range(8)

#: A character whose class this Python's Unicode tables do not know.
UNKNOWN = 255

#: States of the cutting transducer: nothing open, a run of letters, numbers, others or
#: space, a blank that the next run takes in, and one or two letters left of a contraction.
OPEN, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE, TWO = range(8)

#: Characters of a chunk, bytes of text cut at once, and bytes of distinct pieces read together.
CHUNK, BLOCK, GROUP = 64, 1 << 20, 1 << 18

#: Transitions kept at most between groups of pieces; beyond that compilation starts anew.
KEPT = 400_000

#: Bytes of a piece read in step with others; the rest of a longer one is read alone.
TOGETHER = 64

#: Added to a transition's change of the token count, which takes this many bits with it.
ZERO, BITS = 2048, 12


def _cutting_transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by state and class; classes from 8 on begin a stretch of text."""
    fresh = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, SHORT: ONE, LONG: TWO, JOINED: BLANK, ALONE: OPEN}
    following, starts = np.zeros((8, 16), np.uint8), np.ones((8, 16), bool)
    for symbol, state in fresh.items():
        following[:, [symbol, symbol + 8]] = state
    others = [OTHER, SHORT, LONG]
    for state, symbols, then in (
        (LETTERS, [LETTER], LETTERS), (NUMBERS, [NUMBER], NUMBERS), (OTHERS, others, OTHERS), (SPACES, [SPACE], SPACES),
        (BLANK, [LETTER], LETTERS), (BLANK, [NUMBER], NUMBERS), (BLANK, others, OTHERS), (TWO, list(range(8)), ONE), (ONE, list(range(8)), OPEN),
    ):
        following[state, symbols], starts[state, symbols] = then, False
    return following, starts


FOLLOWING, STARTS = _cutting_transducer()


def _classes() -> np.ndarray:
    """The class of every code point as far as this Python knows it."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) if unicodedata.category(chr(c)) != "Cn" else UNKNOWN for c in range(0x110000)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


def _symbols(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Input of the cutting transducer for each character; ``first`` marks the beginnings of stretches."""
    symbols = classes[codes]
    if (symbols == UNKNOWN).any():
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for code in np.unique(codes[symbols == UNKNOWN]):
            joins = [len(splitter.pre_tokenize_str(lead + chr(code))) == 1 for lead in "a1"]
            classes[code] = LETTER if joins[0] else NUMBER if joins[1] else OTHER
        symbols = classes[codes]
    # Characters after the end of a stretch are no successors.
    one, two = np.zeros((2, len(codes)), np.uint32)
    one[:-1] = np.where(first[1:], 0, codes[1:])
    two[:-1] = np.where(first[1:], 0, one[1:])
    space = symbols == SPACE
    before = np.zeros(len(codes), bool)
    before[:-1] = space[:-1] & ~space[1:] & ~first[1:]
    symbols[before] = np.where(codes[before] == ord(" "), JOINED, ALONE)
    quote = codes == ord("'")
    symbols[quote & np.isin(one, [ord(c) for c in "stmd"])] = SHORT
    for pair in ("re", "ve", "ll"):
        symbols[quote & (one == ord(pair[0])) & (two == ord(pair[1]))] = LONG
    return symbols + np.uint8(8) * first


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character."""
    chunks = -(-len(symbols) // CHUNK)
    steps = np.full(chunks * CHUNK, 8, np.uint8)
    steps[: len(symbols)] = symbols
    steps = np.ascontiguousarray(steps.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for step in steps:
        maps = FOLLOWING[maps, step[:, None]]
    reach = 1
    while reach < chunks:  # after each turn a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[OPEN], maps[:-1, OPEN]]).astype(np.uint8)
    starts = np.empty(steps.shape, bool)
    for k, step in enumerate(steps):
        starts[k] = STARTS[state, step]
        state = FOLLOWING[state, step]
    return starts.T.reshape(-1)[: len(symbols)]


def _byte_letters() -> dict[str, int]:
    """The letter by which such vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenCounter:
    """The compiled tokenizer of one file."""

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the text of a tokenizer.json with a byte-level BPE model."""
        known = json.loads(tokenizer)
        model, split = known["model"], known["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or known["normalizer"] or model["ignore_merges"]:
            raise ValueError("only byte-level BPE without normalisation or an added first blank can be compiled")
        added = known["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("added tokens that take in or hold white space can't be compiled")
        self.added = re.compile(b"|".join(re.escape(t["content"].encode()) for t in sorted(added, key=lambda t: -len(t["content"])))) if added else None
        self.classes = _classes()
        letters = _byte_letters()
        spelled = {letter: bytes([b]) for letter, b in letters.items()}
        ids = {letter: b for letter, b in letters.items()}
        #: Parts and rank of the merge that makes each token; single bytes have none.
        self.parts, self.rank, self.merges = [(b, b) for b in range(256)], [-1] * 256, {}
        self.children, self.ends, self.inner = {}, {}, {0}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ids:
                raise ValueError("two merges make the same token")
            self.merges[ids[left], ids[right]] = rank
            ids[left + right] = len(self.parts)
            spelled[left + right] = spelled[left] + spelled[right]
            self.parts.append((ids[left], ids[right]))
            self.rank.append(rank)
        for token, number in ids.items():
            node = 0
            for byte in spelled[token]:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.ends[node] = number
        self._restart()

    def _restart(self) -> None:
        self.states, self.numbers, self.steps, self.pairs = [((0, None, 0),)], {((0, None, 0),): 0}, {}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols at one edge of a token while it is merged, each with the rank that ends it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if self.rank[token] < 0:
                return found
            until, token = self.rank[token], self.parts[token][side]

    def _adjacent(self, left: int | None, right: int) -> bool:
        """Whether both tokens stay apart when their bytes follow each other.

        They don't if a pair across the border is merged while both its symbols exist. Of
        equal pairs the leftmost goes first, hence the difference between both sides.
        """
        if left is None:
            return True
        if (left, right) not in self.pairs:
            self.pairs[left, right] = not any(
                (rank := self.merges.get((a, b))) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0)
            )
        return self.pairs[left, right]

    def _compile(self, step: int) -> int:
        """The transition for a state and byte: next state and change of the token count.

        A state lists the begun tokens: place in the prefix tree, the token before, and the
        number of tokens up to there, relative to that of all that was read. Exactly one token
        that ends here can follow the one before it; it is the last of the text so far.
        """
        going, last = [], None
        for node, before, count in self.states[step >> 8]:
            child = self.children.get(node << 8 | step & 255)
            if child is None:
                continue
            if child in self.inner:
                going.append((child, before, count))
            if last is None and child in self.ends and self._adjacent(before, self.ends[child]):
                last = self.ends[child], count + 1
        token, change = last
        state = (*((node, before, count - change) for node, before, count in going), (0, token, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.steps[step] = found = number << BITS | change + ZERO
        return found

    def _count_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each piece; the longest come first."""
        states, counts = np.zeros((2, len(starts)), np.int64)
        for k in range(min(TOGETHER, int(lengths[0]))):
            live = int(np.searchsorted(-lengths, -k))
            steps, place = np.unique(states[:live] << 8 | data[starts[:live] + k], return_inverse=True)
            found = np.array([self.steps.get(s) or self._compile(s) for s in steps.tolist()])[place]
            states[:live] = found >> BITS
            counts[:live] += (found & (1 << BITS) - 1) - ZERO
        for i in range(int(np.searchsorted(-lengths, -TOGETHER))):
            state, count = int(states[i]), int(counts[i])
            for byte in data[starts[i] + TOGETHER : starts[i] + lengths[i]].tolist():
                found = self.steps.get(state << 8 | byte) or self._compile(state << 8 | byte)
                state, count = found >> BITS, count + (found & (1 << BITS) - 1) - ZERO
            counts[i] = count
        return counts

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each of the texts that lie in ``data`` between ``offsets``."""
        total = np.zeros(len(offsets) - 1, np.int64)
        if not len(data):
            return total
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        stretch = np.zeros(len(data) + 1, bool)
        stretch[offsets] = True
        added = np.array([m.span() for m in self.added.finditer(raw)] if self.added else [], np.int64).reshape(-1, 2)
        # Texts lie end to end; what only their border makes is no added token.
        own = np.searchsorted(offsets, added[:, 0], "right") == np.searchsorted(offsets, added[:, 1], "left")
        added = added[own]
        stretch[added] = True
        starts = places[piece_starts(_symbols(codes, stretch[places], self.classes))]
        ends = np.append(starts[1:], len(data))
        if len(added):
            before = np.searchsorted(added[:, 0], starts, "right") - 1
            plain = (before < 0) | (starts >= added[before, 1])
            starts, ends = starts[plain], ends[plain]
            total += np.bincount(np.searchsorted(offsets, added[:, 0], "right") - 1, minlength=len(total))
        _, one, place = np.unique(RangeHash(data).of(starts, ends), return_index=True, return_inverse=True)
        order = np.argsort(starts[one] - ends[one], kind="stable")
        firsts, lengths = starts[one][order], (ends - starts)[one][order]
        counts, group = np.empty(len(one), np.int64), np.cumsum(lengths) // GROUP
        for some in np.split(np.arange(len(one)), np.flatnonzero(np.diff(group)) + 1):
            if len(some):
                if len(self.steps) > KEPT:
                    self._restart()
                counts[order[some]] = self._count_pieces(data, firsts[some], lengths[some])
        return total + np.bincount(np.searchsorted(offsets, starts, "right") - 1, counts[place], len(total)).astype(np.int64)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null ones have none. Long texts are read in parts."""
        found = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_blocks(texts, BLOCK):
            if len(data) <= 2 * BLOCK:
                found.append(self.count(data, offsets))
                continue
            # A piece starts at each single blank between small letters, whatever came before.
            small = (data >= ord("a")) & (data <= ord("z"))
            cuts = np.flatnonzero((data[1:-1] == ord(" ")) & small[:-2] & small[2:]) + 1
            cuts = cuts[np.flatnonzero(np.diff(cuts // BLOCK, prepend=0))]
            edges = np.concatenate([[0], cuts, [len(data)]])
            found.append(np.array([sum(int(self.count(data[a:b], np.array([0, b - a]))[0]) for a, b in zip(edges, edges[1:]))]))
        return np.concatenate(found)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (doc_id and text; other columns are left out).

    ``tokenizer`` is the text of a tokenizer.json. The counts are those of the tokens that its
    library gives for the whole text, without special ones at either end; the strings of
    special tokens inside a text count as these tokens. A null text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = shared.value.count_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.selectExpr("doc_id", "text", "cast(coalesce(octet_length(text), 0) as long) n_bytes")
    return sized.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
