"""A quality classifier without labels: noisy heuristics vote, their accuracies are estimated, a scorer learns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.hashing import LOWER, NOT_SPACE, WORD_BYTES, RangeHash, text_blocks, word_spans

#: Documents that the linear scorer is fitted on at most, and its weights.
SAMPLE, ROWS = 8000, 1 << 16

#: Each labeller votes 0 (poor) from its first limit up, 1 (good) up to its second, else not at
#: all. Most faults show in several measures, which is how the texts tell whom to trust.
LIMITS = {
    "symbols": (0.15, 0.05),  # words with marks other than ordinary punctuation
    "capitals": (0.3, 0.05),  # words in capitals only
    "shouts": (0.1, 0.02),  # words ending in several exclamation marks
    "repeats": (0.1, 0.05),  # words equal to the one before
    "bars": (0.1, 0.02),  # words without a letter or digit
    "commonest": (0.35, 0.3),  # share of the most frequent word
    "long": (0.92, 0.85),  # words of more than three bytes; ordinary text and code have many short ones
    "again": (0.3, 0.15),  # pairs of words that the text had before
}

#: Shares of votes 0, 1 and none that poor and good texts are thought to get before any is seen,
#: the share of good texts, and how many texts this belief counts for.
START, GOOD, BELIEF = np.array([[0.3, 0.6, 0.1], [0.03, 0.9, 0.07]]), 0.8, 20

_KIND = np.zeros(256, np.uint8)
_KIND[WORD_BYTES] = 1
_KIND[[ord(c) for c in "#$%&*|<>{}[]\\^~=+_@"]] = 2


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The labellers' measures of each text, NaN where it has too few words for one."""
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    counts, text = np.diff(first), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = RangeHash(LOWER[data]).of(starts, ends)

    def within(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[ends] - sums[starts]

    letters, capitals = (data >= 97) & (data <= 122) | (data >= 0x80), (data >= 65) & (data <= 90)
    same = np.zeros(len(starts), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    loud = np.zeros(len(starts), bool)
    loud[ends - starts >= 2] = ((data[ends - 1] == 33) & (data[np.maximum(ends - 2, 0)] == 33))[ends - starts >= 2]
    flags = [within(_KIND[data] == 2) > 0, (within(capitals) > 1) & (within(letters) == 0), loud, same, within(_KIND[data] == 1) == 0]
    names = list(LIMITS)
    out = np.zeros((len(counts), len(LIMITS)))
    for k, flag in enumerate(flags):
        out[:, k] = np.bincount(text, flag, len(counts)) / np.maximum(counts, 1)
    for i in np.flatnonzero(counts >= 20):
        own = hashes[first[i] : first[i + 1]]
        out[i, names.index("commonest")] = np.unique(own, return_counts=True)[1].max() / counts[i]
        out[i, names.index("again")] = 1 - len(np.unique(own[:-1] * np.uint64(3) + own[1:])) / (counts[i] - 1)
    out[:, names.index("long")] = np.bincount(text, ends - starts > 3, len(counts)) / np.maximum(counts, 1)
    out[counts < 20, names.index("commonest")] = out[counts < 20, names.index("again")] = out[counts == 0] = np.nan
    return out


def votes(measured: np.ndarray) -> np.ndarray:
    """0, 1 or 2 (no vote) of each labeller, packed as the digits of a base-3 number."""
    bad, good = np.array(list(LIMITS.values())).T
    cast = np.where(measured >= bad, 0, np.where(measured <= good, 1, 2))
    return cast @ 3 ** np.arange(len(LIMITS))


def label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability of good quality for each pattern of votes, by expectation-maximisation.

    Poor and good texts each have their own shares of every labeller's votes, and
    labellers err independently. The shares come from the counts of all texts; START
    and GOOD weigh as much as BELIEF texts. A labeller that fires on many texts in which
    the others see no fault therefore loses its say.
    """
    cast = np.stack([patterns[:, None] // 3 ** np.arange(len(LIMITS)) % 3 == vote for vote in range(3)], axis=2).astype(float)
    shares, share = np.repeat(START[:, None], len(LIMITS), axis=1), GOOD
    for _ in range(steps):
        poor_log, good_log = np.einsum("pkv,ckv->cp", cast, np.log(shares))
        good = 1 / (1 + np.exp(np.clip(poor_log - good_log, -500, 500)) * (1 - share) / share)
        seen = np.einsum("cp,pkv->ckv", np.stack([1 - good, good]) * counts, cast)
        shares = (seen + BELIEF * START[:, None]) / (seen.sum(2, keepdims=True) + BELIEF)
        share = (counts @ good + BELIEF * GOOD) / (counts.sum() + BELIEF)
    return good


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words, runs of marks and word shapes of each text, with weights of length one."""
    low, shape = LOWER[data], np.where(_KIND[data] != 1, data, np.where((data >= 65) & (data <= 90), 1, 2)).astype(np.uint8)
    found = []
    for kind, codes in ((WORD_BYTES, low), (~WORD_BYTES & NOT_SPACE, data), (NOT_SPACE, shape)):
        starts, ends, first = word_spans(data, offsets, kind)
        if kind is NOT_SPACE:
            starts, ends = np.concatenate([np.maximum(ends - 3, starts)]), ends
        found.append(((RangeHash(codes).of(starts, ends) + np.uint64(len(found))) % np.uint64(ROWS), first))
    for i in range(len(offsets) - 1):
        rows, n = np.unique(np.concatenate([h[f[i] : f[i + 1]] for h, f in found]).astype(np.int64), return_counts=True)
        weight = np.sqrt(n)
        yield rows, weight / max(1.0, np.sqrt((weight**2).sum()))


def fit_scorer(texts: pa.Array, good: np.ndarray, passes: int = 5) -> np.ndarray:
    """Weights of a logistic scorer, the last one its offset, for soft labels."""
    weights, squares = np.zeros(ROWS + 1), np.full(ROWS + 1, 1e-2)
    rows = [x for *_, data, offsets in text_blocks(texts) for x in _features(data, offsets)]
    for k in range(passes):
        for i in np.random.default_rng(k).permutation(len(rows)):
            own, value = np.append(rows[i][0], ROWS), np.append(rows[i][1], 1.0)
            change = (1 / (1 + np.exp(-(weights[own] @ value))) - good[i]) * value
            squares[own] += change**2
            weights[own] -= 0.3 * change / np.sqrt(squares[own])
    return weights


_MEASURED = "doc_id long, votes long"


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(votes(measures(data, offsets)))], names=["doc_id", "votes"])


def score_quality(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """Scores each document without any labels: doc_id, votes, label (posterior), score, good.

    ``docs`` has doc_id and text; other columns are ignored. All whole documents vote,
    and the counts of vote patterns, 3 to the number of labellers at most, give the
    labellers' accuracies. The posteriors of the SAMPLE documents of smallest hash train
    a hashed linear scorer, which then scores every whole text from 0 (poor) to 1. A
    null or blank text has no faults to vote on and scores as the scorer's offset. ``good`` says that
    the score is ``least`` or more.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    seen = docs.mapInArrow(_vote, _MEASURED).groupBy("votes").count().toArrow().sort_by("votes")
    patterns, counts = seen.column(0).to_numpy(), seen.column(1).to_numpy()
    good = label_model(patterns, counts)
    some = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = docs.join(F.broadcast(some.distinct()), "doc_id").select("doc_id", "text").toArrow().sort_by("doc_id")
    own = np.concatenate([np.zeros(0, np.int64), *(votes(measures(d, o)) for *_, d, o in text_blocks(sample.column("text")))]) if sample.num_rows else np.zeros(0, np.int64)
    weights = fit_scorer(sample.column("text"), good[np.searchsorted(patterns, own)]) if sample.num_rows else np.zeros(ROWS + 1)
    shared = spark.sparkContext.broadcast((patterns, good, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, good, weights = shared.value
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                cast = votes(measures(data, offsets))
                score = 1 / (1 + np.exp(-np.array([weights[r] @ w + weights[-1] for r, w in _features(data, offsets)])))
                label = good[np.minimum(np.searchsorted(patterns, cast), len(good) - 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *map(pa.array, (cast, label, score))], names=["doc_id", "votes", "label", "score"])

    scored = docs.mapInArrow(run, "doc_id long, votes long, label double, score double")
    return scored.selectExpr("*", f"score >= {least} good")
