"""Cross-entropy difference: how much more a text resembles a target than the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triplake.llm.hashing import text_blocks

#: Longest n-gram, in bytes. An n-gram is an integer: its length above LENGTH bits, its bytes below.
ORDER, LENGTH = 5, 40

#: Weight of the shorter context's estimate, as a count.
BACKOFF = 8.0

#: Bytes of text that look up their n-grams together, so that common ones are looked up once.
BLOCK = 1 << 23


def _ending(grams: np.ndarray, n: int) -> np.ndarray:
    """The n-grams of the last ``n`` bytes of ``grams``."""
    return grams & ((1 << 8 * n) - 1) | n << LENGTH


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct longest n-grams that end at each byte within its text, each byte's place among them, and its text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    before, codes = np.arange(len(data)) - offsets[text], data.astype(np.int64)
    grams = codes | np.minimum(before + 1, ORDER) << LENGTH
    for k in range(1, ORDER):
        grams[k:] |= np.where(before[k:] >= k, codes[:-k] << 8 * k, 0)
    coded = pa.array(grams).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy(), text


def _documents(rows: pa.Table) -> pa.Table:
    """The documents among a block's rows, each with its model: twice its half, plus one if it is of the target."""
    marks = rows.column("wanted")
    docs, wanted = rows.filter(pc.invert(marks)), rows.filter(marks).column("doc_id")
    model = 2 * docs.column("half").to_numpy() + pc.is_in(docs.column("doc_id"), value_set=wanted.combine_chunks()).to_numpy()
    return docs.append_column("model", pa.array(model))


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(grams, return_inverse=True)
    return grams, np.stack([np.bincount(place, c, len(grams)) for c in counts.T], axis=1)


def _all_lengths(block: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """A block's n-grams of every length, the empty one included, with their counts in the four models."""
    grams, counts = _summed(*map(np.concatenate, zip(*parts)))
    for n in range(ORDER, -1, -1):
        own = grams >> LENGTH == n
        columns = [np.full(own.sum(), block), grams[own], *counts[own].astype(np.int64).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "gram", "n0", "n1", "n2", "n3"])
        if n:
            grams, counts = _summed(np.where(own, _ending(grams, n - 1), grams), counts)


_COUNTED = pa.schema([(name, pa.int64()) for name in ("block", "gram", "n0", "n1", "n2", "n3")])


def _count(rows: pa.Table) -> pa.Table:
    docs, parts = _documents(rows), []
    model = docs.column("model").to_numpy()
    for first, last, data, offsets in text_blocks(docs.column("text")):
        grams, place, text = _grams(data, offsets)
        parts.append((grams, np.bincount(place * 4 + model[first:last][text], minlength=4 * len(grams)).reshape(-1, 4)))
    return pa.Table.from_batches(_all_lengths(rows.column("block")[0].as_py(), parts) if parts else [], _COUNTED)


def losses(own: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Negative log probability of the last byte of each of ``own`` in every model, from the counts of the sorted ``grams``."""
    chance = np.full((len(own), counts.shape[1]), 1 / 256)
    for n in range(1, ORDER + 1):
        long = own >> LENGTH >= n
        ending = _ending(own[long], n)
        seen, context = (counts[np.searchsorted(grams, g)] for g in (ending, _ending(ending >> 8, n - 1)))
        chance[long] = (seen + BACKOFF * chance[long]) / (context + BACKOFF)
    return -np.log(chance)


def _score(rows: pa.Table, seen: pa.Table) -> pa.Table:
    docs = _documents(rows)
    order = np.argsort(seen.column("gram").to_numpy())
    grams = seen.column("gram").to_numpy()[order]
    counts = np.stack([seen.column(f"n{k}").to_numpy()[order] for k in range(4)], axis=1).astype(np.float64)
    other, parts = 2 * (1 - docs.column("model").to_numpy() // 2), []
    for first, last, data, offsets in text_blocks(docs.column("text")):
        own, place, text = _grams(data, offsets)
        loss, size, model = losses(own, grams, counts), np.diff(offsets), other[first:last][text]
        background, target = (np.bincount(text, loss[place, model + kind], last - first) / np.maximum(size, 1) for kind in (0, 1))
        parts.append(np.stack([size, target, background, target - background]))
    size, *means = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0))
    return pa.table([docs.column("doc_id"), pa.array(size.astype(np.int64)), *map(pa.array, means)], names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Scores every document: doc_id, n_tokens, target_loss, background_loss, score.

    ``docs`` has doc_id and text, ``target`` the doc_id of the documents that stand for
    the wanted text; other columns are ignored. Two models of equal make, one of the
    target and one of all other documents, predict each byte of the UTF-8 text from
    the four before it, so they share one vocabulary and know no unseen words. The
    score is the mean difference of their losses; lower is more like the target.
    Null and empty texts have no tokens and score 0. Repeated rows count as often as
    they come.

    All whole documents are counted, in two halves by doc_id, and each document is
    scored by the half that it is not in, so none is scored by its own counts. Every
    n-gram has a count of its own, in a table that grows with the corpus; blocks of
    documents fetch the counts of the n-grams they hold.
    """
    size = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    block = f"cast(pmod(xxhash64(cast(doc_id as long), 7), {1 + size // BLOCK}) as long) block"
    texts = docs.selectExpr(block, "cast(doc_id as long) doc_id", "text", "cast(pmod(xxhash64(cast(doc_id as long)), 2) as long) half", "false wanted")
    marks = target.selectExpr(block, "cast(doc_id as long) doc_id", "cast(null as string) text", "0L half", "true wanted")
    # Texts and marks meet in their block. Both steps below group the same rows, so they are dealt out once.
    rows = texts.union(marks).groupBy("block")
    grams = rows.applyInArrow(_count, "block long, gram long, n0 long, n1 long, n2 long, n3 long")
    grams = grams.selectExpr("block", "gram", *(f"sum(n{k}) over (partition by gram) n{k}" for k in range(4)))
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    return rows.cogroup(grams.groupBy("block")).applyInArrow(_score, schema)
