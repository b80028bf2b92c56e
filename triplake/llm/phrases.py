"""Mines phrases whose words occur together more often than their parts let one expect.

Phrases grow by one word at a time. Those of n words are pairs of neighbouring, overlapping
phrases of n - 1 words, and both of a pair must be frequent themselves. The most frequent
ones are ranked, and their ranks address tiles of a table of pairs: a tile that holds many
pairs is counted by one dense ``bincount``, all others as sorted coordinates. Frequent
pairs are then ranked anew for the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.hashing import LOWER, RangeHash, mix, text_blocks, word_spans
from triplake.llm.storage import written

LONGEST = 4

#: Bytes that end a phrase, and those of words.
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORDS = ~ENDS & ~np.isin(np.arange(256), [*b" \t"])

#: Ranks to a side of a tile, tiles to a side of the table, and cells to a pair in a tile worth counting densely.
SIDE, TILES, SPARSE = 512, 16, 32

#: Bits of the filter of frequent phrases. It never loses one; a fuller filter only lets more pairs through to be counted.
FILTER_BITS = 1 << 27

#: Bytes of text counted together.
BLOCK = 1 << 22


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of the phrases that two overlapping ones make."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each block of text: ids of its words within their language, whether the next word goes on, and where they are."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names = [name.encode() for name in langs.dictionary.to_pylist()]
        # Mixed, so that a word which is another language's name gets an id of its own there.
        salts = mix(np.concatenate([RangeHash(np.frombuffer(name, np.uint8)).of(np.array([0]), np.array([len(name)])) for name in names] or [np.zeros(0, np.uint64)]))
        lang_of = langs.indices.to_numpy()
        for first, last, data, offsets in text_blocks(batch.column("text"), BLOCK):
            data = LOWER[data]
            starts, ends, own = word_spans(data, offsets, WORDS)
            lang = np.repeat(lang_of[first:last], np.diff(own))
            breaks = np.cumsum(ENDS[data], dtype=np.int64)[starts]
            goes_on = np.zeros(len(starts), bool)
            goes_on[:-1] = breaks[1:] == breaks[:-1]
            goes_on[own[1:][own[1:] > 0] - 1] = False
            yield mix(RangeHash(data).of(starts, ends) + salts[lang]), goes_on, data, starts, ends, lang, names


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's words with their counts, and for each language the count of all, without a word."""
    names = ["id", "lang", "phrase", "n"]
    for ids, _, data, starts, ends, lang, langs in _word_ids(batches):
        found, one, counts = np.unique(ids, return_index=True, return_counts=True)
        spoken = pa.array(langs).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), spoken.take(pa.array(lang[one])), _strings(data, starts[one], ends[one]), pa.array(counts)], names=names)
        all_words = np.bincount(lang, minlength=len(langs))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(langs), pa.int64()), spoken, pa.nulls(len(langs), pa.string()), pa.array(all_words)], names=names)


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs. ``ranked`` has the most frequent ids, commonest first."""
    order = np.argsort(ranked)

    def rank(ids: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(ranked, ids, sorter=order), len(ranked) - 1)
        return np.where(ranked[order[at]] == ids, order[at], -1) if len(ranked) else np.full(len(ids), -1)

    rows, columns = rank(left), rank(right)
    known = (rows >= 0) & (columns >= 0)
    tiles = np.where(known, rows // SIDE * TILES + columns // SIDE, TILES * TILES).astype(np.uint16)
    by_tile = np.argsort(tiles, kind="stable")
    sizes = np.bincount(tiles, minlength=TILES * TILES + 1)
    ends, out = np.cumsum(sizes), []
    dense = np.flatnonzero(sizes[:-1] * SPARSE >= SIDE * SIDE)
    rest = np.ones(len(left), bool)
    for tile in dense:
        own = slice(ends[tile] - sizes[tile], ends[tile])
        rest[own] = False
        own = by_tile[own]
        cells = np.bincount(rows[own] % SIDE * SIDE + columns[own] % SIDE)
        hit = np.flatnonzero(cells)
        out.append((ranked[tile // TILES * SIDE + hit // SIDE], ranked[tile % TILES * SIDE + hit % SIDE], cells[hit]))
    own = by_tile[rest]
    _, one, counts = np.unique(_joined(left[own], right[own]), return_index=True, return_counts=True)
    out.append((left[own][one], right[own][one], counts))
    return tuple(np.concatenate(c) for c in zip(*out))


def _frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the low bits of each id, gathered by Spark; its size is fixed."""
    bits = phrases.selectExpr(f"(id & {FILTER_BITS - 1}) + 1 bit")
    pages = bits.groupBy(F.expr("bitmap_bucket_number(bit) - 1 page")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit)) bits")).toArrow()
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for page, own in zip(pages.column("page").to_pylist(), pages.column("bits").to_pylist()):
        found[page * len(own) : (page + 1) * len(own)] = np.frombuffer(own, np.uint8)
    return found


def _frequent_pairs(texts: DataFrame, parts: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times, as ids of both parts and their own: left, right, n, id."""
    context = texts.sparkSession.sparkContext
    ranked = parts.orderBy(F.desc("n"), "id").limit(SIDE * TILES).select("id").toArrow().column("id").to_numpy()
    shared = context.broadcast((_frequent_filter(parts), ranked.view(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranked = shared.value
        for ids, goes_on, *_ in _word_ids(batches):
            whole = goes_on
            for k in range(1, length - 1):
                ids, whole = _joined(ids[:-1], ids[1:]), whole[:-1] & goes_on[k:]
            low = ids & np.uint64(FILTER_BITS - 1)
            known = frequent[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1 == 1
            at = np.flatnonzero(whole[:-1] & known[:-1] & known[1:])
            left, right, counts = count_pairs(ids[at], ids[at + 1], ranked)
            yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts)], names=["left", "right", "n"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(left, right).view(np.int64))], names=["left", "right", "n", "id"])

    counted = texts.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n")).where(f"n >= {least}")
    return counted.mapInArrow(number, "left long, right long, n long, id long")


def _longer(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with their words, and the counts of the parts on either side of each cut."""
    first = parts.selectExpr("id left", "lang", "phrase", "n left_n", "heads")
    second = parts.selectExpr("id right", "last", "n right_n", "tails")
    return pairs.join(first, "left").join(second, "right").selectExpr(
        "id", "lang", "concat(phrase, ' ', last) phrase", "last", "n", "left", "right",
        "array_append(heads, left_n) heads", "array_prepend(tails, right_n) tails",
    )


#: The lowest score of all cuts, the first of equal ones: its score, place and both counts.
_WEAKEST_CUT = """array_min(transform(arrays_zip(heads, tails), (c, k) -> struct(
    cast(cast(n as decimal(20, 0)) * 2000000 div (cast(c.heads as decimal(20, 0)) + c.tails) as long) score, k, c.heads l, c.tails r)))"""


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; other columns are left out. A null text is empty, a null lang
    is ``und``. Capitals A to Z count as small letters. Phrases do not reach over line breaks or ``. , ; : ! ?``.
    A phrase counts if it occurs ``least`` times (``a``). The score compares ``a`` with the counts
    ``l`` and ``r`` of its two parts, at the cut where they are commonest, in millionths of their mean.
    A phrase is left out if a longer one around it has ``covered`` percent of its count. ``n``
    is the number of all words of the language. Ties in score go by count, then phrase.
    """
    texts = docs.selectExpr("coalesce(lang, 'und') lang", "coalesce(text, '') text")
    words = texts.mapInArrow(_count_words, "id long, lang string, phrase string, n long")
    words = written(words.groupBy("id", "lang", "phrase").agg(F.sum("n").alias("n")).where(f"phrase is null or n >= {least}"), "words")
    empty = "cast(array() as array<long>)"
    parts = words.where("phrase is not null").selectExpr("id", "lang", "phrase", "phrase last", "n", f"{empty} heads", f"{empty} tails")
    levels = []
    for length in range(2, LONGEST + 1):
        parts = written(_longer(_frequent_pairs(texts, parts, length, least), parts), f"phrases-{length}")
        levels.append(parts)
    left = []
    for own, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            around = longer.selectExpr("explode(array(left, right)) id", "n longer").groupBy("id").agg(F.max("longer").alias("longer"))
            own = own.join(around, "id", "left").where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(n as decimal(20, 0)) * {int(covered)}").drop("longer")
        left.append(own)
    found = left[0].unionByName(left[1]).unionByName(left[2]).selectExpr("lang", "phrase", "n a", f"{_WEAKEST_CUT} cut")
    ranked = found.selectExpr("lang", "phrase", "a", "cut.*").selectExpr(
        "*", "row_number() over (partition by lang order by score desc, a desc, phrase) place"
    ).where(f"place <= {int(top)}")
    totals = words.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").selectExpr("lang", "cast(place as long) rank", "phrase", "a", "l", "r", "n", "score")
