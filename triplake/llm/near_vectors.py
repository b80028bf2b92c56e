"""Near-duplicate vectors, found by counting collisions in sorted one-dimensional projections."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.storage import written
from triplake.llm.vectors import HAS_DIRECTION, matrix, rotation, unit

#: Rows of a block; two blocks meet in one task.
BLOCK = 8192

#: Most projections, the share of pairs at the threshold that may be missed, ranks in a step of a window.
PROJECTIONS, MISSED, STEP = 32, 1e-4, 64


@functools.lru_cache(8)
def calibrated(width: int, cosine: float) -> tuple[float, int]:
    """Half the width of a window, and the collisions that a pair at ``cosine`` reaches but for a share of MISSED.

    The difference of two such unit vectors has a known length and any direction,
    so random directions show how often its projections fall within the window.
    """
    used = min(width, PROJECTIONS)
    length = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    half = 1.35 * length / np.sqrt(width)
    ways = np.random.default_rng(7).standard_normal((100_000, width))
    ways *= length / np.sqrt((ways * ways).sum(1, keepdims=True))
    hits = np.sort((np.abs(ways[:, :used]) <= half).sum(1))
    return half, int(hits[int(MISSED * len(hits))])


def _reach(inputs, count: int) -> np.ndarray:
    """Bits set in at least ``count`` of the inputs, by adding single bits in parallel.

    The sum starts at a power of two less ``count``, so the power's bit shows the answer.
    """
    top = max(1, int(count).bit_length())
    while (1 << top) < PROJECTIONS + 1:
        top += 1
    sums: list[list[np.ndarray]] = [[] for _ in range(top + 2)]

    def add(k: int, bits: np.ndarray) -> None:
        sums[k].append(bits)
        while len(sums[k]) == 3:
            a, b, c = sums[k]
            odd = a ^ b
            sums[k] = [odd ^ c]
            sums[k + 1].append((a & b) | (odd & c))
            k += 1

    for bits in inputs:
        add(0, bits)
    for k in range(top):
        if ((1 << top) - count) >> k & 1:
            add(k, np.full_like(bits, ~np.uint64(0)))
    for k in range(top):
        if len(sums[k]) == 2:
            a, b = sums[k]
            sums[k] = [a ^ b]
            add(k + 1, a & b)
    return np.bitwise_or.reduce(sums[top]) if sums[top] else np.zeros_like(bits)


def colliding_pairs(left: np.ndarray, right: np.ndarray, cosine: float):
    """Yields index pairs of unit rows that share enough windows; each row of ``left`` centres its own."""
    width = left.shape[1]
    half, count = calibrated(width, cosine)
    turn = rotation(width)[:, : min(width, PROJECTIONS)]
    mine, other = left @ turn, right @ turn
    words = -(-len(right) // 64)
    steps = np.arange(0, len(right) + STEP, STEP)
    before, order = [], np.sort(other, axis=0)
    for j in range(turn.shape[1]):
        rank = np.empty(words * 64, np.int64)
        rank[np.argsort(other[:, j], kind="stable")] = np.arange(len(right))
        rank[len(right) :] = len(right) + STEP
        before.append(np.packbits(rank[None, :] < steps[:, None], axis=1, bitorder="little").view(np.uint64))
    for at in range(0, len(left), 512):
        def windows():
            for j, table in enumerate(before):
                low = np.searchsorted(order[:, j], mine[at : at + 512, j] - half) // STEP
                high = -(-np.searchsorted(order[:, j], mine[at : at + 512, j] + half, "right") // STEP)
                yield table[high] ^ table[low]

        hits = _reach(windows(), count)
        row, word = np.nonzero(hits)
        bits = np.unpackbits(hits[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        yield row[which] + at, word[which] * 64 + bit


def _link(cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[0].as_py(), key[1].as_py()
        rows, nodes, copies = unit(matrix(table.column("embedding"))), table.column("node").to_numpy(), table.column("copies").to_numpy()
        side = table.column("block").to_numpy()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        order = np.argsort(nodes)
        root[order] = np.arange(len(rows))
        if len(left) and len(right):
            for a, b in colliding_pairs(rows[left], rows[right], cosine):
                for at in range(0, len(a), 1 << 17):
                    i, j = left[a[at : at + (1 << 17)]], right[b[at : at + (1 << 17)]]
                    if low == high:
                        i, j = i[i < j], j[i < j]
                    near = (rows[i] * rows[j]).sum(1) >= cosine
                    i, j = i[near], j[near]
                    links += np.bincount(i, copies[j], len(rows)).astype(np.int64) + np.bincount(j, copies[i], len(rows)).astype(np.int64)
                    while len(i):
                        least = np.minimum(root[i], root[j])
                        np.minimum.at(root, order[root[i]], least)
                        np.minimum.at(root, order[root[j]], least)
                        root = root[order[root]]
                        open_ = root[i] != root[j]
                        i, j = i[open_], j[open_]
        while (root != root[order[root]]).any():
            root = root[order[root]]
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some], "root": nodes[order[root]][some]})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links vectors of at least this cosine: vec_id, n_links, component_id, kept for each row.

    ``vectors`` has vec_id (long) and embedding (array of float); other columns are
    ignored. Vectors that are null, zero or hold a null or non-finite part link with
    nothing; neither do vectors of different lengths. Repeated rows link with each
    other. component_id is the smallest vec_id reachable by links, the row's own
    included, and kept says that it is the row's own.

    Equal vectors are one node from the start. All nodes are dealt into blocks, and
    each pair of blocks meets in one task: windows around each vector in sorted
    projections are counted as bit sets, pairs with enough collisions are compared
    exactly, and only link counts and one edge a node leave the task. The work
    grows with the square of the number of distinct vectors.
    """
    rows = vectors.selectExpr("cast(vec_id as long) vec_id", f"case when {HAS_DIRECTION} then embedding end embedding")
    nodes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    nodes = written(nodes.selectExpr("xxhash64(embedding) node", "*"), "nodes")
    blocks = max(1, -(-nodes.count() // BLOCK))
    dealt = nodes.selectExpr(f"pmod(node, {blocks}) block", f"explode(sequence(0L, {blocks - 1}L)) other", "node", "copies", "embedding", "size(embedding) width")
    links = dealt.selectExpr("least(block, other) low", "greatest(block, other) high", "*").groupBy("low", "high", "width").applyInArrow(
        _link(cosine), "node long, links long, root long"
    )
    links = written(links, "links")
    roots = connected_components(links.selectExpr("node a", "root b"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.select("node", "vec_id", "copies").join(counts, "node", "left").join(roots, "node", "left").selectExpr(
        "node", "vec_id", "copies - 1 + coalesce(links, 0) n_links", "coalesce(root, node) root"
    )
    first = groups.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    groups = written(groups.join(first, "root").select("node", "n_links", "component_id"), "groups")
    rows = rows.selectExpr("vec_id", "case when embedding is not null then xxhash64(embedding) end node")
    return rows.join(groups, "node", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0) n_links", "coalesce(component_id, vec_id) component_id", "vec_id <=> coalesce(component_id, vec_id) kept"
    )
