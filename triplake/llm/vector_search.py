"""Nearest neighbours by cosine, screened by one-bit codes of randomly rotated vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplake.llm.storage import written
from triplake.llm.vectors import HAS_DIRECTION, matrix, rotation, unit

#: Rows of a block of vectors and of a block of queries, which meet in one task.
VECTORS, QUERIES = 8192, 4096

#: Standard errors by which an estimate may miss; one in 370 misses by more.
WIDTH = 3.0


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit rows, and each row's inner product with its own code."""
    turned = rows @ rotation(rows.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(rows.shape[1])


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of unit ``queries`` (rows) with coded vectors (columns), and the columns' error bounds."""
    width = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(width)).astype(np.float32)
    bound = WIDTH * np.sqrt(np.maximum(0, 1 - fit**2) / max(1, width - 1)) / fit
    return turned @ signs.T / (np.sqrt(width) * fit).astype(np.float32), bound + 1e-6


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table.column("query_id").is_valid().to_numpy()
        rows, ids = unit(matrix(table.column("embedding"))), table.column("vec_id").fill_null(0).to_numpy()
        queries, query_ids = rows[asks], table.column("query_id").filter(pa.array(asks)).to_numpy()
        rows, ids = rows[~asks], ids[~asks]
        found = []
        if len(rows):
            codes, fit = encode(rows)
            for at in range(0, len(queries), 256):
                near, bound = estimate(codes, fit, queries[at : at + 256])
                for query, own, guess in zip(queries[at : at + 256], query_ids[at : at + 256], near):
                    guess = np.where(ids == own, -np.inf, guess)
                    some = np.argpartition(-guess, min(4 * k, len(guess) - 1))[: 4 * k]
                    floor = np.sort((rows[some[ids[some] != own]] * query).sum(1))[-k:]
                    pick = np.flatnonzero(guess + bound >= (floor[0] if len(floor) == k else -np.inf))
                    pick = pick[ids[pick] != own]
                    score = (rows[pick] * query).sum(1)
                    best = np.lexsort((ids[pick], -score))[:k]
                    found.append((np.full(len(best), own), ids[pick][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors of largest cosine: query_id, rank, vec_id, score.

    Both tables have vec_id (long) and embedding (array of float); other columns
    are ignored. A query's own vec_id is no candidate. Vectors that are null, zero
    or hold a null or non-finite part take no part, nor do null ids, and only
    vectors of equal length are compared. Ties go to the smaller vec_id, repeated
    rows count once, and with fewer than ``k`` candidates all are returned.

    Every block of vectors meets every block of queries in one task. There codes
    of one bit a dimension estimate all cosines, and vectors whose estimate could
    still reach the query's ``k`` nearest are scored exactly. Of vectors that are
    equal only the ``k + 1`` smallest ids can matter, so the rest never leave
    their partition.
    """
    rows = vectors.where(HAS_DIRECTION).where("vec_id is not null").selectExpr("cast(vec_id as long) vec_id", "embedding")
    rows = rows.selectExpr("*", "dense_rank() over (partition by embedding order by vec_id) place").where(f"place <= {k + 1}")
    rows = written(rows.select("embedding", "vec_id").distinct(), "vectors")
    asked = queries.where(HAS_DIRECTION).where("vec_id is not null").selectExpr("cast(vec_id as long) query_id", "embedding").distinct()
    asked = written(asked, "queries")
    down, across = (max(1, -(-df.count() // size)) for df, size in ((rows, VECTORS), (asked, QUERIES)))
    cells = rows.selectExpr(
        f"pmod(xxhash64(vec_id), {down}) down", f"explode(sequence(0, {across - 1})) across", "cast(null as long) query_id", "vec_id", "embedding"
    ).unionByName(asked.selectExpr(
        f"explode(sequence(0L, {down - 1}L)) down", f"cast(pmod(xxhash64(query_id), {across}) as int) across", "query_id", "cast(null as long) vec_id", "embedding"
    ))
    best = cells.selectExpr("*", "size(embedding) width").groupBy("down", "across", "width").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    return best.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score desc, vec_id) rank", "vec_id", "score"
    ).where(f"rank <= {k}")
