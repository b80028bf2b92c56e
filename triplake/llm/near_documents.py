"""Near-duplicate documents by word shingles: sketch, band, estimate, then verify.

Each document's set of shingles is sketched by registers that hold the smallest
of as many exponentially distributed hashes, on a logarithmic scale (a SetSketch).
Sketches of two sets agree in a register with about their Jaccard similarity, so
documents that share a band of registers are candidates. A likelihood over all
registers rules out most wrong candidates, and the full sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.hashing import mix, shingle_sets, text_blocks
from triplake.llm.storage import written

#: Registers in a band, and bands: at a similarity of 0.8 all bands differ in 1 pair of 20,000.
BAND, BANDS = 5, 25
REGISTERS = BAND * BANDS

#: Base of the registers' scale, rate of the exponential hashes, largest register.
SCALE, RATE, TOP = 1.001, 20.0, 65535

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set of 64-bit hashes.

    The registers of a union are the larger ones of its parts.
    """
    if not sets:
        return np.zeros((0, REGISTERS), np.uint16)
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for j in range(REGISTERS):
        least[:, j] = np.minimum.reduceat(items * _FACTORS[j] + _TERMS[j], starts)
    waits = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether rows of registers ``a`` and ``b`` leave a similarity of ``threshold`` possible.

    The counts of larger, smaller and equal registers have a likelihood for every
    similarity, given the sets' sizes. A pair stays unless some lower similarity is
    over ``e**10`` times likelier than the likeliest one from the threshold up.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    jaccard = np.linspace(0, 1, 101)[None, :] * most[:, None]

    def ahead(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE)

    up, down = ahead(share - (1 - share) * jaccard), ahead(1 - share - share * jaccard)
    chance = [np.log(np.clip(p, 1e-6, 1)) for p in (up, down, 1 - up - down)]
    fit = more * chance[0] + less * chance[1] + (a.shape[1] - more - less) * chance[2]
    high = np.where(jaccard >= threshold - 0.005, fit, -np.inf).max(1)
    return (most >= threshold) & (high >= fit.max(1) - 10)


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


_SKETCHED = "doc_id long, n_shingles long, node long, registers binary, bands array<long>"


def _sketch(words: int):
    salts = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                registers = sketches([sets[i] for i in full])
                bands = np.zeros((len(full), BANDS), np.uint64)
                for j in range(BAND):
                    bands = mix(bands + registers[:, j::BAND][:, :BANDS] + salts)
                nodes, packed, keys = ([None] * len(sets) for _ in range(3))
                for row, i in enumerate(full):
                    nodes[i], packed[i], keys[i] = _fingerprint(sets[i]), registers[row].tobytes(), bands[row].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "registers", "bands"],
                )

    return run


def _estimate(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                size_a, size_b = (batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))
                yield batch.select(["a", "b"]).filter(pa.array(may_reach(a, b, size_a, size_b, threshold)))

    return run


def _verify(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[s for *_, data, offsets in text_blocks(batch.column(c)) for s in shingle_sets(data, offsets, words)] for c in ("ta", "tb")]
            keep = []
            for node_a, node_b, a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), *sets):
                shared = len(a) + len(b) - len(np.union1d(a, b))
                same = len(a) and len(b) and _fingerprint(a) == node_a and _fingerprint(b) == node_b
                keep.append(bool(same and 100 * shared >= percent * (len(a) + len(b) - shared)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                sets = [s.astype(np.int64) for s in shingle_sets(data, offsets, words)]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, last - first), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Groups documents whose shingle sets are linked by a similarity of ``percent`` / 100.

    ``docs`` has doc_id (long) and text; other columns are ignored. A null or blank
    text has no shingles and is linked with nothing; a text of fewer than ``words``
    words has its whole sequence as its one shingle. Returns for each row doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links, its own
    included) and kept (doc_id = component_id; a null doc_id without links is kept).
    Repeated rows give repeated results.

    Documents with equal sets are one node from the start, so exact copies cost
    nothing later. In each band's bucket every node is compared with a few pivots
    only. Where this leaves a bucket's nodes in several components, shingles that no
    other such node has bound how similar a node can be to any other. Nodes that
    cannot reach the threshold are settled; the rest meet the node with the fewest
    shingles of its own, the likely original of a family of copies. Of what is then
    left in different components, two nodes can only be linked if they share one of
    their rarest shingles, as many as the threshold lets them differ in and one more;
    those pairs are compared one by one, so no link between components is lost.
    """
    text = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = written(text.mapInArrow(_sketch(words), _SKETCHED), "sketches")
    nodes = found.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    nodes = written(nodes, "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.expr("min(node) low"), F.expr("max(node) high"), F.expr("min_by(node, xxhash64(node)) any"))
    buckets = written(members.join(shared.where("low < high"), "band"), "buckets")
    # Only nodes that share a bucket are ever compared. Their texts are fetched once; both lists grow with the corpus.
    holders = buckets.select("node").distinct().join(nodes.select("node", F.col("doc_id").alias("own")), "node")
    shared_texts = written(text.join(holders.hint("merge"), F.expr("doc_id <=> own")).select("node", "text"), "shared-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        sketch = nodes.select("node", "registers", "n")
        pairs = (
            pairs.where("a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
            .join(sketch.toDF("a", "ra", "na"), "a").join(sketch.toDF("b", "rb", "nb"), "b")
        )
        pairs = written(pairs.mapInArrow(_estimate(percent / 100), "a long, b long"), "candidates")
        texts = written(texts_of(pairs.selectExpr("a node").union(pairs.selectExpr("b node")).distinct()), "texts")
        return written(
            pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").mapInArrow(_verify(words, percent), "a long, b long"), "links"
        )

    def texts_of(some: DataFrame) -> DataFrame:
        return some.join(shared_texts, "node")

    def shingles_of(some: DataFrame) -> DataFrame:
        return texts_of(some.select("node").distinct()).mapInArrow(_shingles(words), "node long, shingles array<long>").selectExpr("node", "explode(shingles) shingle")

    def unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
        """Bucket members with their components, for buckets that have several."""
        placed = members.join(roots, "node", "left").withColumn("root", F.expr("coalesce(root, node)"))
        mixed = placed.groupBy("band").agg(F.expr("min(root) < max(root) several")).where("several").select("band")
        return written(placed.join(mixed, "band"), "unsettled")

    links = linked(buckets.select("node", F.explode(F.array("low", "high", "any")).alias("b")).toDF("a", "b"))
    members = unsettled(buckets.select("band", "node"), connected_components(links))
    private = (
        shingles_of(members).groupBy("shingle").agg(F.expr("min(node) node"), F.expr("max(node) other"))
        .where("node = other").groupBy("node").agg(F.count("*").alias("own"))
    )
    sizes = written(nodes.select("node", "n").join(members.select("node").distinct(), "node").join(private, "node", "left").selectExpr("node", "n", "n - coalesce(own, 0) common", "coalesce(own, 0) own"), "sizes")
    members = members.join(sizes, "node")
    least = members.groupBy("band").agg(F.min("n").alias("least"))
    able = members.join(least, "band").where(f"100 * common >= {percent} * (n + greatest(least, common) - common)")
    able = written(able.select("band", "node", "root", "own", "n", "least"), "able")
    centre = able.groupBy("band").agg(F.expr("min_by(struct(node, root), struct(own, node)) centre"))
    stars = able.join(centre, "band").where("root <> centre.root").selectExpr("node a", "centre.node b")
    links = links.unionByName(linked(stars))
    rest = unsettled(able.select("band", "node", "n", "least"), connected_components(links))
    held = shingles_of(rest)
    rare = held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    rare = rare.selectExpr(
        "node", "shingle", "row_number() over (partition by node order by holders, shingle) place", "count_if(holders = 1) over (partition by node) own"
    )
    needed = f"ceil({percent} * (n + greatest(least, {percent} * n / 100)) / {100 + percent})"
    ends = rest.groupBy("node", "root").agg(F.max("n").alias("n"), F.min("least").alias("least"), F.expr(f"max(n - {needed} + 1) reach"))
    rare = rare.join(ends, "node").where("place <= reach").withColumn("common", F.expr("n - own")).where(f"100 * common >= {percent} * (n + greatest(least, common) - common)")
    rare = written(rare.select("shingle", "node", "root", "n", "common"), "rare")
    shared = "least(common, common_b)"
    across = rare.join(rare.toDF("shingle", "b", "other", "n_b", "common_b"), "shingle").where(f"100 * {shared} >= {percent} * (n + n_b - {shared})")
    links = links.unionByName(linked(across.where("root < other").selectExpr("node a", "b")))
    roots = connected_components(links)

    groups = nodes.select("node", "doc_id").join(roots, "node", "left").selectExpr("node", "doc_id", "coalesce(root, node) root")
    first = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = written(groups.join(first, "root").select("node", "component_id"), "groups")
    return found.select("doc_id", "n_shingles", "node").join(groups, "node", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) component_id", "doc_id <=> coalesce(component_id, doc_id) kept"
    )


def distinct_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document of smallest doc_id stays.

    All columns are kept. Documents without words stay. Of rows that repeat a doc_id
    one stays; rows without a doc_id all stay unless they are linked to another document.
    """
    kept = written(near_duplicates(docs, percent, words).where("kept").selectExpr("doc_id id").distinct(), "kept")
    # The list of kept documents grows with the corpus, so it is merged and never broadcast.
    # Rows that repeat a doc_id lie together after that, so choosing one moves no text again.
    rows = docs.selectExpr("struct(*) row", "cast(doc_id as long) id")
    known = rows.where("id is not null").join(kept.where("id is not null").hint("merge"), "id")
    once = known.selectExpr("row", "row_number() over (partition by id order by xxhash64(row.text)) place").where("place = 1")
    unnamed = rows.where("id is null").join(kept.where("id is null").selectExpr("id none"), F.expr("id <=> none"), "left_semi")
    return once.select("row.*").unionByName(unnamed.select("row.*"))
