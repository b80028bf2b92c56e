"""Mixes document sources to target sizes by entropy balancing, keeping languages near their share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.hashing import mix
from triplake.llm.storage import written

#: Most copies of a document.
COPIES = 3

#: About so many documents are rounded together.
BLOCK = 1024


def source_targets(cells: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """One row per source: source, documents, source_size, target.

    ``cells`` has source, n (documents) and size. The sources in order of code points,
    null last, have the ``weights`` in turn and share the whole size by them. No target is
    over COPIES times its source's size; the others share what is left. The highest level
    that any count of capped sources allows is the one at which all of it is shared.
    """
    cases = " ".join(f"when {i} then {w}D" for i, w in enumerate(weights))
    sources = cells.groupBy("source").agg(F.sum("n").alias("documents"), F.sum("size").alias("source_size"))
    sources = sources.selectExpr(
        "*", f"case (row_number() over (order by source nulls last) - 1) % {len(weights)} {cases} end weight", "sum(source_size) over () whole"
    )
    sources = sources.selectExpr(
        "*",
        f"{COPIES} * (sum(source_size) over (order by source_size / weight, source nulls last) - source_size) capped",
        "sum(weight) over (order by source_size / weight desc, source desc nulls first) sharing",
    )
    sources = sources.selectExpr("*", "max((whole - capped) / sharing) over () level")
    return sources.selectExpr("source", "documents", "source_size", f"least({COPIES}D * source_size, level * weight) target")


def _rated(tilted: DataFrame) -> DataFrame:
    """Adds each cell's ``rate`` for given tilts of the languages, and how strongly it answers to its own (``bend``).

    A source's own multiplier is the highest level that any count of capped cells allows.
    """
    order = "partition by source order by tilt desc, lang nulls last rows between"
    levels = tilted.selectExpr(
        "*",
        f"""try_divide(target - {COPIES} * (sum(size) over ({order} unbounded preceding and current row) - size),
            sum(size * exp(tilt)) over ({order} current row and unbounded following)) level""",
    )
    rates = levels.selectExpr(
        "* except (level)", f"case when source_size > 0 then least({COPIES}D, exp(tilt) * max(level) over (partition by source)) else 0D end rate"
    )
    free = rates.selectExpr("*", f"if(rate < {COPIES}, size * rate, 0D) free")
    return free.selectExpr("* except (free)", "free - coalesce(try_divide(free * free, sum(free) over (partition by source)), 0D) bend")


def balanced_rates(cells: DataFrame) -> DataFrame:
    """Adds the ``rate`` at which the documents of each cell are taken.

    ``cells`` has one row per source and language: source, lang, size, source_size and
    target. Of all rates that meet the sources' targets, the balanced ones are closest to
    one in relative entropy, each word counting alike, plus half the squared relative
    change of each language's words. They are exponentials of one multiplier per source
    and one per language, up to COPIES. The convex dual is solved by Newton's steps on the
    languages' multipliers, each by its own curvature; the sources' follow exactly, so the
    targets hold after any step. A step is one Spark job over the cells, and the steps
    shrink at least by a fixed factor, as each curvature outweighs its row of the others.
    """
    tilted = cells.selectExpr("*", "0D tilt", "1D moved")
    while True:
        rated = written(_rated(tilted), "rates")
        if rated.where("moved > 1e-4").isEmpty():
            return rated.drop("tilt", "moved", "bend")
        sums = rated.groupBy("lang").agg(F.max("tilt").alias("old"), F.expr("sum(size) own"), F.expr("sum(size * rate) taken"), F.expr("sum(bend) bend"))
        # Rounded, so that sums added up in another order give the same rates.
        steps = sums.selectExpr("lang named", "round(old - coalesce(try_divide(taken - own * (1 - old), bend + own), 0D), 6) tilt", "old")
        tilted = rated.drop("tilt", "moved", "rate", "bend").join(steps, F.expr("lang <=> named")).selectExpr("* except (named, old)", "abs(tilt - old) moved")


def _round(table: pa.Table) -> pa.Table:
    """Whole copies next to the rates, the largest documents first.

    Each document is drawn with its rate, raised or lowered by what it and all smaller
    ones still need to meet the target. On average that is its rate, so no document is
    shut out for its size, and what large ones add or leave is made up for by the smaller ones.
    """
    size, tie = table.column("size").to_numpy(), table.column("tie").to_numpy()
    order = np.lexsort((tie, -size))
    size, tie, rate = size[order], tie[order], table.column("rate").to_numpy()[order]
    copies = np.minimum(COPIES, np.floor(rate + 1e-9)).astype(np.int64)
    share = np.where(rate - copies > 1e-9, rate - copies, 0)
    left = np.cumsum((share * size)[::-1])[::-1]
    draws, due = mix(tie.view(np.uint64) + np.arange(len(tie), dtype=np.uint64)) / 2.0**64, left[0]
    for i in np.flatnonzero(share):
        if draws[i] < share[i] * (due / left[i] if left[i] else 1):
            copies[i] += 1
            due -= size[i]
    given = np.empty_like(copies)
    given[order] = copies
    return table.select(["row", "size", "source_size", "target", "rate"]).append_column("copies", pa.array(given))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), carried: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document: row, size, source_size, target, rate, copies.

    ``docs`` has doc_id, text, lang and source; ``row`` holds the ``carried`` columns, all
    unless given, whatever their names. The size is the number of words, 0 for a null or
    blank text; a null source or language is one of its own. A source's sizes times copies
    add up to its target but for about one small document in every BLOCK documents, and
    each document is taken at the rate of its source and language, whatever its size.
    Equal inputs give equal results, however their rows lie.
    """
    row = f"struct({', '.join(f'`{c}`' for c in carried)})" if carried else "struct(*)"
    sized = docs.selectExpr(
        f"{row} row", "source", "lang", r"cast(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) as long) size", "xxhash64(doc_id, text) tie"
    )
    cells = written(sized.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum("size").alias("size")), "cells")
    targets = source_targets(cells, weights).withColumnRenamed("source", "own")
    rates = balanced_rates(cells.drop("n").join(targets, F.expr("source <=> own")).drop("own"))
    rates = rates.drop("size").withColumnsRenamed({"source": "own", "lang": "named"})
    rows = sized.join(rates, F.expr("source <=> own and lang <=> named"))
    rows = rows.selectExpr("row", "size", "source_size", "target", "rate", "tie", "source", f"pmod(tie, 1 + documents div {BLOCK}) block")
    given = sized.select("row").schema["row"].dataType.simpleString()
    return rows.groupBy("source", "block").applyInArrow(_round, f"row {given}, size long, source_size long, target double, rate double, copies long")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix_sources(docs, weights).where("copies > 0")
    return taken.selectExpr("row", "explode(sequence(1, copies)) copy").select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it."""
    sized = mix_sources(docs, carried=["doc_id"])
    return sized.selectExpr("row.doc_id", "size", "source_size", "target", "size * copies taken")
