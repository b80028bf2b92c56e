"""Exact money and distance aggregates, as Spark SQL expressions.

Summing doubles is order dependent, and rounding a double mean to cents is
unstable at half-cent ties (1.005 is stored as 1.00499...). These aggregates
cast each value to ``decimal(28, 6)``, sum exactly, and round half away from
zero, so results are the same for any partitioning or input order.

Values that have no such decimal are summed apart, as doubles, and added at the
end: NaN and infinities, which must show in the result, and magnitudes of 1e22
and more, where neighbouring doubles already lie two million apart. Every helper
is a declarative aggregate, so Spark still aggregates partially before the shuffle.

The helpers return SQL text for ``selectExpr`` / ``F.expr``: one expression is
handed to the JVM whole instead of being assembled call by call.
"""

from __future__ import annotations

EXACT_TYPE = "DECIMAL(28,6)"
_LIMIT = "1e22"


def partial_sum(x: str) -> str:
    """Aggregate: unrounded exact sum as ``decimal(38, 6)``; null when no value is exact."""
    return f"sum(CASE WHEN abs({x}) < {_LIMIT} THEN CAST({x} AS {EXACT_TYPE}) END)"


def loose_sum(x: str) -> str:
    """Aggregate: double sum of the values that have no exact decimal; null when all have one."""
    return f"sum(CASE WHEN NOT abs({x}) < {_LIMIT} THEN {x} END)"


def ratio(a: str, b: str, scale: int = 2) -> str:
    """Decimal ``a / b`` rounded half away from zero; null when ``b`` is 0.

    The whole part is split off first, so that the fraction keeps all the digits
    that its rounding depends on, however large ``a`` is.
    """
    rest = f"(({a}) % nullif({b}, 0))"
    return f"(round((({a}) - {rest}) / nullif({b}, 0), 0) + round({rest} / nullif({b}, 0), {int(scale)}))"


def exact_sum(x: str, scale: int | None = 2) -> str:
    """Aggregate: sum skipping nulls; NaN if any value is NaN; null if all are null.

    Rounded half away from zero to ``scale`` decimals (unrounded when None).
    """
    return finish_sum(partial_sum(x), loose_sum(x), scale)


def exact_mean(x: str, scale: int = 2) -> str:
    """Aggregate: mean skipping nulls, with the rounding and NaN rules of ``exact_sum``."""
    return finish_mean(partial_sum(x), loose_sum(x), f"count({x})", scale)


def with_loose(exact: str, dec_sum: str, loose: str) -> str:
    """``exact`` as a double, or the double sum of both parts where some values had no decimal."""
    return f"CASE WHEN {loose} IS NULL THEN CAST({exact} AS DOUBLE) ELSE {loose} + coalesce(CAST({dec_sum} AS DOUBLE), 0D) END"


def finish_sum(dec_sum: str, loose: str, scale: int | None = 2) -> str:
    """A sum with the public rules, from its exact and its double part."""
    return with_loose(dec_sum if scale is None else f"round({dec_sum}, {int(scale)})", dec_sum, loose)


def finish_mean(dec_sum: str, loose: str, n: str, scale: int = 2) -> str:
    """A mean with the public rules, from both parts of the sum and the non-null count."""
    return (
        f"CASE WHEN {loose} IS NULL THEN CAST({ratio(dec_sum, n, scale)} AS DOUBLE) "
        f"ELSE ({loose} + coalesce(CAST({dec_sum} AS DOUBLE), 0D)) / {n} END"
    )
