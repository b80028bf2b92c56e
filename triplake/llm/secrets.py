"""Finds credentials in texts and links the parts of those that only count together."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Kinds that are reported wherever they stand: pattern, and a test of each match ``p.hit``.
PLAIN = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "length(regexp_extract(p.hit, {pattern}, 2)) >= 6",
    ),
    "access": (r"AKIA[A-Z0-9]+", "length(p.hit) >= 20"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", "true"),
}

#: Parts that are weak alone. An identifier, or an access key, makes a bare key near it
#: count; an endpoint near both is reported with them.
IDENTIFIER = r"(?i:client|account|tenant|user|key)_?(?i:id)\x20*[:=]\x20*[A-Za-z0-9_.@-]{4,}"
BARE_KEY = r"(?<![A-Za-z0-9/+=])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])[A-Za-z0-9/+]{32,64}(?![A-Za-z0-9/+=])"
ENDPOINT = r"https?://[A-Za-z0-9._-]+(?::[0-9]+)?"

_SPANS = "array<struct<start: long, kind: int, end: long>>"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Matches that are placed together. Growing an array copies it, so long lists grow in parts.
PART = 128


def _found(kind: int, pattern: str, test: str = "true", when: str = "true") -> str:
    """SQL for the matches of a pattern in ``text``, left to right, with their places in code points.

    Splitting at the matches gives what lies between them, so adding up lengths
    gives each start: first of every PART matches, then of those within. Texts without a
    match cost one scan.
    """
    quoted = _quoted(pattern)
    test = test.replace("{pattern}", quoted)
    parts = f"""transform(array(zip_with(split(text, {quoted}, -1), regexp_extract_all(text, {quoted}, 0),
        (gap, hit) -> named_struct('gap', length(gap), 'hit', hit))),
        all -> transform(sequence(0, (size(all) - 1) div {PART}), i -> slice(all, i * {PART} + 1, {PART})))[0]"""
    starts = """aggregate(parts, named_struct('at', 0L, 'starts', cast(array() as array<long>)),
        (s, part) -> named_struct('at', aggregate(part, s.at, (n, p) -> n + p.gap + coalesce(length(p.hit), 0)), 'starts', array_append(s.starts, s.at)),
        s -> s.starts)"""
    placed = f"""aggregate(part, named_struct('at', start, 'spans', cast(array() as {_SPANS})),
        (s, p) -> named_struct(
            'at', s.at + p.gap + coalesce(length(p.hit), 0),
            'spans', case when p.hit is not null and {test}
                then array_append(s.spans, named_struct('start', s.at + p.gap, 'kind', {kind}, 'end', s.at + p.gap + length(p.hit)))
                else s.spans end),
        s -> s.spans)"""
    return f"""
        case when {when} and text rlike {quoted}
            then transform(array({parts}), parts -> flatten(zip_with(parts, {starts}, (part, start) -> {placed})))[0]
        else cast(array() as {_SPANS}) end"""


def _near(spans: str, others: str, reach: int) -> str:
    """SQL for those ``spans`` that lie within ``reach`` characters of any of the ``others``.

    The others are put in order and cut into parts of PART, so that a span is compared
    with the few parts that it can reach and not with every other span of a long text.
    """
    parts = f"""transform(array(array_sort({others})), all -> transform(sequence(0, greatest(0, size(all) - 1) div {PART}), i -> slice(all, i * {PART} + 1, {PART})))[0]"""
    bounded = f"transform({parts}, part -> named_struct('start', part[0].start, 'end', array_max(transform(part, o -> o.end)), 'part', part))"
    close = f"{{0}}.start < s.end + {reach} and s.start < {{0}}.end + {reach}"
    return f"""case when size({spans}) = 0 or size({others}) = 0 then cast(array() as {_SPANS}) else transform(array({bounded}), parts ->
        filter({spans}, s -> exists(parts, p -> {close.format('p')} and exists(p.part, o -> {close.format('o')}))))[0] end"""


def find_secrets(docs: DataFrame, reach: int = 400) -> DataFrame:
    """Adds the arrays ``assign``, ``access``, ``hex`` and ``linked`` of (start, kind, end) to each row.

    ``docs`` has a text column; a null text is an empty one. Places are in code
    points from 0, the end exclusive. Matches of one kind do not overlap; those of
    different kinds may. ``linked`` joins weak parts by the distance between their
    spans: a bare key counts with an identifier or access key within ``reach``
    characters, an endpoint with a bare key that counts. Everything is found inside
    the row, without a shuffle, so neither a hot source nor a long text gathers rows.
    """
    kept = [f"`{c}`" for c in docs.columns if c not in ("text", "assign", "access", "hex", "linked", "identifier", "bare", "endpoint")]
    plain = [f"{_found(i, *PLAIN[kind])} {kind}" for i, kind in enumerate(PLAIN)]
    docs = docs.selectExpr(*kept, "coalesce(text, '') text")
    docs = docs.selectExpr("*", *plain, f"{_found(3, IDENTIFIER)} identifier")
    docs = docs.selectExpr("*", f"{_found(4, BARE_KEY, when='size(access) + size(identifier) > 0')} bare")
    docs = docs.selectExpr("* except (bare)", f"{_near('bare', 'concat(access, identifier)', reach)} bare")
    docs = docs.selectExpr("*", f"{_found(5, ENDPOINT, when='size(bare) > 0')} endpoint")
    return docs.selectExpr(
        "* except (identifier, bare, endpoint)",
        f"""case when size(bare) = 0 then bare else concat(
            {_near('identifier', 'bare', reach)}, bare, {_near('endpoint', 'bare', reach)}) end linked""",
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the plain kinds, a digest of their spans, and all spans as text."""
    names = "element_at(array('assign', 'access', 'hex', 'identifier', 'key', 'endpoint'), s.kind + 1)"
    joined = f"array_join(transform(array_sort({{}}), s -> concat({names}, ':', s.start, ':', s.end)), ',')"
    return find_secrets(docs.select("doc_id", "text")).selectExpr(
        "doc_id", "cast(size(assign) as long) n_assign", "cast(size(access) as long) n_access", "cast(size(hex) as long) n_hex",
        f"sha2({joined.format('concat(assign, access, hex)')}, 256) base_sha256",
        f"{joined.format('concat(assign, access, hex, linked)')} spans",
    )


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, each run of overlapping spans replaced by ``mark``; null texts stay null."""
    found = find_secrets(docs.selectExpr("struct(*) kept", "text")).selectExpr(
        "kept", "text", "array_sort(concat(assign, access, hex, linked)) spans"
    )
    # Cutting a string walks it from its start, so a stretch is cut out for every PART spans and these are cut from it.
    none = "cast(array() as array<string>)"
    stretch = "substring(text, cast(s.at + 1 as int), cast(array_max(transform(part, p -> p.end)) - s.at as int))"
    replaced = f"""aggregate(part, named_struct('at', s.at, 'parts', {none}),
        (t, p) -> named_struct('at', greatest(t.at, p.end), 'parts', case when p.start >= t.at
            then concat(t.parts, array(substring(stretch, cast(t.at - s.at + 1 as int), cast(p.start - t.at as int)), {_quoted(mark)}))
            else t.parts end),
        t -> named_struct('at', t.at, 'parts', array_append(s.parts, array_join(t.parts, ''))))"""
    masked = f"""
        case when size(spans) = 0 then kept.text else aggregate(
            transform(sequence(0, greatest(0, size(spans) - 1) div {PART}), i -> slice(spans, i * {PART} + 1, {PART})),
            named_struct('at', 0L, 'parts', {none}),
            (s, part) -> transform(array({stretch}), stretch -> {replaced})[0],
            s -> concat(array_join(s.parts, ''), substring(text, cast(s.at + 1 as int)))) end"""
    columns = [f"{masked} text" if c == "text" else f"kept.`{c}`" for c in docs.columns]
    return found.selectExpr(*columns)
