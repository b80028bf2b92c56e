"""Vector and URL operators against brute force, on made-up rows."""

import re

import numpy as np
import pytest

from triplake.llm import near_vectors, url_rules, vector_search

SCHEMA = "vec_id long, embedding array<float>, links string"


def made_up_vectors(n=600, width=24):
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((n, width)).astype(np.float32)
    for i in range(0, 200, 2):  # near copies at many distances, exact and scaled copies
        rows[i + 1] = rows[i] + rng.uniform(0, 0.7) * rng.standard_normal(width)
    rows[300:330], rows[330:340] = rows[0], 2 * rows[0]
    return rows


ODD = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], []]


def table(spark, rows):
    given = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(len(rows) + i, v, "x") for i, v in enumerate(ODD)]
    return spark.createDataFrame(given, SCHEMA)


def cosines(rows):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    return unit @ unit.T


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rows = made_up_vectors()
    monkeypatch.setattr(near_vectors, "BLOCK", 128)
    near = cosines(rows) >= 0.9
    root = np.arange(len(rows))
    for _ in range(50):
        root = np.array([root[near[i]].min() for i in range(len(rows))])
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table(spark, rows)).collect()}
    assert len(found) == len(rows) + len(ODD)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(found)))
    assert near_vectors.near_duplicate_vectors(table(spark, rows).limit(0)).count() == 0


def test_search_finds_the_nearest(spark, monkeypatch):
    rows = made_up_vectors()
    monkeypatch.setattr(vector_search, "VECTORS", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    vectors, score = table(spark, rows), cosines(rows)
    found = vector_search.nearest_vectors(vectors.union(vectors.where("vec_id < 5")), vectors.where("vec_id % 10 = 0"), 5).collect()
    hits = 0
    for q in range(0, len(rows), 10):
        best = sorted((-round(score[q, i], 12), i) for i in range(len(rows)) if i != q)[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(score[q, r.vec_id] - r.score) < 1e-9 for r in mine)
        hits += len({i for _, i in best} & {r.vec_id for r in mine})
    assert hits >= 0.98 * 5 * 60
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_urls_equal_trying_every_rule(spark):
    urls = [
        None, "", "no scheme/en/", "http://", "http://com", "http://COM/x", "https://a.Example.com/en/1?q=/fr/", "http://www.example.com/en/2#x",
        "http://x.www.example.com/en/2", "http://notexample.com/en/", "http://example.com/english", "http://b.net/es/1", "http://b.net/ES/1",
        "http://b.net/fr", "http://b.org/fr/", "http://best-pills.shop.org/a", "http://spills.org/a", "http://b.org/Login", "http://u@b.org:80?x", "http://b.org/a://c/" + "y" * 9000,
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rows = url_rules.judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path = re.match(r"(?:.*?://([^/?#]*)([^?#]*))?", urls[r.page_id] or "").groups(default="")
        host = host.lower()
        fits = [(len(n), n, v) for n, v in url_rules.PREFIXES for h, p in [(n.partition("/")[0], "/" + n.partition("/")[2])] if f".{host}".endswith(f".{h}") and path.startswith(p)]
        plain = [p for name, _, _, p, _ in url_rules.default_rules() if name is None and re.search(p, host + path)]
        expected = max(fits)[1:] if fits else (None, "block" if plain else "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *expected)
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_a_rule_without_a_word_is_refused(spark):
    pages = spark.createDataFrame([(1, "http://a_b.com/")], "page_id long, url string")
    with pytest.raises(ValueError, match="literal word"):
        url_rules.judge_urls(pages, [(None, "block", 0, "_", [])])
