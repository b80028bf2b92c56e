"""Phrases against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from triplake.llm import phrases

DOCS = "doc_id long, text string, lang string, id string, n string"


def plain(rows, least, covered, top):
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent, found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}, []
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                score, _, left, right = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, le, r, total[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(4)
    # Some words are names of other languages.
    vocabulary = ["New", "york", "city", "of", "the", "é", "漢", "w.x", "a", "b", "en", "fr", "und"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(vocabulary, weights=[9] * 13 + [1] * 30, k=rng.randrange(0, 80)))
        for phrase in ("kick the bucket now", "new  york\tcity", "ha ha ha ha ha"):
            text = text.replace(f" w{rng.randrange(9)} ", f" {phrase}{rng.choice([' ', ', ', chr(10)])}")
        rows.append((i, text, rng.choice(["en", "fr", None]), "x", "x"))
    rows += [(900, None, "en", "x", "x"), (901, "", "de", "x", "x"), (902, " . ", None, "x", "x"), rows[0], (903, "z" * 100_000 + " a b" * 500, "en", "x", "x")]
    found = phrases.collocations(spark.createDataFrame(rows, DOCS), least=5, covered=80, top=120)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 80, 120)


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**63, 3000).astype(np.uint64) * np.uint64(2)
    left, right = (ids[np.minimum(rng.geometric(0.01, 50_000), 2999)] for _ in "lr")
    expected = Counter(zip(left.tolist(), right.tolist()))
    for ranked in (ids[:2000], ids[:0]):
        for sparse in (phrases.SPARSE, 10**9):
            monkeypatch.setattr(phrases, "SPARSE", sparse)
            found = list(zip(*(c.tolist() for c in phrases.count_pairs(left, right, ranked))))
            assert {(a, b): n for a, b, n in found} == expected and len(found) == len(expected)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
