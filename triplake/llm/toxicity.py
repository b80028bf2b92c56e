"""A convolutional text classifier over hashed word embeddings, trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.hashing import LOWER, WORD_BYTES, RangeHash, text_blocks, word_spans
from triplake.llm.storage import written

#: Labelled documents that the model is fitted on at most; those of smallest hash are taken.
SAMPLE = 8000

#: Bytes of the longest text that the model is fitted on. Texts of any length are scored whole.
LONGEST = 50_000

#: Labelled texts of all languages that count along with each language's own.
BELIEF = 100

#: Embedding rows and width, filter widths in words, filters of each width.
ROWS, WIDTH, WIDTHS, FILTERS = 1 << 16, 8, (1, 2, 3), 8

#: Training texts that a word or stem must be in to count; rarer ones only name their texts.
FEWEST = 4

#: Scores that a language's threshold is chosen from.
THRESHOLDS = np.arange(0.1, 0.91, 0.05)

#: Beginnings, in bytes, by which longer words are known besides their whole.
STEMS = (5, 6, 7, 8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (whole, then stems; row 0 is empty), and the texts' offsets among the words."""
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    hashes, last = RangeHash(LOWER[data]), np.uint64(ROWS - 1)
    rows = np.zeros((len(starts), 1 + len(STEMS)), np.int32)
    rows[:, 0] = hashes.of(starts, ends) % last + np.uint64(1)
    for k, stem in enumerate(STEMS, 1):
        longer = np.flatnonzero(ends - starts > stem)
        rows[longer, k] = (hashes.of(starts[longer], starts[longer] + stem) + np.uint64(k)) % last + np.uint64(1)
    return rows, first


@dataclass
class TextClassifier:
    """Words to embeddings, filters over neighbouring words, their maxima to a logistic score."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, rows: np.ndarray, first: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Largest response of every filter in each text, where it is, and the padded embeddings."""
        reach, texts = max(WIDTHS) - 1, len(first) - 1
        counts = np.diff(first)
        begin = first[:-1] + np.arange(texts) * (reach + 1)
        padded = np.zeros((len(rows) + texts * (reach + 1) + reach, WIDTH), np.float32)
        at = np.arange(len(rows)) + np.repeat(np.arange(texts) * (reach + 1), counts)
        for k in range(rows.shape[1]):
            padded[at] += self.embeddings[rows[:, k]]
        n = len(padded) - reach
        out = np.concatenate([sum(padded[k : k + n] @ f[k] for k in range(len(f))) for f in self.filters], axis=1) + self.biases
        best = np.maximum.reduceat(out, begin, axis=0) if texts else np.zeros((0, out.shape[1]), np.float32)
        where = np.array([out[b : b + c + 1].argmax(0) + b for b, c in zip(begin, counts)]) if places else None
        return np.maximum(best, 0), where, padded

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        best, *_ = self.pooled(*features(data, offsets))
        return 1 / (1 + np.exp(-(best @ self.weights + self.offset[0]).astype(np.float64)))


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 8, seed: int = 1) -> TextClassifier:
    """Trains on whole texts. Embeddings start from how much oftener a word's texts are labelled 1."""
    rng, texts = np.random.default_rng(seed), texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    rows, counts = [], []
    for _, _, data, offsets in text_blocks(texts):
        r, first = features(data, offsets)
        rows.append(r), counts.extend(np.diff(first))
    rows, first = np.concatenate([*rows, np.zeros((0, 1 + len(STEMS)), np.int32)]), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    share = min(max(float(labels.mean()) if len(labels) else 0.5, 1e-3), 0.999)
    seen, ones = np.zeros(ROWS), np.zeros(ROWS)
    for i, label in enumerate(labels):
        own = np.unique(rows[first[i] : first[i + 1]])
        seen[own] += 1
        ones[own] += label
    embeddings = rng.normal(0, 0.05, (ROWS, WIDTH)).astype(np.float32)
    embeddings[:, 0] = np.log((ones + 30 * share) / (seen + 30) / share)
    embeddings[seen < FEWEST] = 0
    rows[seen[rows] < FEWEST] = embeddings[0] = 0
    filters = [rng.normal(0, 0.1, (w, WIDTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    total = FILTERS * len(WIDTHS)
    model = TextClassifier(embeddings, filters, np.full(total, -0.5, np.float32), np.full(total, 0.1, np.float32), np.array([-2.0], np.float32))
    parts = [model.embeddings, *model.filters, model.biases, model.weights, model.offset]
    squares = [np.full_like(p, 1e-3) for p in parts]

    def step(k: int, gradient: np.ndarray, where=slice(None)) -> None:
        squares[k][where] += gradient**2
        parts[k][where] -= (0.05 if k else 0.02) * gradient / np.sqrt(squares[k][where])

    for _ in range(passes if len(labels) else 0):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            own = np.concatenate([rows[first[i] : first[i + 1]] for i in some])
            cut = np.concatenate([[0], np.cumsum(first[some + 1] - first[some])])
            best, where, padded = model.pooled(own, cut, places=True)
            error = (1 / (1 + np.exp(-(best @ model.weights + model.offset[0]))) - labels[some]) / len(some)
            back = error[:, None] * model.weights * (best > 0)
            source = np.full(len(padded), -1)
            source[np.arange(len(own)) + np.repeat(np.arange(len(some)) * max(WIDTHS), np.diff(cut))] = np.arange(len(own))
            moved = np.zeros((len(own), WIDTH), np.float32)
            for w, f in enumerate(model.filters):
                mine = slice(w * FILTERS, (w + 1) * FILTERS)
                change = np.zeros_like(f)
                for k in range(len(f)):
                    change[k] = np.einsum("tf,tfd->df", back[:, mine], padded[where[:, mine] + k])
                    word = source[where[:, mine] + k]
                    np.add.at(moved, word[word >= 0], (back[:, mine, None] * f[k].T[None])[word >= 0])
                step(1 + w, change)
            step(len(parts) - 3, back.sum(0))
            step(len(parts) - 2, best.T @ error)
            step(len(parts) - 1, error.sum(keepdims=True))
            hit = np.flatnonzero(np.abs(moved).sum(1))
            touched, place = np.unique(own[hit], return_inverse=True)
            gradient = np.zeros((len(touched), WIDTH), np.float32)
            np.add.at(gradient, place.reshape(len(hit), -1), moved[hit][:, None, :])
            gradient[touched == 0] = 0
            step(0, gradient, touched)
    return model


def _scores(model: TextClassifier, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(model.score(data, offsets) for *_, data, offsets in text_blocks(texts))])


def calibrated_thresholds(counts: pa.Table) -> dict[str, float]:
    """The threshold of best F1 for each language; '' is for texts without one, and for languages not seen.

    ``counts`` has lang, toxic, reached (how many of THRESHOLDS the score reaches) and count.
    The texts of all languages together weigh as much as BELIEF texts of each, so a language
    with few labels stays near the common threshold and one with many finds its own.
    """
    langs, found = np.array(counts.column("lang").to_pylist(), object), {}
    toxic, reached, n = (counts.column(c).to_numpy() for c in ("toxic", "reached", "count"))
    for lang in ["", *sorted({x for x in langs if x})]:
        own = n * (langs == lang) + BELIEF * n / max(1, n.sum())
        over = [own * (reached > k) for k in range(len(THRESHOLDS))]
        f1 = [2 * (o * toxic).sum() / max(1e-9, (own * toxic).sum() + o.sum()) for o in over]
        best = np.flatnonzero(np.isclose(f1, max(f1)))
        found[lang] = float(THRESHOLDS[best[len(best) // 2]])
    return found


def _labelled(labels: DataFrame) -> DataFrame:
    return labels.where("toxic is not null and doc_id is not null").selectExpr("doc_id", "cast(toxic as double) toxic").distinct()


def _fit_sample(docs: DataFrame, labels: DataFrame) -> tuple[TextClassifier, DataFrame]:
    """The classifier without thresholds, and the doc_id of the documents that it was fitted on."""
    some = _labelled(labels).orderBy(F.xxhash64("doc_id", F.lit(5))).limit(SAMPLE)
    rows = docs.where(f"coalesce(octet_length(text), 0) <= {LONGEST}").select("doc_id", "text")
    table = rows.join(F.broadcast(some), "doc_id").selectExpr("doc_id", "text", "toxic", "xxhash64(doc_id) tie").toArrow().sort_by("tie")
    table = table.filter(pa.array(np.arange(table.num_rows) % 5 != 4))
    return fit(table.column("text"), table.column("toxic").to_numpy()), docs.sparkSession.createDataFrame(table.select(["doc_id"]))


def _thresholds(scored: DataFrame, labels: DataFrame, fitted: DataFrame) -> dict[str, float]:
    """Thresholds from the scores (doc_id, lang, score) of all labelled documents that did not fit the model."""
    limits = ", ".join(f"{t!r}D" for t in THRESHOLDS.tolist())
    known = scored.join(_labelled(labels), "doc_id").join(F.broadcast(fitted), "doc_id", "left_anti")
    counts = known.selectExpr("lang", "toxic", f"cast(size(filter(array({limits}), t -> score >= t)) as long) reached").groupBy("lang", "toxic", "reached").count()
    return calibrated_thresholds(counts.toArrow())


def train_toxicity(docs: DataFrame, labels: DataFrame) -> TextClassifier:
    """Fits the classifier on a bounded sample of labelled documents, then thresholds by language on all others.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id and toxic (0 or 1; null rows are
    left out). Four fifths of the SAMPLE labelled documents of smallest hashes fit the
    model, without texts over LONGEST bytes. Every other labelled document calibrates the
    thresholds. Without labels every score is low.
    """
    model, fitted = _fit_sample(docs, labels)
    model.thresholds = _thresholds(_scored(docs, model, ["doc_id", "lang"]).selectExpr("row.*", "score"), labels, fitted)
    return model


def _scored(docs: DataFrame, model: TextClassifier, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(_scores(shared.value, batch.column("text")))], names=["row", "score"])

    rows = docs.selectExpr(f"struct({', '.join(f'`{c}`' for c in keep)}) row", "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def _judged(scored: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    quoted = {lang.replace("\\", "\\\\").replace("'", "\\'"): t for lang, t in thresholds.items() if lang}
    cases = "".join(f" when '{lang}' then {t}D" for lang, t in quoted.items())
    limit = f"case row.lang{cases} else {thresholds.get('', 0.5)}D end" if cases else f"{thresholds.get('', 0.5)}D"
    return scored.selectExpr("row", "score", f"score >= {limit} toxic")


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Each row of ``docs`` with its toxicity: row, score, toxic.

    ``row`` holds all columns, whatever their names; text and lang are used. The score
    (0 to 1) depends on the whole text only, and a null text is an empty one. ``toxic``
    compares it with the language's threshold.
    """
    return _judged(_scored(docs, model, docs.columns), model.thresholds)


def rate_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trains on the labelled ones of ``docs`` and judges all: row, score, toxic.

    Gives what ``train_toxicity`` and ``score_toxicity`` give, but scores every document only
    once: the scores are stored, and the labels are joined to them and not to the texts. ``keep``
    names the columns in ``row``, all if None; doc_id and lang must be among them.
    """
    model, fitted = _fit_sample(docs, labels)
    scored = written(_scored(docs, model, keep or docs.columns), "toxicity")
    return _judged(scored, _thresholds(scored.selectExpr("row.doc_id", "row.lang", "score"), labels, fitted))
