"""Document quality learned from trusted documents and unlabelled web text."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, raw_text
from partfeed.llm.samples import distinct_texts, thinned

_LETTERS = bytes(b for b in range(128) if chr(b).isalpha())
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:!?'\"()-"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)
_BINS = 12


def features(text: bytes) -> list[float]:
    """Measures of a whole text's form: length, character classes, repetition and line shape."""
    n, words = max(1, len(text)), text.split()
    m = max(1, len(words))
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / n
    lines = [x for x in text.split(b"\n") if x]
    return [
        np.log1p(len(words)),
        len(text) / m,
        share(_SYMBOLS),
        share(_STOPS),
        share(_DIGITS),
        share(_UPPER),
        share(_LETTERS),
        share(b"\n"),
        len(set(words)) / m,
        len(set(words)) / m**0.75,
        sum(map(eq, words, words[1:])) / m,
        sum(map(eq, words, words[2:])) / m,
        len(set(lines)) / max(1, len(lines)),
        len(zlib.compress(text, 1)) / n,
        max(map(len, words), default=0) ** 0.5,
        sum(len(w) == 1 for w in words) / m,
    ]


@dataclass(frozen=True)
class QualityModel:
    """An additive model: each measure falls into a bin, and each bin has a weight."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") + i * _BINS for i, (e, c) in enumerate(zip(self.edges, x.T))], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.bins(x)].sum(1) + self.bias, -30, 30)))


def fit(trusted: np.ndarray, web: np.ndarray, prior: float, *, steps: int = 600, decay: float = 1e-3) -> QualityModel:
    """Learn from trusted good documents and unlabelled ones, a share ``prior`` of which is good.

    Minimises the non-negative unbiased risk with the logistic loss: the loss
    of calling trusted rows bad, times the prior, is taken from the loss of
    calling web rows good, since that many good rows hide among them. Where the
    difference falls below zero the model has begun to fit single rows, and
    the step goes the other way.
    """
    edges = np.quantile(web, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
    # Rare forms lie at the ends, so the outermost bins hold 2 % of the rows each.
    edges[:, 0], edges[:, -1] = np.quantile(web, 0.02, axis=0), np.quantile(web, 0.98, axis=0)
    model = QualityModel(np.sort(edges, axis=1), np.zeros(_BINS * web.shape[1]), 0.0)
    good, mixed = model.bins(trusted), model.bins(web)
    w, bias = model.weights.copy(), np.log(prior / (1 - prior))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)

    def slope(rows, by_row):
        return np.append(np.bincount(rows.ravel(), np.repeat(by_row, rows.shape[1]), len(w)), by_row.sum()) / len(rows)

    for t in range(1, steps + 1):
        z_good, z_mixed = w[good].sum(1) + bias, w[mixed].sum(1) + bias
        p_good, p_mixed = 1 / (1 + np.exp(-z_good)), 1 / (1 + np.exp(-z_mixed))
        hidden_bad = np.logaddexp(0, z_mixed).mean() - prior * np.logaddexp(0, z_good).mean()
        g = slope(mixed, p_mixed) - prior * slope(good, p_good)
        g = prior * slope(good, p_good - 1) + g if hidden_bad >= 0 else -g
        g[:-1] += decay * w
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        step = 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    # Place the even odds so that the estimated share of the web text lies above them.
    return QualityModel(model.edges, w, float(-np.quantile(w[mixed].sum(1), 1 - prior)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each whole text."""

    def rows(batch):
        yield {"doc_id": batch["doc_id"], "measures": [features(t) for t in batch["text"]]}

    return map_rows(raw_text(docs), rows, "doc_id bigint, measures array<double>")


def train(docs: DataFrame, labels: DataFrame, *, max_documents: int = 10_000) -> QualityModel:
    """Fit on trusted documents and unlabelled web text, about ``max_documents`` of each.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Rows marked 1 are the
    trusted documents. The share of good web text is estimated from the
    reviewed rows. Everything else in ``docs`` is used without its label.
    Without any trusted document or text every document scores the prior.
    """
    reviewed = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    n, good = reviewed.agg(F.count("*"), F.sum("quality")).first()
    prior = ((good or 0) + 1) / (n + 2)
    texts = docs.select("doc_id", "text")
    trusted = texts.join(thinned(reviewed.where("quality = 1"), max_documents), "doc_id", "left_semi")
    read = lambda rows: np.array([r.measures for r in measured(distinct_texts(rows)).select("measures").collect()])
    trusted_x, web_x = read(trusted), read(thinned(texts, max_documents))
    if not len(trusted_x) or not len(web_x):
        width = len(features(b""))
        return QualityModel(np.zeros((width, _BINS - 1)), np.zeros(width * _BINS), float(np.log(prior / (1 - prior))))
    return fit(trusted_x, web_x, min(max(prior, 0.01), 0.99))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The probability that each whole text is of good quality.

    Returns ``doc_id`` and ``score`` (0 to 1), one row for each input row. A
    null text is scored as an empty one. Other columns are ignored.
    """

    def rows(batch):
        x = np.array([features(t) for t in batch["text"]])
        yield {"doc_id": batch["doc_id"], "score": model.score(x).tolist() if len(x) else []}

    return map_rows(raw_text(docs), rows, "doc_id bigint, score double")
