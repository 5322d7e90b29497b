"""Toxic documents and the sentences that make them so."""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, raw_text
from partfeed.llm.samples import distinct_texts, thinned

THRESHOLD = 0.7
_MOST_WORDS = 500_000
_SENTENCE = re.compile(rb"[.!?\n]+")
# Keeps letters, digits, sentence ends and all non-ASCII bytes, lower-cases A-Z; the rest becomes a space.
_PLAIN = bytes(
    b if b >= 128 or chr(b).isalnum() or b in b".!?\n" else 32 for b in bytes(range(256)).lower()
)


def parts(word: bytes) -> set[bytes]:
    """A word as itself and by its beginnings of 4 to 8 bytes, which inflected forms share."""
    return {word + b" ", word[:4], word[:5], word[:6], word[:7], word[:8]}


class _PartsIn(dict):
    """The parts of each word that are in ``wanted``, worked out once per word."""

    def __init__(self, wanted):
        self.wanted = wanted

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        found = self[word] = tuple(p for p in parts(word) if p in self.wanted)
        return found


class _WordWeights(dict):
    """The summed weight of each word's parts, worked out once per word."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _MOST_WORDS:
            self.clear()
        weight = self[word] = sum(self.weights.get(p, 0.0) for p in parts(word))
        return weight


class SentenceModel:
    """Weights of word parts and a bias: a logistic model of one sentence."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias, self._words = weights, bias, _WordWeights(weights)

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def clean_odds(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """The log-probability that no sentence is toxic, and the sentences with a known word.

        Each of those is its first and last byte in the text and its own probability.
        """
        plain, known = text.translate(_PLAIN), []
        weight, bias, start, others, log_clean = self._words.__getitem__, self.bias, 0, 0, 0.0
        for sentence in _SENTENCE.split(plain):
            if words := sentence.split():
                z = sum(map(weight, words))
                if z:
                    start = plain.index(sentence, start)
                    p = 1 / (1 + math.exp(-max(-30.0, min(30.0, z + bias))))
                    known.append((start, start + len(sentence), p))
                    log_clean += math.log1p(-min(p, 1 - 1e-12))
                    start += len(sentence)
                else:
                    others += 1
        return log_clean - others * math.log1p(math.exp(bias)), known


def _sentences(text: bytes) -> Iterator[list[bytes]]:
    return filter(None, map(bytes.split, _SENTENCE.split(text.translate(_PLAIN))))


def _telling_parts(texts: list[bytes], toxic: np.ndarray, min_documents: int) -> list[bytes]:
    """Word parts of enough toxic documents that are three times as common there as in clean ones."""
    seen, clean = Counter(), Counter()
    for text in compress(texts, toxic == 1):
        seen.update(set().union(*map(parts, set().union(*_sentences(text)))))
    seen = {p: n for p, n in seen.items() if n >= min_documents}
    known = _PartsIn(seen).__getitem__
    for text in compress(texts, toxic == 0):
        clean.update(set().union(*map(known, set().union(*_sentences(text)))))
    return sorted(p for p, n in seen.items() if n * (toxic == 0).sum() >= 3 * clean[p] * toxic.sum())


def fit(texts: list[bytes], toxic: list[int], *, min_documents: int = 5, steps: int = 300, evidence: float = 2.0) -> SentenceModel:
    """Learn word weights from labels of whole documents.

    A document is a bag of sentences and is toxic if at least one sentence is:
    its probability is the noisy-or 1 - prod(1 - p) over its sentences. The
    likelihood of the document labels is maximised by gradient steps, so blame
    moves to the sentences that tell toxic documents from clean ones. A weight
    costs as much likelihood as ``evidence`` documents could add, which leaves
    rare words that only happen to stand in toxic documents without one. Only
    word parts that are in at least ``min_documents`` toxic documents, and three
    times as often there as in clean ones, are weighed. Without both kinds of
    documents every text gets the same low score.
    """
    y = np.asarray(toxic, float)
    if not len(y) or y.min() == y.max():
        return SentenceModel({}, -12.0)
    names = _telling_parts(texts, y, min_documents)
    number = {p: i for i, p in enumerate(names)}
    known = _PartsIn(number).__getitem__
    doc_of, sentence_of, part_of = array("i"), array("i"), array("i")
    others = np.zeros(len(y))  # sentences without any of the parts, which all have the same probability
    for d, text in enumerate(texts):
        for s in _sentences(text):
            if found := [number[p] for p in chain.from_iterable(map(known, s))]:
                part_of.extend(found)
                sentence_of.extend([len(doc_of)] * len(found))
                doc_of.append(d)
            else:
                others[d] += 1
    doc, sentence, part = (np.array(x, np.int64) for x in (doc_of, sentence_of, part_of))
    w, bias, cost = np.zeros(len(names)), -6.0, evidence / 4 / len(y)
    first, second, bias_first, bias_second = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for t in range(1, steps + 1):
        z = np.clip(np.bincount(sentence, w[part], len(doc)) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        p_other = 1 / (1 + np.exp(-np.clip(bias, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-p), len(y)) + others * np.log1p(-p_other))
        found = np.maximum(1 - clean, 1e-9)
        # d(-log likelihood)/dz is p for clean documents and -p * clean / found for toxic ones.
        by_doc = np.where(y == 1, -clean / found, 1.0) / len(y)
        slope = p * by_doc[doc]
        g, g_bias = np.bincount(part, slope[sentence], len(names)), slope.sum() + p_other * (others @ by_doc)
        side = np.where(w != 0, np.sign(w), -np.sign(g))
        g = np.where((w != 0) | (np.abs(g) > cost), g + cost * side, 0.0)
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        bias_first, bias_second = 0.9 * bias_first + 0.1 * g_bias, 0.99 * bias_second + 0.01 * g_bias**2
        rate, a, b = 0.1 * min(1.0, 2 - 2 * t / (steps + 1)), 1 - 0.9**t, 1 - 0.99**t
        moved = w - rate * (first / a) / (np.sqrt(second / b) + 1e-8)
        w = np.where(moved * side >= 0, moved, 0.0)  # a weight stops at zero before it changes its sign
        bias -= rate * (bias_first / a) / (bias_second / b + 1e-12) ** 0.5
    return SentenceModel({names[i]: float(w[i]) for i in np.flatnonzero(np.abs(w) > 0.05)}, float(bias))


def train(docs: DataFrame, labels: DataFrame, *, max_documents: int = 8_000, max_chars: int = 20_000) -> SentenceModel:
    """Fit the sentence model on about ``max_documents`` labelled documents of at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); rows with another or no
    value are left out. The bounds keep the sample small enough for one machine.
    """
    marks = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = docs.select("doc_id", "text").join(thinned(marks, max_documents), "doc_id")
    rows = distinct_texts(marked, max_chars).select(F.col("text").cast("binary").alias("text"), "toxic").collect()
    return fit([bytes(r.text) for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The probability that each whole text is toxic, with its offending sentences.

    Returns ``doc_id``, ``score`` (0 to 1) and ``offending``, the sentences
    that are toxic by themselves with a probability of at least 0.5, in the
    order of the text, one row for each input row. Empty and null texts score
    0. Other columns are ignored.
    """

    def rows(batch):
        scores, offending = [], []
        for text in batch["text"]:
            log_clean, known = model.clean_odds(text) if text.strip() else (0.0, [])
            scores.append(float(-math.expm1(log_clean)))
            offending.append([text[a:b].decode("utf-8", "replace").strip() for a, b, p in known if p >= 0.5])
        yield {"doc_id": batch["doc_id"], "score": scores, "offending": offending}

    return map_rows(raw_text(docs), rows, "doc_id bigint, score double, offending array<string>")


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, all columns kept.

    Texts are scored where they are; no row moves. Null texts are kept.
    """

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(-math.expm1(model.clean_odds(t)[0])) if t else 0.0).astype(float)

    return docs.where(toxic(F.coalesce(F.col("text"), F.lit("")).cast("binary")) < threshold)
