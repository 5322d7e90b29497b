"""Benchmark passages in training documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, raw_text, without

WINDOW = 10
_GRAM = 5
# Any WINDOW words in a row hold this many grams, and the smallest of them is always kept.
_GRAMS = WINDOW - _GRAM + 1
_FILTER_WORDS = 1 << 18
_BROADCAST_WINDOWS = 500_000
# Keeps digits, letters and all non-ASCII bytes, lower-cases A-Z; the rest becomes a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def _grams(words: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - n + 1 + i]
    return out ^ (out >> np.uint64(29))


def winnow(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the kept grams: the smallest in each run of ``WINDOW`` words.

    What is kept depends on the run's own words only, so two texts that share
    ``WINDOW`` words in a row keep a common gram there.
    """
    grams = _grams(words, _GRAM)
    if len(grams) < _GRAMS:
        return grams[:0], np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, _GRAMS)
    places = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return grams[places], places


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of the benchmark items, with the hashes by which documents look for it.

    A window is ``WINDOW`` words in a row, or a whole shorter item. Returns
    ``item_id``, ``length``, ``words`` and ``hashes``; items without an id or
    words have no window.
    """

    def rows(batch):
        out = {"item_id": [], "length": [], "words": [], "hashes": []}
        for item, text in zip(batch["item_id"], batch["text"]):
            words = words_of(text)
            length = min(len(words), WINDOW)
            if length:
                kept = winnow(words)[0] if length == WINDOW else _grams(words, length)
                for i in range(len(words) - length + 1):
                    out["item_id"].append(str(item))
                    out["length"].append(length)
                    out["words"].append(b" ".join(words[i : i + length]).decode())
                    out["hashes"].append([] if i else kept.view(np.int64).tolist())
        yield out

    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    return map_rows(items, rows, "item_id string, length int, words string, hashes array<bigint>")


class _Filter:
    """A bit table of fixed size: tells most hashes that no benchmark item has."""

    def __init__(self, rows: Iterable):
        self.bits = np.zeros(_FILTER_WORDS, np.uint64)
        for r in rows:
            self.bits[r.slot] = np.uint64(r.bits & (1 << 64) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(6)) & np.uint64(_FILTER_WORDS - 1)
        return (self.bits[slots] >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def _filter(windows: DataFrame) -> _Filter:
    hashes = windows.select(F.explode("hashes").alias("h"))
    slot = F.expr(f"cast(shiftrightunsigned(h, 6) & {_FILTER_WORDS - 1} AS int)").alias("slot")
    return _Filter(hashes.groupBy(slot).agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 AS int)))").alias("bits")).collect())


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The words of each document that stand in a benchmark passage.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any shared
    window), ``items`` (ids of the items with shared windows, as sorted
    strings) and ``contaminated`` (``n_hit`` over 0).

    Documents and items keep the smallest gram hash of each run of words, so
    every shared run of ``WINDOW`` words has a common hash. Hashes that pass a
    bit table of the items' hashes are extended to the windows around them,
    and those are joined with the items' windows word for word. Items of
    fewer words are looked up whole at every place.

    Null and empty texts have no words. Rows with equal ids and equal texts
    give one row. Other columns are ignored.
    """
    windows = item_windows(benchmark)
    seen = _filter(windows)
    short = [r.length for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]

    def rows(batch):
        out = {"doc_id": batch["doc_id"], "text_hash": [], "n_words": [], "windows": []}
        for text in batch["text"]:
            words = words_of(text)
            hashes, places = winnow(words)
            near = places[seen.has(hashes)][:, None] - np.arange(_GRAMS)
            found = {(int(i), WINDOW) for i in near.ravel() if 0 <= i <= len(words) - WINDOW}
            for n in short:
                found |= {(int(i), n) for i in np.flatnonzero(seen.has(_grams(words, n)))}
            out["text_hash"].append(xxhash.xxh3_64_intdigest(text) - (1 << 63))
            out["n_words"].append(len(words))
            out["windows"].append([{"start": i, "length": n, "words": b" ".join(words[i : i + n]).decode()} for i, n in found])
        yield out

    schema = "doc_id bigint, text_hash bigint, n_words bigint, windows array<struct<start:int,length:int,words:string>>"
    places = map_rows(raw_text(docs), rows, schema).select("doc_id", "text_hash", "n_words", F.explode_outer("windows").alias("w"))
    by_window = windows.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    if by_window.count() <= _BROADCAST_WINDOWS:
        by_window = F.broadcast(by_window)
    spans = "CASE WHEN items IS NOT NULL THEN struct(w.start AS start, w.start + w.length AS stop) END"
    found = (
        places.join(by_window, F.col("w.words") == F.col("words"), "left")
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(F.sort_array(F.expr(f"collect_set({spans})")).alias("spans"), F.collect_set("items").alias("items"))
    )
    covered = """aggregate(spans, struct(0 AS upto, 0L AS n), (a, x) -> struct(
        greatest(a.upto, x.stop) AS upto, a.n + greatest(0, x.stop - greatest(a.upto, x.start)) AS n), a -> a.n)"""
    return found.select("doc_id", "n_words", F.expr(covered).alias("n_hit"), F.expr("sort_array(array_distinct(flatten(items)))").alias("items")).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    return without(docs, contamination(docs, benchmark).where("contaminated"))
