"""Quality rules whose failures are judged by host."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, raw_text, staged

#: A host is rejected from this share of failing documents on, after shrinking.
MAX_FAILURE_RATE = 0.5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SPACE = b" \t\n\x0b\x0c\r"
_INNER_BYTES = bytes(range(0x80, 0xC0))  # those of a character after its first


def _repeated_words(words: list[bytes], window: int = 3) -> int:
    """The words that lie in a run of ``window`` words found more than once."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs = ids[: len(ids) - window + 1]
    for i in range(1, window):  # numbers stay below the square of the number of words
        runs = np.unique(runs, return_inverse=True)[1] * len(known) + ids[i : len(ids) - window + 1 + i]
    _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for i in range(window):
        inside[i : len(words) - window + 1 + i] |= times[run] > 1
    return int(inside.sum())


def count(text: bytes) -> tuple[int, ...]:
    """Words, their characters, markup symbols, lines with a word, those equal to an earlier one, and repeated words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE + _INNER_BYTES)),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def failures() -> Column:
    """The names of the rules that a document with these counts breaks.

    ``few_words`` and ``repeated_words`` are grounds to drop a document by
    itself. The others are only telling when many documents of a host share them.
    """
    rules = {
        "few_words": F.col("n_words") < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words")),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    }
    return F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]), lambda name: name.isNotNull())


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host``, the counts of each whole text and the rules that it ``failed``."""

    def rows(batch):
        counts = zip(*map(count, batch["text"])) if batch["text"] else [[]] * len(_COUNTS)
        yield {"doc_id": batch["doc_id"], "host": batch["host"]} | dict(zip(_COUNTS, map(list, counts)))

    texts = raw_text(docs.select("doc_id", "text", F.col(host).cast("string").alias("host")), "host")
    schema = "doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    return map_rows(texts, rows, schema).withColumn("failed", failures())


def host_rates(documents: DataFrame) -> DataFrame:
    """``host``, ``n`` documents, ``n_failed`` and the shrunk ``rate`` of failures.

    Hosts are taken as draws from a beta distribution. Its mean is the share
    of all documents that fail; its strength, how many documents of evidence it
    counts for, follows from how much more the hosts' rates differ than chance
    would have it; it counts for nine at least. A host with few documents stays
    near the mean, and one with many goes by its own. Only sums over all hosts
    reach the driver.
    """
    hosts = documents.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.size("failed") > 0).alias("n_failed")
    )
    sums = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("n").cast("double").alias("n"),
        F.sum("n_failed").cast("double").alias("failed"),
        F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n")).alias("spread"),
    ).first()
    mean, strength = 0.0, 9.0
    if sums.hosts:
        mean = sums.failed / sums.n
        chance = mean * (1 - mean)
        free = sums.n - sums.squares / sums.n - (sums.hosts - 1)
        alike = (sums.spread - sums.failed * mean - chance * (sums.hosts - 1)) / (chance * free) if chance and free > 0 else 0.0
        strength = 1 / min(max(alike, 1e-6), 0.1) - 1
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n") + strength))


def judge(docs: DataFrame, *, host: str = "source", max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Judge documents by their own counts and by how the other documents of their host do.

    Returns ``doc_id``, ``host``, the counts, the rules that the document
    ``failed``, ``base_failed`` (too few words or mostly repeated ones),
    ``host_rate`` and ``kept``, one row for each input row. A document is kept
    unless it fails by itself or ``max_failure_rate`` of its host's documents
    break a rule.

    Null texts have no words. Documents without a host have no ``host_rate``
    and are judged by themselves. Repeated rows count each time. An empty table
    gives no rows. Columns other than ``doc_id``, ``text`` and ``host`` are ignored.
    """
    documents = staged(measured(docs, host), "measured")
    rates = host_rates(documents).select("host", F.col("rate").alias("host_rate"))
    base = F.array_contains("failed", "few_words") | F.array_contains("failed", "repeated_words")
    rejected = F.coalesce(F.col("host_rate") >= max_failure_rate, F.lit(False))
    return documents.join(rates, "host", "left").select(
        "doc_id", "host", *_COUNTS, "failed", base.alias("base_failed"), "host_rate", (~base & ~rejected).alias("kept")
    )
