"""Near-duplicate documents by SimHash fingerprints and anchor points."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.llm.components import connected_components
from partfeed.llm.documents import map_rows, raw_text, staged, without

BITS = 64
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Words are what ASCII white space separates, with A-Z lower-cased. Each run
    of ``shingle_words`` words votes with its XXH64 (seed 42); a bit is set if
    over half the votes have it. A shorter text votes once with all its words;
    a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    votes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _CHUNK):
        part = votes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text; a null text counts as empty."""

    def rows(batch):
        yield {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]}

    return map_rows(raw_text(docs), rows, "doc_id bigint, fingerprint bigint")


def _ball(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` bits set, as signed numbers."""
    masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_distance`` bits apart.

    Anchor points are the words of a covering code, here the code of all
    64-bit words, whose covering radius is 0. Two fingerprints at most d bits
    apart have a word between them that is within d/2 bits of both (rounded
    down for one, up for the other). So each fingerprint is copied to every
    anchor within these distances, and every pair that has to be found meets
    at an anchor.

    At an anchor each visitor is linked to the smallest fingerprint of the
    nearer ring. Both are within d bits of each other by the triangle
    inequality, so no false link arises, and the number of links grows with
    the number of fingerprints and not with its square. Pairs in a group are
    linked through that smallest fingerprint.

    ``prints`` needs distinct values in ``fingerprint``. Copies per fingerprint:
    65 up to 2 bits, 2,081 for 3 and 4 bits; larger distances are refused.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4 bits")
    near, far = _ball(max_distance // 2), _ball(-(-max_distance // 2))
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("m"), F.lit(i < len(near)).alias("near")) for i, m in enumerate(far)])
    if len(far) > BITS + 1:  # thousands of literals are slow to plan: build the ball from two single-bit flips
        one = F.array(*[F.lit(m).cast("long") for m in _ball(1)])
        flips = prints.select("fingerprint", F.explode(one).alias("x")).select("fingerprint", "x", F.explode(one).alias("y"))
        copies = flips.where("(x = 0 AND y = 0) OR (x < y)").select(
            "fingerprint",
            F.expr("fingerprint ^ x ^ y").alias("anchor"),
            (F.lit(max_distance == 4) | F.expr("bit_count(x ^ y) <= 1")).alias("near"),
        )
    else:
        copies = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask.m")).alias("anchor"), F.col("mask.near").alias("near")
        )
    low = F.expr("min(CASE WHEN near THEN fingerprint END) OVER (PARTITION BY anchor)")
    return copies.select(F.col("fingerprint").alias("a"), low.alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that can be reached over links of at most
    ``max_distance`` bits, one row for each input row. Empty and null texts
    have fingerprint 0, which is linked like any other. Rows without a
    ``doc_id`` take part, but give no component its name; a group of such
    rows only has a null ``component_id``. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(prints.select("fingerprint").distinct(), max_distance))
    named = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    names = named.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the lowest ``doc_id`` of every near-duplicate group, all columns kept.

    Rows that share a ``doc_id`` count as one document and stay or go
    together; rows without one stay.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance)
    return without(docs, groups.where("doc_id != component_id"))
