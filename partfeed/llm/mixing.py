"""Mixing document sources to target weights, in shards that each hold a fair draw."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partfeed.llm.documents import map_rows, staged

_MOST_BLOCKS = 500_000_000  # the splitting tree draws from fewer than twice as many
_STRIDE = 1_000_000_007  # a prime above the number of blocks that a source can have
_BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Target words of each source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order, null last, take the weights in turn. They
    share the total size by weight; none gets more than ``max_repeats`` times
    its own size, and what it can't take is shared by the others.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumns(
        {
            "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")),
            "most": F.col("source_size") * float(max_repeats),
        }
    )
    # Were all sources before this one full, the rest would share what is left at this many words per unit
    # of weight. The highest such level is the one at which the shares add up to the total.
    rest = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every)
    level = (total - F.sum("most").over(every) + F.sum("most").over(rest)) / F.sum("weight").over(rest)
    return listed.withColumn("level", level).select(
        "source", "source_no", "source_size", F.least("most", F.col("weight") * F.max("level").over(every)).alias("target")
    )


def shard_quotas(blocks: np.ndarray, shards: int, first: int, last: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of each source in the shards ``first`` to ``last`` - 1, as after one global shuffle of all blocks.

    Yields the shard, how many blocks of each source precede it, and how many
    it takes. The blocks of a range of shards are split between its halves by
    a multivariate hypergeometric draw whose seed is the range itself, so any
    task that walks down the tree sees the same draws, and quotas add up exactly.
    """
    total = int(blocks.sum())
    upto = lambda shard: shard * total // shards
    stack = [(0, shards, np.zeros_like(blocks), blocks)]
    while stack:
        low, high, before, here = stack.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, before, here
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(here, upto(middle) - upto(low), method="marginals")
        stack += [(middle, high, before + left, here - left), (low, middle, before, left)]


def _shards_of_blocks(targets: DataFrame, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """``source_no``, ``draw`` and ``shard`` of every block; there is one number for each source on the driver."""
    blocks = np.zeros(0, np.int64)
    if quota := targets.select("source_no", F.ceil(F.col("target") / block_words).alias("n")).collect():
        blocks = np.zeros(len(quota), np.int64)
        blocks[[r.source_no for r in quota]] = [r.n or 0 for r in quota]
    shards = max(1, -(-int(blocks.sum()) * block_words // shard_words))

    def rows(batch):
        for first in batch["id"]:
            for shard, before, here in shard_quotas(blocks, shards, first, min(first + 16, shards), seed):
                source = np.repeat(np.arange(len(here)), here)
                draw = np.concatenate([np.arange(b, b + n) for b, n in zip(before, here)] or [source])
                yield {"source_no": source.tolist(), "draw": draw.tolist(), "shard": [shard] * len(source)}

    return map_rows(targets.sparkSession.range(0, shards, 16), rows, "source_no int, draw bigint, shard int")


def mix(
    docs: DataFrame,
    size: Column,
    *,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_repeats: int = 3,
    block_words: int = 1 << 12,
    shard_words: int = 1 << 22,
    seed: int = 7,
) -> DataFrame:
    """Place documents in shards so that each source takes its target number of words.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is a document's number
    of words, such as ``word_count(F.col("text"))``. Returns all columns of
    ``docs`` and a struct column ``mix`` (with underscores added while
    ``docs`` has such a column): ``size``, ``source_size`` and ``target`` of
    the source in words, and ``places``, one entry for each time that the mix
    takes the document, with its ``shard`` and its random ``position`` there.
    Documents that the mix leaves out have none.

    The documents of a source stand in a random but fixed order. The mix takes
    them from the start, and again from the start if the target is larger than
    the source, until the next document would end nearer to the target by
    being left out. That order is cut into blocks of ``block_words``. Shards of
    about ``shard_words`` get their blocks of each source by a splitting tree
    (:func:`shard_quotas`), as if all blocks had been shuffled together.

    Null is a source of its own. Documents of size 0 or null have no place. Repeated rows are separate documents.
    Where the mix would have over 500,000,000 blocks, blocks are larger. An empty table gives no rows.
    """
    name = "mix"
    while name in docs.columns:
        name += "_"
    own = F.struct(
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
    )
    rows = staged(docs.withColumn(name, own), "mix")
    narrow = rows.select("source", f"{name}.*")
    targets = staged(source_targets(narrow, weights, max_repeats), "targets")
    words = targets.agg(F.sum("target")).first()[0] or 0
    block_words = max(block_words, math.ceil(words / _MOST_BLOCKS))
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), narrow.count() // _BUCKET_ROWS)

    # Where each document starts among the words of its source: hash buckets keep a large source out of one task.
    known = narrow.join(F.broadcast(targets), narrow.source.eqNullSafe(targets.source)).select(
        "row", "size", "order", "source_no", "source_size", "target", F.pmod(F.xxhash64("order"), F.lit(buckets)).alias("bucket")
    )
    sums = known.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    copies = (
        known.join(offsets, ["source_no", "bucket"])
        .withColumn("start", start)
        .where("size > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("start", F.col("start") + F.col("copy") * F.col("source_size"))
        .where("start + size / 2 <= target")
    )

    block = F.floor(F.col("start") / block_words)
    draw = F.pmod(block * _STRIDE, F.ceil(F.col("target") / block_words)).alias("draw")
    shards = _shards_of_blocks(targets, block_words, shard_words, seed)
    placed = copies.select("row", "source_no", "copy", F.xxhash64("order", "copy", F.lit(seed)).alias("order"), draw).join(shards, ["source_no", "draw"])
    position = F.row_number().over(Window.partitionBy("shard").orderBy("order", "row", "copy")) - 1
    places = placed.select("row", "shard", position.alias("position")).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("shard", "position"))).alias("places"))
    plan = known.select("row", "size", "source_size", "target").join(places, "row", "left")
    done = plan.select(
        F.col("row").alias("_row"),
        F.struct("size", "source_size", "target", F.coalesce("places", F.array().cast("array<struct<shard:int,position:int>>")).alias("places")).alias("_mix"),
    )
    return rows.join(done, F.col(f"{name}.row") == F.col("_row")).select(*docs.columns, F.col("_mix").alias(name))
