"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partfeed.llm.documents import map_groups, staged

ARITY = 3
#: Levels of the subtrees that are folded one at a time; they stand on 2,187 nodes.
BLOCK_LEVELS = 7
_ABOVE = "above array<array<string>>"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, ``:`` and its text; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class MidstateTree:
    """The hash tree above a list of digests, which can replace any one of them.

    A parent is the hash of its children's digests. While it is computed, the
    state before each child is copied and kept. :meth:`fold` resumes that copy
    with another child and the siblings to the right; what stands to the left
    isn't hashed again.
    """

    def __init__(self, nodes: Sequence[str], levels: int, above: Sequence[tuple[str, str]] = ()):
        """Build ``levels`` above ``nodes``. ``above`` has the siblings left and right of each node from there on."""
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for i in range(0, len(nodes), ARITY):
                state = hashlib.sha256()
                for child in nodes[i : i + ARITY]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]
        self.above = [(left, hashlib.sha256(left.encode()), right) for left, right in above]

    def siblings(self, i: int) -> list[tuple[str, str]]:
        """Digests to the left and to the right of a node and of each of its ancestors, joined."""
        out = []
        for nodes, _ in self.levels:
            first = i - i % ARITY
            out.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + ARITY])))
            i //= ARITY
        return out + [(left, right) for left, _, right in self.above]

    def fold(self, i: int, node: str) -> str:
        """The root with ``node`` in place ``i``."""
        for nodes, states in self.levels:
            state = states[i].copy()
            state.update("".join([node, *nodes[i + 1 : i - i % ARITY + ARITY]]).encode())
            node, i = state.hexdigest(), i // ARITY
        return self.rise(node, len(self.above))

    def rise(self, node: str, levels: int) -> str:
        """The ancestor that ``node``, as the top of this tree, has so many levels further up."""
        for _, before, right in self.above[:levels]:
            state = before.copy()
            state.update((node + right).encode())
            node = state.hexdigest()
        return node


def _depth(size: int) -> int:
    """The levels above ``size`` nodes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _placed(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, the place in its tree from 0, and ``size``, the tree's number of rows; nulls come first.

    Rows are sorted range by range, so a large tree is spread over many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ordered = staged(ordered.withColumn("_range", F.shiftright("_row", 33)), "ordered")
    runs = ordered.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_run")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_tree")
    before = F.sum("_n").over(whole.orderBy("_run")) - F.col("_n")
    runs = runs.select("_tree", "_run", (F.col("_first") - before).alias("_zero"), F.sum("_n").over(whole).alias("size"))
    found = ordered.join(runs, ordered[tree].eqNullSafe(runs["_tree"]) & (ordered["_range"] == runs["_run"]))
    return found.select(*rows.columns, (F.col("_row") - F.col("_zero")).alias("at"), "size")


def _block(levels: int) -> Column:
    return F.expr(f"at div {ARITY**levels}")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes on top of each block, placed in the same trees."""

    def rows(group):
        tree, block, _, size, _ = group[0]
        yield tree, block, -(-size // ARITY**levels), MidstateTree([r[4] for r in group], min(levels, _depth(size))).top

    blocks = nodes.select("tree", _block(levels).alias("block"), "at", "size", "node")
    return map_groups(blocks, ["tree", "block"], ["at"], rows, "tree string, at bigint, size bigint, node string")


def _grown(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those, and so on to one node for each tree."""
    layers = [leaves, staged(_tops(leaves, levels), "nodes")]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        layers.append(staged(_tops(layers[-1], levels), "nodes"))
    return layers


def _map_blocks(nodes: DataFrame, above: DataFrame, levels: int, rows: Callable[[list[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Pass each block of ``nodes`` through ``rows``, led by a row that has only the siblings ``above`` the block."""
    below = nodes.withColumns({"block": _block(levels), "above": F.lit(None).cast("array<array<string>>")})
    lead = above.select("tree", F.col("at").alias("block"), F.lit(-1).cast("long").alias("at"), "above")
    both = below.unionByName(lead, allowMissingColumns=True).select("tree", "block", *[c for c in nodes.columns if c != "tree"], "above")
    return map_groups(both, ["tree", "block"], ["at"], rows, schema)


def _siblings(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``at`` and ``above`` of each node: the siblings beside it and its ancestors."""

    def rows(group):
        lead, *own = group
        tree = MidstateTree([r[4] for r in own], min(levels, _depth(own[0][3])), lead[-1])
        for i, r in enumerate(own):
            yield r[0], r[2], tree.siblings(i)

    return _map_blocks(nodes.select("tree", "at", "size", "node"), above, levels, rows, f"tree string, at bigint, {_ABOVE}")


def _above_blocks(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The siblings above each block of the first layer, from those ``above`` the trees."""
    for nodes in layers[-2:0:-1]:
        above = _siblings(nodes, above, levels)
    return above


def audit(
    docs: DataFrame,
    received: dict[str, Column],
    *,
    columns: Sequence[str] = COLUMNS,
    key: str = "doc_id",
    group: str = "source",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Hash all rows into one manifest and check a received copy of each row against it.

    Every row is a leaf (:func:`row_digest` of ``columns``). The leaves of a
    ``group``, by rising ``key``, are the bottom of a tree in which three
    neighbours make a parent; the groups' roots, in order of their names, are the
    bottom of another. ``received`` gives the columns that may have changed
    since, as they are now.

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof``
    (the siblings to the left and right of the row and of each ancestor, from
    the leaf up), ``folded_root`` (the root with the received row in its place)
    and ``verified``: whether both roots are equal, that is, whether the row is
    unchanged.

    Trees are built and folded in blocks of ``block_levels``, so that no group,
    however large, meets in one task, and no digest reaches the driver. Nulls
    come first in any order. Rows that share a key follow the order of their
    digests. An empty table gives no rows. Other columns are ignored.
    """
    now = [received.get(c, F.col(c)) for c in columns]
    hashed = docs.select(
        F.col(group).cast("string").alias("tree"),
        row_digest([F.col(c) for c in columns]).alias("node"),
        F.col(key).cast("long").alias("doc_id"),
        row_digest(now).alias("received"),
    )
    leaves = _placed(hashed, "tree", ["doc_id", "node", "received"])
    groups = _grown(leaves, block_levels)
    named = groups[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = staged(_placed(named, "tree", ["name"]), "subroots")
    every = _grown(subroots, block_levels)
    nothing = F.array().cast("array<array<string>>").alias("above")
    beside = _siblings(subroots, _above_blocks(every, every[-1].select("tree", "at", nothing), block_levels), block_levels)
    over_groups = subroots.join(beside.select("at", "above"), "at").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "above")

    def rows(found):
        lead, *own = found
        size = own[0][3]
        tree = MidstateTree([r[4] for r in own], min(block_levels, _depth(size)), lead[-1])
        subroot, root = (tree.rise(tree.top, n) for n in (_depth(size) - len(tree.levels), len(tree.above)))
        for i, (source, _, _, _, leaf, doc_id, now, _) in enumerate(own):
            folded = tree.fold(i, now)
            yield doc_id, source, leaf, subroot, root, tree.siblings(i), folded, folded == root

    schema = "doc_id bigint, source string, leaf string, subroot string, root string, proof array<array<string>>, folded_root string, verified boolean"
    placed = leaves.select("tree", "at", "size", "node", "doc_id", "received")
    return _map_blocks(placed, _above_blocks(groups, over_groups, block_levels), block_levels, rows, schema)
