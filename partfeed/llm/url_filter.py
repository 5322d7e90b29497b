"""Blocking and allowing page addresses by hand-written and mined rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partfeed.llm.documents import staged

#: Verdict, host and path of each hand-written rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def written_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(own_host + own_path).alias("rule"))).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """The parts of an address that rules are mined from, each marked with its place.

    These are all labels of the host, from the last, and all folders and names of the path.
    """
    labels = F.reverse(F.split(host, r"\."))
    names = F.filter(F.split(path, r"[/.]"), lambda x: x != "")
    marked = lambda parts, kind: F.transform(parts, lambda x, i: F.concat(F.lit(kind), i.cast("string"), F.lit(":"), x))
    return F.array_distinct(F.concat(marked(labels, "host"), marked(names, "path")))


def frequent_items(judged: DataFrame, min_support: float) -> DataFrame:
    """The item that each frequent token stands for, as ``token`` and ``item``.

    Tokens that stand in exactly the same addresses tell the same, so they
    are one item, named after the first of them. A long address that is repeated
    often thus has few items.
    """
    sets = judged.groupBy("tokens").agg(F.count("*").alias("n"))
    tokens = sets.select("tokens", "n", F.explode("tokens").alias("token"))
    own = F.xxhash64("tokens")
    counted = tokens.groupBy("token").agg(F.sum("n").alias("n"), F.count("*").alias("sets"), F.bit_xor(own).alias("which"))
    first = F.min("token").over(Window.partitionBy("n", "sets", "which"))
    return staged(counted.where(F.col("n") >= min_support * judged.count()).select("token", first.alias("item")), "items")


def mine_rules(judged: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that tell blocked addresses from allowed ones.

    ``judged`` has ``tokens`` and ``verdict``. Combinations that occur with a
    verdict in at least ``min_support`` of the addresses, and imply it with
    ``min_confidence``, become rules. A rule is dropped if a part of its tokens
    implies the same with no less confidence. Returns ``tokens``, ``verdict``,
    ``confidence`` and ``support``.

    Combinations grow by one token at a time, over addresses of any length.
    One only grows while it can still lead to a rule that isn't dropped: while
    it is frequent, has both verdicts, and is rarer than each of its parts.
    """
    total = judged.count()
    grown = judged.groupBy(F.array_sort("tokens").alias("rest"), "verdict").agg(F.count("*").alias("n"))
    grown = grown.select(F.array().cast("array<string>").alias("tokens"), "rest", "verdict", "n")
    often = lambda x: x["n"] >= min_support * total
    kept, parts = None, None
    while parts is None or not parts.isEmpty():
        longer = grown.select("*", F.posexplode("rest").alias("at", "token")).select(
            F.array_append("tokens", F.col("token")).alias("tokens"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "verdict", "n"
        )
        longer = staged(longer, "combinations")
        by_verdict = longer.groupBy("tokens", "verdict").agg(F.sum("n").alias("n"))
        counts = by_verdict.groupBy("tokens").agg(F.sum("n").alias("all"), F.collect_list(F.struct("verdict", "n")).alias("verdicts")).where(F.exists("verdicts", often))
        if parts is not None:
            out = counts.select("tokens", "all", F.explode("tokens").alias("out")).withColumn("part", F.array_remove("tokens", F.col("out")))
            rarer = out.join(parts, "part").where("all < part_all").groupBy("tokens").agg(F.count("*").alias("n")).where(F.col("n") == F.size("tokens"))
            counts = counts.join(rarer, "tokens", "left_semi")
        counts = staged(counts, "counts")
        kept = counts if kept is None else kept.unionByName(counts)
        parts = counts.where(F.size("verdicts") > 1).select(F.col("tokens").alias("part"), F.col("all").alias("part_all"))
        grown = longer.join(parts.select(F.col("part").alias("tokens")), "tokens", "left_semi")
    rules = kept.select("tokens", "all", F.explode(F.filter("verdicts", often)).alias("of")).select(
        "tokens", "of.verdict", (F.col("of.n") / F.col("all")).alias("confidence"), (F.col("of.n") / F.lit(total or 1)).alias("support")
    ).where(F.col("confidence") >= min_confidence)
    # Look a rule up by leaving out one of its tokens at a time: a chain of such steps leads to every part of it.
    shorter = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("out")).withColumn("part", F.array_remove("tokens", F.col("out")))
    known = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("known"))
    beaten = shorter.join(known, ["part", "verdict"]).where("known >= confidence").select("tokens", "verdict").distinct()
    return staged(rules.join(beaten, ["tokens", "verdict"], "left_anti"), "rules")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each distinct ``tokens`` value, as ``verdict`` and ``mined``.

    Rules are indexed by one of their tokens, the one that fewest rules have,
    so an address is compared only with rules that share a telling token.
    Ties go to the higher support, then to the verdict that comes first.
    """
    index = rules.select(F.col("tokens").alias("mined"), "verdict", "confidence", "support", F.explode("tokens").alias("token"))
    common = index.groupBy("token").agg(F.count("*").alias("n"))
    index = (
        index.join(common, "token")
        .groupBy("mined", "verdict", "confidence", "support")
        .agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    )
    rank = F.struct(-F.col("confidence"), -F.col("support"), "verdict", "mined")
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(F.broadcast(index), "token")
        .where(F.size(F.array_except("mined", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.min(rank).alias("best"))
        .select("tokens", "best.verdict", "best.mined")
    )


def judge_urls(pages: DataFrame, rules=RULES, *, min_support: float = 0.01, min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """A verdict for the address of each page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the hand-written rule
    that decides, as host and path), ``verdict`` and ``mined`` (the tokens of
    the mined rule that decides), one row for each input row.

    Hand-written rules come first. The addresses that they judge are the
    labelled examples from which :func:`mine_rules` learns token combinations
    for the others, over whole addresses (:func:`frequent_items`); where no
    combination fits, ``default`` holds. Null
    addresses and those without ``://`` have an empty host and path and get
    ``default`` too. Other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = F.when(F.col("host") != "", tokens_of(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>"))
    urls = parts.withColumns({"own": written_rule(F.col("host"), F.col("path"), rules), "tokens": known})
    judged = urls.where("own IS NOT NULL").select("tokens", "own.verdict")
    items = frequent_items(judged, min_support)
    sets = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    known = staged(sets.groupBy("tokens").agg(F.sort_array(F.collect_set("item")).alias("items")), "addresses")
    examples = judged.join(known, "tokens", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "verdict")
    matched = match_rules(known.select(F.col("items").alias("tokens")).distinct(), mine_rules(examples, min_support, min_confidence))
    learned = matched.select(F.col("tokens").alias("items"), F.col("verdict").alias("learned"), "mined")
    found = known.join(learned, "items").select("tokens", "learned", "mined")
    return urls.join(found, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "learned", F.lit(default)).alias("verdict"),
        F.when(F.col("own").isNull(), F.col("mined")).alias("mined"),
    )
