"""Manifests, whitening and host rules against brute force, on small rows made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from partfeed.llm import host_rules, merkle, whitening

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, node string, size int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, i):
    """Root and siblings of node ``i``, level by level."""
    beside = ""
    while len(nodes) > 1:
        first = i - i % 3
        beside += "".join(nodes[first:i] + nodes[i + 1 : first + 3])
        nodes, i = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], i // 3
    return nodes[0], beside


def leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_equal_a_tree_built_in_one_piece(spark, block_levels):
    draw = random.Random(block_levels)
    sizes = {None: 1, "": 2, "é": 3, "hot": 100, "web": 28, "a": 9}
    rows = [(None if s == "a" and k == 0 else draw.getrandbits(40), s, "en" if k % 3 else None, k, None if k % 7 == 5 else f"t{k}\nü") for s, n in sizes.items() for k in range(n)]
    rows.append(rows[-3])  # a repeated row
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], DOCS).repartition(5)
    got = merkle.audit(docs, {"text": F.when(F.col("n_chars") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}, block_levels=block_levels)

    by_source = {}
    for r in rows:
        now = r[4].replace("\n", "") if r[4] and r[3] % 2 == 0 else r[4]
        by_source.setdefault(r[1], []).append((r[0] is not None, r[0], leaf(r, r[4]), leaf(r, now)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for found in by_source.values():
        found.sort(key=lambda x: (x[0], x[1] or 0, x[2]))
    subroots = [climb([x[2] for x in by_source[s]], 0)[0] for s in sources]
    expected = []
    for k, source in enumerate(sources):
        leaves = [x[2] for x in by_source[source]]
        for i, (_, doc_id, own, now) in enumerate(by_source[source]):
            (subroot, below), (root, beside) = climb(leaves, i), climb(subroots, k)
            changed = subroots[:k] + [climb(leaves[:i] + [now] + leaves[i + 1 :], i)[0]] + subroots[k + 1 :]
            folded = climb(changed, k)[0]
            expected.append((doc_id, source, own, subroot, root, below + beside, folded, folded == root))
    rows = [(*r[:5], "".join(a + b for a, b in r.proof), *r[6:]) for r in got.collect()]
    assert Counter(rows) == Counter(expected)


def test_a_large_group_spans_several_blocks_and_an_empty_table_has_no_rows(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(None).cast("string").alias("lang"), F.lit(0).alias("n_chars"), F.col("id").cast("string").alias("text"))
    rows = merkle.audit(docs, {}).collect()
    root = climb([leaf((i, "s", None, 0), str(i)) for i in range(5000)], 0)[0]
    assert len(rows) == 5000 and {(r.root, r.subroot, r.folded_root, r.verified) for r in rows} == {(root, root, root, True)}
    assert merkle.audit(docs.limit(0), {}).collect() == []


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in rows], "vec_id bigint, embedding array<float>, x string")


def test_components_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    shape = draw.normal(size=(6, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    vectors = (draw.normal(size=(300, 6)) @ shape.T).astype(np.float32).tolist()
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd)) + [(i, vectors[0]) for i in range(1000, 1400)]  # copies must not weigh more
    got = whitening.whitened_components(embeddings(spark, rows).repartition(4)).collect()
    x = np.floor(np.array(vectors, float) * 256)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert len(got) == 4 * 700 and {r.n for r in got} == {len(distinct)}
    assert max(r.identity_error for r in got) < 1e-9
    for k in range(4):
        own = {r.vec_id: r for r in got if r.component == k + 1}
        white = np.array([own[i].whitened for i in range(300)])
        expected = (x - distinct.mean(0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-8
        assert abs(own[0].explained / (values[-1 - k] / values.sum()) - 1) < 1e-9
    sums = [int(s) for s in distinct.sum(0)]
    deviation = {i: sum((len(distinct) * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(300)}
    assert {r.vec_id: int(r.deviation) for r in got if r.vec_id < 300} == deviation


def test_directions_without_variance_have_no_component(spark):
    flat = [(i, [float(i % 5), 2.0 * (i % 5), 7.0, float(i % 3)]) for i in range(30)]
    got = whitening.whitened_components(embeddings(spark, flat)).collect()
    assert {r.component for r in got} == {1, 2} and len(got) == 60
    assert abs(sum(r.explained for r in got) - 30) < 1e-9 and got[0].identity_error < 1e-9
    assert whitening.whitened_components(embeddings(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whitening.whitened_components(embeddings(spark, [(1, None)])).collect() == []


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[1 << 40, -5], [3, 1 << 41]])
    expected = [sum((10**9 * int(c) - s) ** 2 for c, s in zip(row, [7, -(1 << 50)])) for row in x]
    assert whitening._squared_deviation(x, 10**9, [7, -(1 << 50)]) == expected


def counts_of(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_brute_force():
    draw = random.Random(2)
    for _ in range(400):
        text = "".join(draw.choice(["a", "b ", "é", "漢 ", "\n", "\t", " | ", "#", "a b c ", " ", "\x1f"]) for _ in range(draw.randint(0, 40)))
        assert host_rules.count(text.encode()) == counts_of(text), repr(text)


def test_a_failing_host_takes_its_passing_documents_along(spark):
    draw = random.Random(4)
    prose = lambda: " ".join(f"word{draw.randrange(5000)}" for _ in range(60))
    menu = lambda: " | ".join(f"item{draw.randrange(5000)}" for _ in range(60))
    texts = [("bad", menu() if i < 35 else prose()) for i in range(40)] + [("good", prose() if i else menu()) for i in range(60)]
    texts += [("fine", prose()) for _ in range(40)] + [("tiny", menu()), (None, menu()), (None, None), ("good", "too short"), ("good", "a b c " * 40)]
    docs = spark.createDataFrame([(i, t, s, "own", 1) for i, (s, t) in enumerate(texts)], "doc_id bigint, text string, source string, host string, n_words int")
    got = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    assert len(got) == len(texts)
    assert not any(got[i].kept or got[i].base_failed for i in range(40))
    assert all(got[i].kept for i in range(40, 142))  # one bad document condemns neither a large host nor a tiny one, nor those without host
    assert got[142].base_failed and got[142].n_words == 0 and got[142].host_rate is None
    assert got[143].failed == ["few_words"] and "repeated_words" in got[144].failed and not got[143].kept and not got[144].kept
    assert got[0].host_rate > 0.7 and 0.02 < got[40].host_rate < 0.3
    assert host_rules.judge(docs.limit(0)).collect() == []
