"""Document operators against brute force, on small rows made up for these tests."""

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from partfeed.llm import decontamination, imatch, line_dedup, mixing, simhash, url_filter
from partfeed.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, n_chars bigint, fingerprint string"


def documents(spark, texts, first=0):
    """Documents with an extra column whose name an operator uses as well."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", len(t or ""), "own") for i, t in enumerate(texts, first)], DOCS)


def prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def test_components_of_a_chain_a_hub_and_repeats(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(100, 140)] + [(7, 7), (None, 3), (8, 9), (9, 8), (8, 9)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    expected = {i: 20 for i in range(21, 61)} | {i: 5 for i in range(100, 140)} | {9: 8}
    assert {k: v for k, v in got.items() if k != v} == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def simhash_of(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_links_join_exactly_the_close_ones(spark, distance):
    draw = random.Random(distance)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(4):
            prints.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
    root = {p: p for p in prints}

    def find(p):
        return p if root[p] == p else find(root[p])

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    links = simhash.fingerprint_links(df, distance)
    got = {r.node: r.root for r in connected_components(links).collect()}
    group = lambda of: {frozenset(x) for x in _grouped(of).values()}
    assert group({signed(p): find(p) for p in prints}) == group({signed(p): got.get(signed(p), signed(p)) for p in prints})


def _grouped(of):
    out = {}
    for k, v in of.items():
        out.setdefault(v, set()).add(k)
    return out


def test_near_duplicates_of_odd_texts(spark):
    long = prose(1, 3000)
    texts = [long, long + " end", None, "", " \n", "One", "one", "ÀB c", prose(2, 40), prose(2, 40)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{simhash_of(t):016x}" for i, t in enumerate(texts)}
    assert [rows[i].component_id for i in (2, 3, 4, 5, 6, 8, 9)] == [2, 2, 2, 5, 5, 8, 8]
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "n_chars", "fingerprint"]
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def words_of(text):
    return "".join(c if c >= "\x80" or c.isalnum() else " " for c in (text or "").translate({c: c + 32 for c in range(65, 91)})).split(" ")


def test_contamination_against_brute_force(spark):
    items = [prose(i, n, 5000) for i, n in enumerate([30, 12, 10, 4, 1])] + ["", None, prose(0, 30, 5000)]
    copied = lambda i, a, b: " ".join(items[i].split()[a:b])
    texts = [
        prose(50, 60, 5000),
        f"x {copied(0, 3, 20).upper()}, y",
        f"{copied(0, 0, 9)} z {copied(1, 0, 12)}",
        f"a {items[3]} b {items[4]}",
        items[2],
        copied(0, 0, 25) + " " + copied(0, 10, 30),
        None,
        "",
        prose(51, 20000, 5000) + " " + items[1],
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    windows = {}
    for i, item in enumerate(items):
        w = [x for x in words_of(item) if x]
        for a in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[a : a + 10]), set()).add(str(i))
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), bench).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w, hit, found = [x for x in words_of(text) if x], set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[a : a + n])):
                    hit |= set(range(a, a + n))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == (len(w), len(hit), sorted(found), bool(hit)), i
    assert decontamination.contamination(documents(spark, texts), bench.limit(0)).where("contaminated").count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    one, many = prose(1, 60), "\n".join(prose(i, 20) for i in range(2, 6))
    own = [f"{prose(100 + i, 30)}\n{prose(200 + i, 15)}" for i in range(8)]
    short = "All rights reserved."
    texts = [f"{a}\n{short}\n{p}\n{b}" for a, b, p in [(own[0], own[1], one), (own[2], own[3], one), (own[4], own[5], many), (own[6], own[7], many)]]
    docs = documents(spark, [*texts, None, "", short, prose(300, 5000)])
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [rows[i].text for i in (0, 2, 4, 5, 6)] == [texts[0], texts[2], None, "", short]
    assert one not in rows[1].text and not any(x in rows[3].text for x in many.split("\n"))
    for i, a, b in ((1, own[2], own[3]), (3, own[6], own[7])):
        assert a in rows[i].text and b in rows[i].text and rows[i].n_chars == len(rows[i].text)
    assert rows[7].text == prose(300, 5000)
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_repeated_passages_of_short_lines_go_line_for_line(spark):
    lines = lambda seed, n, words=9: [prose(1000 * seed + i, words, 50_000) for i in range(n)]
    texts, kept = [], []
    for i in range(12):
        shared, before, after = lines(i // 2, 6), lines(20 + i, 4), lines(40 + i, 4)
        texts.append("\n".join(before + shared + after))
        kept.append("\n".join(before + after) if i % 2 else texts[-1])
    mixed = [*lines(60, 1, 2), *lines(61, 1, 10), *lines(62, 1, 33), *lines(63, 1, 9)]
    texts += ["\n".join(lines(70, 2) + mixed + lines(71, 2)), "\n".join(lines(72, 2) + mixed + lines(73, 2))]
    kept += [texts[12], "\n".join(lines(72, 2) + lines(73, 2))]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == kept


def test_neighbouring_lines_from_different_documents_are_no_passage(spark):
    lines = [prose(2000 + i, 20, 50_000) for i in range(3)]
    texts = [f"{prose(2010 + i, 20, 50_000)}\n{x}\n{prose(2020 + i, 20, 50_000)}" for i, x in enumerate(lines)] + ["\n".join(lines)]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(4)] == texts


def repeated_lines(texts, min_words):
    """Lines in any run of ``min_words`` words that an earlier text has too, by comparing all shortest runs."""
    first, runs = {}, []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for a in range(len(lines)):
            b, n = a, 0
            while b < len(lines) and n < min_words:
                n, b = n + len(lines[b].split()), b + 1
            if n >= min_words:
                runs.append((i, a, b))
                first.setdefault(tuple(lines[a:b]), i)
    return {(i, n) for i, a, b in runs if first[tuple(texts[i].split("\n")[a:b])] < i for n in range(a, b)}


@pytest.mark.parametrize("longest", [3, 12, 40])
def test_repeated_passages_against_all_runs_of_lines(spark, longest):
    draw = random.Random(longest)
    line = lambda: prose(draw.random(), draw.randint(1, longest), 50_000)
    shared = []
    for _ in range(15):
        shared.append([])
        while sum(len(x.split()) for x in shared[-1]) < draw.choice([50, 60, 90]):
            shared[-1].append(line())
    texts = []
    for _ in range(80):
        parts = [[line() for _ in range(draw.randint(1, 8))], draw.choice(shared), [line() for _ in range(draw.randint(1, 8))]]
        texts.append("\n".join(x for part in parts for x in part))
    rows = {r.doc_id: r.text.split("\n") for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    gone = {(i, n) for i, t in enumerate(texts) for n, x in enumerate(t.split("\n")) if len(x.split()) > 1 and x not in rows[i]}
    expected = {(i, n) for i, n in repeated_lines(texts, 50) if len(texts[i].split("\n")[n].split()) > 1}
    assert len(gone & expected) >= 0.95 * len(expected) > 0
    assert all(sum(len(texts[i].split("\n")[n].split()) for j, n in gone - expected if j == i) <= 2 * longest for i in range(80))


def test_one_copy_of_a_passage_within_a_text_stays_whole(spark):
    line, passage = prose(1, 20), "\n".join(prose(i, 18) for i in range(2, 6))
    texts = ["\n".join([line] * 9), f"{passage}\nbetween\n{passage}\n{passage}", "\n".join(["two words"] * 10_000)]
    rows = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert rows == {0: "\n".join([line] * 3), 1: f"{passage}\nbetween", 2: "\n".join(["two words"] * 25)}


def test_a_mix_of_too_many_blocks_takes_larger_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"s{i % 3}", 100) for i in range(600)], "doc_id bigint, source string, words int")
    monkeypatch.setattr(mixing, "_MOST_BLOCKS", 7)
    got = [r.mix for r in mixing.mix(docs, F.col("words"), block_words=1, shard_words=10_000).collect()]
    assert sum(r.size * len(r.places) for r in got) == pytest.approx(60_000, abs=300)
    assert len({p.shard for r in got for p in r.places}) == 7


def test_mix_meets_its_targets_and_repeats(spark):
    draw = random.Random(3)
    sources = ["a", "b", "c", None, "e"]
    rows = [(i, sources[0 if i % 3 else i % 5], "x " * draw.choice([0, 1, 40, 80])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, mix string")
    run = lambda: {r.doc_id: r["mix_"] for r in mixing.mix(docs, mixing.word_count(F.col("mix")), block_words=500, shard_words=20_000).collect()}
    got = run()
    assert got == run()
    size, target, taken = Counter(), {}, Counter()
    for i, source, text in rows:
        assert got[i].size == len(text.split()) and len(got[i].places) <= 3
        size[source] += got[i].size
        target[source] = got[i].target
        taken[source] += got[i].size * len(got[i].places)
    # Share the total by weight, and share the excess again until no source is above three times its size.
    weight, want, left = dict(zip(["a", "b", "c", "e", None], [5, 2, 1, 5, 2])), {}, sum(size.values())
    while len(want) < len(weight):
        rest = {s: w for s, w in weight.items() if s not in want}
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        full = {s: 3.0 * size[s] for s in rest if shares[s] > 3 * size[s]}
        want |= full or shares
        left -= sum(full.values())
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 80 for s in want)
    shards = {}
    for r in got.values():
        for p in r.places:
            shards.setdefault(p.shard, []).append(p.position)
    assert len(shards) > 3 and all(sorted(p) == list(range(len(p))) for p in shards.values())
    assert mixing.mix(docs.limit(0), F.lit(1)).count() == 0


def test_address_rules_and_mined_rules(spark):
    urls = [None, "no scheme", "http://", "HTTP://A.Example.NET/en/1?x", "http://example.net/en", "http://x.net#/en/", "http://notexample.com/de/",
            "https://a.example.com/de/2", "http://org/fr/", "http://a.com/b://c/d"]
    urls += [f"http://h{i}.net/shop/{i}" for i in range(40)] + [f"http://h{i}.com/shop/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(10)] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/en", "net/", "block"),
        ("x.net", "", None, got[5][3]),
        ("notexample.com", "/de/", None, got[6][3]),
        ("a.example.com", "/de/2", "example.com/de/", "block"),
        ("org", "/fr/", "org/fr/", "allow"),
        ("a.com", "/b://c/d", None, got[9][3]),
    ]
    assert all(got[i][3] == "block" for i in range(50, 55))  # learned: shop pages are blocked elsewhere
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert url_filter.judge_urls(pages.limit(2)).count() == 2


def judged_urls(spark, rows):
    """``rows`` of (url, page id); hosts below 'bad' are blocked and those below 'good' allowed by written rules."""
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id bigint, url string")
    return {r.page_id: r for r in url_filter.judge_urls(pages, (("block", "bad", "/"), ("allow", "good", "/"))).collect()}


def test_rules_are_learned_from_the_sixth_folder_numbers_and_long_addresses(spark):
    deep = "/a/b/c/d/e"
    long = "/".join(f"part{i}" for i in range(300))
    rows = [f"http://h{i}.bad{deep}/casino/{i}" for i in range(40)] + [f"http://h{i}.good{deep}/news/{i}" for i in range(40)]
    rows += [f"http://n{i}.bad/77/{i}" for i in range(40)] + [f"http://n{i}.good/78/{i}" for i in range(40)] + [f"http://x.bad/{long}"] * 40
    ask = [f"http://other.org{deep}/casino/new", f"http://other.org{deep}/news/new", "http://other.org/77/1", "http://other.org/78/1", f"http://other.org/{long}/more"]
    got = judged_urls(spark, rows + ask)
    assert [got[len(rows) + i].verdict for i in range(5)] == ["block", "allow", "block", "allow", "block"]
    assert got[len(rows)].mined == ["path5:casino"]


def test_rare_rules_are_learned_beside_an_address_of_many_frequent_parts(spark):
    parts = [f"part{i}" for i in range(24)]
    rows = [f"http://x.bad/{'/'.join(parts[:n])}" for n in range(1, 25)] + [f"http://y{i}.good/news/{i}" for i in range(24)] + ["http://z.bad/casino"] * 2
    got = judged_urls(spark, rows + ["http://other.org/casino", "http://other.org/news"])
    assert [got[len(rows) + i].verdict for i in range(2)] == ["block", "allow"]


def test_mined_rules_decide_like_all_combinations_of_parts(spark):
    draw = random.Random(8)
    url = lambda host: f"http://{draw.choice('xyz')}.{host}/" + "/".join(draw.choice("ab") + str(draw.randrange(2)) for _ in range(draw.randrange(4)))
    labelled, ask = [url(draw.choice(["bad", "good"])) for _ in range(120)], [url("org") for _ in range(60)]
    parts = lambda u: {f"host{i}:{x}" for i, x in enumerate(reversed(u.split("/")[2].split(".")))} | {f"path{i}:{x}" for i, x in enumerate(u.split("/")[3:]) if x}
    counts = Counter()
    for u in labelled:
        own = sorted(parts(u))
        for chosen in range(1, 1 << len(own)):
            counts[frozenset(p for i, p in enumerate(own) if chosen >> i & 1), u.split("/")[2].rsplit(".")[-1] == "bad"] += 1
    rules = {}
    for (chosen, bad), n in counts.items():
        confidence = n / (n + counts[chosen, not bad])
        if n >= 0.01 * len(labelled) and confidence >= 0.8:
            rules[chosen, bad] = (-confidence, -n)
    got = judged_urls(spark, labelled + ask)
    for i, u in enumerate(ask, len(labelled)):
        fitting = [(rank, bad) for (chosen, bad), rank in rules.items() if chosen <= parts(u)]
        surest = {bad for rank, bad in fitting if rank[0] == min(fitting)[0][0]}
        if len(surest) < 2:  # between rules of both kinds that are equally sure, the more frequent one that stays after pruning decides
            assert got[i].verdict == ("block" if True in surest else "allow"), u


def test_fingerprints_by_medium_terms(spark):
    texts = [prose(i, 150, 3000) for i in range(60)] + [None, "", prose(1, 150, 3000)]
    docs = documents(spark, texts)
    edited = documents(spark, [" ".join((t or "").split()[:100] + prose(900 + i, 50, 3000).split()) for i, t in enumerate(texts)], 1000)
    terms = imatch.lexicon(docs, min_idf=1.0)
    rows = imatch.with_fingerprint(docs.union(edited), terms).select("doc_id", "fingerprint").collect()
    prints = {r.doc_id: set(r.fingerprint) for r in rows}
    assert len(prints) == 2 * len(texts) and prints[1] == prints[62] and prints[60] == prints[61]
    alike = lambda a, b: len(prints[a] & prints[b]) / max(len(prints[a]), len(prints[b]))
    assert all(alike(i, 1000 + i) > 0.25 > alike(i, i + 1) for i in range(2, 59))


def test_fingerprints_of_a_group_with_a_third_of_all_documents(spark):
    copied = prose(500, 150, 20_000).split()
    group = [" ".join(copied[: 5 * i] + [f"own{i}"] + copied[5 * i + 1 :]) for i in range(30)]
    docs = documents(spark, group + [prose(i, 150, 20_000) for i in range(60)])
    edited = documents(spark, [" ".join(t.split()[:100] + prose(900 + i, 50, 20_000).split()) for i, t in enumerate(group)], 1000)
    rows = imatch.with_fingerprint(docs.union(edited), imatch.lexicon(docs)).select("doc_id", "fingerprint").collect()
    prints = {r.doc_id: set(r.fingerprint) for r in rows}
    alike = lambda a, b: len(prints[a] & prints[b]) / max(len(prints[a]), len(prints[b]))
    assert all(alike(i, 1000 + i) > 0.25 and alike(i, (i + 1) % 30) > 0.8 for i in range(30))
    assert all(alike(i, i + 30) < 0.25 for i in range(30))


def imatch_by_hand(texts):
    """Fingerprints worked out text by text: terms in the band, and per part those below the next power of two."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    hashed = lambda value, seed=42: xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), seed)
    marks = str.maketrans({c: " " for c in ".,;:!?\"()|\t\n\x0b\f\r"} | {chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [{xxhash.xxh64_intdigest(w, 42) & 0xFFFFFF for w in (t or "").translate(marks).split(" ")} for t in texts]
    counts = Counter(x for t, own in zip(texts, terms) if t is not None for x in own)
    known = {x for x, n in counts.items() if imatch.MIN_IDF <= math.log(len(texts) / n) <= imatch.MAX_IDF}
    for t, own in zip(texts, terms):
        found = []
        for part in range(64):
            inside = sorted(x for x in own & known if x >> 18 == part)
            if inside:
                end = 1 << max(1, (inside[0] & 0x3FFFF).bit_length())
                h = hashed(inside[0])
                for x in (x for x in inside[1:] if x & 0x3FFFF < end):
                    h = hashed(x, hashed(part * 65536 + (h & 65535)))
                found.append(part * 65536 + (h & 65535))
        yield found or [(64 << 16) + (xxhash.xxh64_intdigest(t or "", 42) & 65535)]


def test_fingerprints_equal_those_worked_out_by_hand(spark):
    texts = [prose(i, 10 + 20 * i, 2000) for i in range(40)] + [None, "", "W1,w2\tw3 É\n(w1)", " ", prose(3, 20_000, 9000), prose(1, 30, 2000)]
    docs = documents(spark, texts).withColumn("bits", F.lit("own"))
    got = imatch.with_fingerprint(docs, imatch.lexicon(docs))
    assert got.columns == docs.columns
    prints = {r.doc_id: r.fingerprint for r in got.collect()}
    assert [prints[i] for i in range(len(texts))] == list(imatch_by_hand(texts))
    assert imatch.with_fingerprint(docs.limit(0), imatch.lexicon(docs.limit(0))).count() == 0
