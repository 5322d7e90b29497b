"""Text helpers agree with plain-Python statements of the same rules.

Hypothesis generates many strings at once; Spark evaluates them in a single
job and each result is compared with the Python rule.
"""

import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.functions.text import path_segment, row_fingerprint, slug, split_drop_trailing, split_keep

ALPHABET = st.sampled_from(list("ab ,/-_;|^.\\[]()*~é😀\t\r\n0123456789"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def py_split_drop_trailing(s, sep):
    parts = s.split(sep)
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_slug(s):
    s = s.replace("/", "_").replace(" ", "_").replace("-", "_")
    return s.replace("___", "_").replace("__", "_")


def py_form_encode(s):
    return urllib.parse.quote_plus(s, safe="*").replace("~", "%7E")


def evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [tuple(r) for r in df.select(*[e(F.col("v")).alias(f"o{i}") for i, e in enumerate(exprs)]).collect()]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_split_slug_and_encoding_match_python(spark, values):
    out = evaluate(
        spark, values,
        lambda c: split_drop_trailing(c, ","),
        lambda c: split_drop_trailing(c, "|"),
        lambda c: split_keep(c, "/"),
        slug,
        path_segment,
        F.url_encode,
    )
    for v, (a, b, c, d, e, f) in zip(values, out):
        assert a == py_split_drop_trailing(v, ",")
        assert b == py_split_drop_trailing(v, "|")
        assert c == v.split("/")
        assert d == py_slug(v)
        assert e == py_slug(v.replace(",", "")).lower()
        assert f == py_form_encode(v)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=4)),
                          st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=4))), min_size=1, max_size=40))
def test_fingerprints_differ_exactly_when_values_differ(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {(r.a, r.b): r.fp for r in df.select("a", "b", row_fingerprint("a", "b").alias("fp")).collect()}
    assert len(set(got.values())) == len(got)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789 .+-ax")), max_size=8)),
                min_size=1, max_size=60))
def test_gtin_and_price_rules_match_python(spark, values):
    out = evaluate(spark, values, rules.normalized_gtin, rules.price_band)
    for v, (g, band) in zip(values, out):
        if v is None or not v or not all(ch in "0123456789" for ch in v):
            assert g is None
        elif len(v) < 8:
            assert g == v.rjust(8, "0")
        elif 9 <= len(v) <= 11:
            assert g == v.rjust(12, "0")
        else:
            assert g == v
        m = v is not None and re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", v)
        if not m:
            assert band is None
        else:
            x = float(v.strip())
            assert band == ("<100" if x <= 100 else "<200" if x <= 200 else ">200")
