"""Runs that replace each other, and feeds that follow a price change."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from partfeed import jobs
from partfeed.plans import feeds
from partfeed.schema import PRICE_COLUMNS
from tests.helpers import  frame, staged


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def prices(spark, rows):
    return frame(spark, PRICE_COLUMNS, [dict(zip(PRICE_COLUMNS, r)) for r in rows])


def test_only_parts_with_other_price_rows_are_repriced(spark):
    earlier = prices(spark, [("a", "1", "Y"), ("a", "1", "Y"), ("b", "2", None), ("c", "3", "Y"), ("d ", "4", "Y"), (None, "9", "Y")])
    later = prices(spark, [("a", "1", "Y"), ("b", "2", None), ("c", "3", "N"), (" d", "4", "Y"), ("e", None, None), (None, "8", "Y")])
    assert sorted(r.part for r in feeds.repriced_parts(earlier, later).collect()) == ["c", "d", "e"]


def test_feed_files_are_compressed(spark, scratch):
    """``scratch`` stands for a data folder; the output lies below the checkpoint folder."""
    rows = staged(spark, [{"mpn": "P1", "Year": str(y), "description": "line\none^ " * 50} for y in range(1950, 2020)])
    for output in ("staged", "published"):
        back = jobs._publish(spark, rows, "compressed", scratch, output)
        assert all(name.endswith(".gz") for name in back.inputFiles())
        assert rows_of(back) == rows_of(rows)


def test_changes_are_applied_part_by_part(spark):
    feed = staged(spark, [{"mpn": n, "Make": m} for n in ("a", "b", None) for m in ("x", None)]).withColumn("id", F.concat_ws("-", "mpn", "Make"))
    changes = feed.where("id IN ('a-x', 'b', '')").withColumn("change", F.lit("removed"))
    changes = changes.union(feed.limit(1).withColumns({"id": F.lit("new"), "change": F.lit("added")}))
    got = feeds.apply_changes(feed, changes)
    assert sorted(r.id for r in got.collect()) == ["a", "b-x", "new", "x"]
    assert "hashpartitioning(id" not in got._jdf.queryExecution().toString()
