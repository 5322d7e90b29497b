"""Feeds made from other feeds: a compact one, and the changes between two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partfeed.functions.text import trim_space
from partfeed.operators.pricing import distinct_prices
from partfeed.operators.sizing import materialize_frame
from partfeed.operators.titles import vehicle_title
from partfeed.operators.variants import year_ranges
from partfeed.plans.publish import publish_feed
from partfeed.plans.stage import stage_feed
from partfeed.schema import PRICE_COLUMNS, YEAR_GROUP_COLUMNS


def year_range_feed(published: DataFrame) -> DataFrame:
    """One listing per run of consecutive model years, titled '2001-2003 Arvela Kite Front Hood'.

    Published rows that differ in id, year and sub-category only are merged.
    Listings without a valid year are left out.
    """
    ranges = year_ranges(published, (*YEAR_GROUP_COLUMNS, "google_product_category"))
    kept = [c for c in published.columns if c in ranges.columns]
    return ranges.select(*kept, "year_range", vehicle_title(year="year_range").alias("title"))


def feed_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows to add to and to remove from the earlier feed to get the later one.

    Rows with the same ``id`` are the same listing. Which ids only one feed
    has is found on the ids alone; usually these are few, so that the join
    that fetches their rows needs no shuffle of the feeds.
    """
    sides = [
        feed.select(F.lit(change).alias("change"), "*") for change, feed in (("removed", earlier), ("added", later))
    ]
    both = sides[0].unionByName(sides[1])
    changed = both.groupBy("id").agg(F.min("change").alias("_low"), F.max("change").alias("_high")).where("_low = _high")
    return both.join(changed, "id", "left_semi").select(*both.columns)


def repriced_parts(earlier_prices: DataFrame, later_prices: DataFrame) -> DataFrame:
    """The parts, as ``part``, whose distinct price rows are not the same in both price files.

    Part numbers are trimmed, as in the feed, where parts that differ only in
    white space around them can share listings.
    """
    sides = [distinct_prices(prices).withColumn("_side", F.lit(i)) for i, prices in enumerate((earlier_prices, later_prices))]
    rows = sides[0].unionByName(sides[1]).groupBy(*PRICE_COLUMNS).agg(F.count("*").alias("_n"))
    return rows.where("_n = 1 AND PartNumber IS NOT NULL").select(trim_space("PartNumber").alias("part")).distinct()


def price_changes(catalogue: DataFrame, categories: DataFrame, earlier_prices: DataFrame, later_prices: DataFrame) -> DataFrame:
    """The changes between the feeds of two price files, without building either feed.

    A part's listings depend on its own catalogue and price rows alone, so only
    parts whose price rows differ are staged and published, once with each
    price file. What of that is the same in both drops out again.
    """
    parts = materialize_frame(repriced_parts(earlier_prices, later_prices))

    def own(rows: DataFrame) -> DataFrame:
        return rows.join(parts, trim_space(rows["PartNumber"]) == parts["part"], "left_semi")

    listings = own(catalogue)
    staged = [materialize_frame(stage_feed(listings, own(prices))) for prices in (earlier_prices, later_prices)]
    return feed_changes(*[materialize_frame(publish_feed(side, categories)) for side in staged])


def apply_changes(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """``feed`` without the listings that ``changes`` withdraws and with those that it adds.

    Withdrawn listings are looked for among those of the same part and vehicle.
    These stay together, so that the shuffle compresses the text that they share.
    """
    vehicle = ("mpn", "Make", "Model")
    withdrawn = changes.where("change = 'removed'").select("id", *vehicle, F.lit(True).alias("_withdrawn"))
    both = feed.withColumn("_withdrawn", F.lit(False)).unionByName(withdrawn, allowMissingColumns=True).repartition(*vehicle)
    marked = both.withColumn("_withdrawn", F.bool_or("_withdrawn").over(Window.partitionBy(*vehicle, "id")))
    return marked.where(~F.col("_withdrawn")).select(*feed.columns).unionByName(changes.where("change = 'added'").select(*feed.columns))
