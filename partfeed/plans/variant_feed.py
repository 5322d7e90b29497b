"""The advertising feed of static and vehicle-specific listings.

Every cleaned, de-duplicated staged item is given a stable id and a serial
within its item group, expanded into its two listings (brand title with the
static product link, vehicle title with the vehicle link) and labelled for
campaigns: 'popular' for catalogue best sellers, else the part type label,
and the price band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.operators.links import mobile_link, static_pdp, vehicle_pdp
from partfeed.operators.publish import clean_listings, dedupe_listings, with_listing_ids
from partfeed.operators.sizing import checked_broadcast
from partfeed.operators.variants import expand_variants, number_within_groups, serial_id

VARIANT_FEED_COLUMNS = (
    "serial_id", "id", "variant", "mpn", "title", "link", "mobile_link", "pdp_link",
    "custom_label_0", "custom_label_1", "price", "availability",
)


def variant_feed(staged: DataFrame, links: DataFrame, catalogue: DataFrame, base_url: str) -> DataFrame:
    """Both listings of every cleaned staged item, with serials, links and campaign labels.

    ``pdp_link`` is the product page of the listing's link: the static page
    for the static listing, the vehicle page (under ``base_url``) for the
    vehicle listing. Items without an item group have no serial.
    """
    items = with_listing_ids(dedupe_listings(staged))
    keys = with_listing_ids(clean_listings(staged)).select("item_group_id", "id")
    numbered = number_within_groups(items, keys, "item_group_id", "id").withColumn("serial_id", serial_id())
    popular = (
        catalogue.where(F.col("popular") == F.lit(rules.POPULAR_FLAG))
        .select(F.col("PartNumber").alias("mpn"), F.lit(rules.POPULAR_FLAG).alias("_popular"))
        .distinct()
    )
    popular, _ = checked_broadcast(popular)
    enriched = numbered.join(popular, "mpn", "left").withColumn("custom_label_1", rules.price_band("price"))
    listings = expand_variants(
        enriched, links, base_url, carry=("serial_id", "_popular", "custom_label_1", "price", "availability")
    )
    pdp = F.when(F.col("variant") == F.lit("static"), static_pdp("link")).otherwise(vehicle_pdp(base_url, "link"))
    return listings.select(
        "serial_id", "id", "variant", "mpn", "title", "link",
        mobile_link("link").alias("mobile_link"),
        pdp.alias("pdp_link"),
        rules.popular_label("label", "_popular").alias("custom_label_0"),
        "custom_label_1", "price", "availability",
    )
