"""Campaign labels: part type label, price band, popularity override."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.operators.catalog import listable
from partfeed.operators.pricing import distinct_prices


def part_type_labels(staged: DataFrame) -> DataFrame:
    """Each distinct (part type, certification) with its campaign label."""
    keys = staged.select("ProType", "certification").distinct()
    return keys.withColumn("label", rules.part_type_label("ProType", "certification"))


def price_band_labels(staged: DataFrame) -> DataFrame:
    """Each distinct price with its campaign price band."""
    keys = staged.select("price").distinct()
    return keys.withColumn("price_band", rules.price_band("price"))


def popular_label_of(part_type="ProductType", certification="certification", popular="popular"):
    """The part type label of the worded certification, and that label with the popularity override."""
    base = rules.part_type_label(F.col(part_type), rules.certification_text(certification))
    return base, rules.popular_label(base, popular)


def popular_labels(catalogue: DataFrame) -> DataFrame:
    """Each distinct (type, certification, flag) with its base and overridden label."""
    keys = catalogue.select("ProductType", "certification", "popular").distinct()
    base, custom = popular_label_of()
    return keys.select("ProductType", "certification", "popular", base.alias("base_label"), custom.alias("custom_label"))


def campaign_labels(catalogue: DataFrame, price_list: DataFrame) -> DataFrame:
    """Both campaign labels for every priced, listable part and price.

    Listings and prices are reduced to distinct keys before the join, so a
    part listed or priced many times is joined once per distinct pair.
    """
    parts = (
        listable(catalogue)
        .where(F.col("PartNumber").isNotNull())
        .select("PartNumber", "ProductType", "certification", "popular")
        .distinct()
    )
    prices = distinct_prices(price_list).select("PartNumber", "Price").distinct()
    pairs = parts.join(prices, "PartNumber")
    _, custom = popular_label_of()
    return pairs.select(
        "PartNumber", "ProductType", "certification", "popular", "Price",
        custom.alias("custom_label_0"), rules.price_band("Price").alias("custom_label_1"),
    )
