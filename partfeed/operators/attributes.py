"""Listing attributes: brand, product type path, descriptions, certification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions import rules


def normalize_brand(fitment: DataFrame) -> DataFrame:
    """Each distinct (brand, recoded condition, make) and its feed brand.

    ``fitment`` holds Brand, condition (recoded) and Make per fitted vehicle;
    de-duplicated fitment rows are not needed, as only distinct triples count.
    """
    keys = fitment.select(F.col("Brand").alias("source_brand"), "condition", "Make").distinct()
    return keys.withColumn("brand", rules.feed_brand("source_brand", "condition", "Make"))


def product_type_paths(listings: DataFrame) -> DataFrame:
    """'Category > Sub-category > Type > Part number' per distinct combination."""
    keys = listings.select("CategoryName", "SubCategoryName", "ProductType", "PartNumber").distinct()
    return keys.withColumn(
        "product_type",
        rules.product_type_path("CategoryName", "SubCategoryName", "ProductType", "PartNumber"),
    )


def fitment_descriptions(fitment: DataFrame, summary: DataFrame) -> DataFrame:
    """Descriptions extended with the part's sub-models, engines, certification.

    ``fitment`` holds PartNumber, Description and certification of every
    listing that has fitment rows (one row per listing is enough);
    ``summary`` comes from :func:`partfeed.operators.fitment.fitment_summary`.
    """
    keys = (
        fitment.where(F.col("PartNumber").isNotNull())
        .select("PartNumber", F.col("Description").alias("source_description"), "certification")
        .distinct()
    )
    joined = keys.join(summary, "PartNumber")
    return joined.select(
        "PartNumber",
        "source_description",
        "certification",
        rules.fitment_description("source_description", "certification", "sub_models", "engines").alias(
            "fitment_description"
        ),
    )


def certification_wording(catalogue: DataFrame) -> DataFrame:
    """Each distinct certification code and its display text."""
    c = catalogue.select(F.col("certification").alias("source_certification")).distinct()
    return c.withColumn("certification", rules.certification_text("source_certification"))
