"""Link-safe values, site paths, SKU ids, barcodes and product-page links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.functions.text import (
    form_encode,
    path_segment,
    replace_all,
    slug,
    split_drop_trailing,
)

SLUG_COLUMNS = ("CategoryName", "SubCategoryName", "ProductType", "Position")


def normalize_gtin(catalogue: DataFrame) -> DataFrame:
    """Each distinct barcode, normalised to 8 or 12 digits, with its six-character prefix."""
    g = catalogue.select("ItemLevelGTIN").distinct()
    g = g.withColumn("gtin", rules.normalized_gtin("ItemLevelGTIN"))
    return g.withColumn("gtin_prefix", F.left(F.col("gtin"), F.lit(6)))


def sku_id(part_number="PartNumber", part_type="ProductType", position="Position"):
    """'P1-Hood-Front'; the position is left out only when NULL or ''."""
    pos = F.coalesce(F.concat(F.lit("-"), F.nullif(F.col(position), F.lit(""))), F.lit(""))
    return F.concat(F.col(part_number), F.lit("-"), F.col(part_type), pos)


def sku_ids(catalogue: DataFrame) -> DataFrame:
    """Each distinct (part, type, position) with its SKU id."""
    keys = catalogue.select("PartNumber", "ProductType", "Position").distinct()
    return keys.withColumn("sku_id", sku_id())


def slugify_columns(catalogue: DataFrame, columns=SLUG_COLUMNS) -> DataFrame:
    """Four styles for each distinct value of the key attribute columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = catalogue.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    return values.select(
        "column_name",
        "value",
        replace_all("value", "-", "_").alias("dash_style"),
        replace_all("value", " ", "_").alias("space_style"),
        replace_all(slug("value"), ",", "").alias("slug_style"),
        F.lower("value").alias("lower_style"),
    )


def url_path(category="CategoryName", part_type="ProductType", position="Position", part_number="PartNumber"):
    """'body_trim/a_c_condenser/front_left/p_1'; no position when unknown."""
    pos = F.col(position)
    unknown = F.coalesce(pos, F.lit("")).isin("", "N/A")
    sep = F.lit("/")
    return F.when(
        unknown, F.concat(path_segment(category), sep, path_segment(part_type), sep, path_segment(part_number))
    ).otherwise(
        F.concat(
            path_segment(category), sep, path_segment(part_type), sep, path_segment(position), sep,
            path_segment(part_number),
        )
    )


def url_paths(catalogue: DataFrame) -> DataFrame:
    """Each distinct (category, type, position, part) with its site path."""
    keys = catalogue.select("CategoryName", "ProductType", "Position", "PartNumber").distinct()
    return keys.withColumn("url_path", url_path())


def position_segment(position="Position"):
    """'/' for an unknown position, else '/<encoded position>/'."""
    pos = F.col(position)
    return F.when(F.coalesce(pos, F.lit("")).isin("", "N/A"), F.lit("/")).otherwise(
        F.concat(F.lit("/"), form_encode(pos), F.lit("/"))
    )


def link_segments(catalogue: DataFrame) -> DataFrame:
    """Each distinct attribute combination, form-encoded, with its position segment."""
    keys = catalogue.select("CategoryName", "SubCategoryName", "ProductType", "Position").distinct()
    return keys.select(
        "CategoryName", "SubCategoryName", "ProductType", "Position",
        form_encode("CategoryName").alias("enc_category"),
        form_encode("SubCategoryName").alias("enc_subcategory"),
        form_encode("ProductType").alias("enc_type"),
        position_segment().alias("position_segment"),
    )


def mobile_link(link="link"):
    """'www.' after the scheme becomes 'm.'."""
    return F.regexp_replace(F.col(link), "^(https?://)www[.]", "$1m.")


def link_depth(link="link"):
    """Number of '/' fields, trailing empty ones dropped."""
    return F.when(F.col(link).isNotNull(), F.size(split_drop_trailing(link, "/")))


def vehicle_pdp(base_url: str, link="link"):
    """Product page for a vehicle link: the last three fields as a query."""
    parts = split_drop_trailing(link, "/")
    n = F.size(parts)
    middle = F.when(n >= 7, F.array_join(F.slice(parts, 4, n - 6), "/")).otherwise(F.lit(""))
    page = F.concat(
        F.lit(base_url.rstrip("/") + "/pdp/"), middle,
        F.lit("?year="), F.element_at(parts, n - 2),
        F.lit("&make="), F.element_at(parts, n - 1),
        F.lit("&model="), F.element_at(parts, n),
    )
    return F.when(n >= 3, page)


def static_pdp(link="link"):
    """'pdp/' inserted after the host of an http(s) link."""
    return F.regexp_replace(F.col(link), "^(https?://[^/]+/)", "$1pdp/")


def rewrite_links(links: DataFrame, base_url: str) -> DataFrame:
    """Mobile link, link depth and vehicle and static product-page links per listing link."""
    return links.select(
        "link_id",
        "mpn",
        mobile_link().alias("mobile_link"),
        link_depth().cast("int").alias("link_depth"),
        vehicle_pdp(base_url).alias("vehicle_pdp"),
        static_pdp().alias("static_pdp"),
    )
