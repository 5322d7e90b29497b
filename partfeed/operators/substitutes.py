"""Replacements for parts that are sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions.text import decimal_number, is_unknown_position

_VEHICLE_KEYS = ("ProType", "Position", "Year", "Make", "Model")


def substitute_parts(staged: DataFrame) -> DataFrame:
    """For each sold-out part and vehicle, the cheapest part in stock that fits in its place.

    A part is sold out for a vehicle if a row there says 'N' and none says 'Y'.
    Its substitute has a readable price, the same type and position, and fits
    the same vehicle; of equal prices the lowest part number wins. Without one,
    both substitute columns are NULL. Unknown positions are equal. Rows
    that lack a part number, type, year, make or model are left out.

    The cheapest part of each place is found first, so each sold-out part
    meets one row, however many would fit.
    """
    known = staged.where(F.concat("mpn", "ProType", "Year", "Make", "Model").isNotNull())
    rows = known.select(
        "mpn",
        *[F.when(~is_unknown_position(c), F.col(c)).alias(c) if c == "Position" else F.col(c) for c in _VEHICLE_KEYS],
        F.coalesce(F.col("availability") == "Y", F.lit(False)).alias("_stocked"),
        F.coalesce(F.col("availability") == "N", F.lit(False)).alias("_sold_out"),
        decimal_number("price").alias("_price"),
    )
    parts = rows.groupBy("mpn", *_VEHICLE_KEYS).agg(
        F.max("_stocked").alias("_stocked"), F.max("_sold_out").alias("_sold_out"), F.min(F.when(F.col("_stocked"), F.col("_price"))).alias("_price")
    )
    cheapest = (
        parts.where("_price IS NOT NULL")
        .groupBy(*[F.col(c).alias(f"_{c}") for c in _VEHICLE_KEYS])
        .agg(F.min(F.struct("_price", "mpn")).alias("_best"))
    )
    sold_out = parts.where("_sold_out AND NOT _stocked").select("mpn", *_VEHICLE_KEYS)
    same = [sold_out[c].eqNullSafe(cheapest[f"_{c}"]) for c in _VEHICLE_KEYS]
    return sold_out.join(cheapest, same, "left").select(
        "mpn", *_VEHICLE_KEYS, F.col("_best.mpn").alias("substitute_mpn"), F.col("_best._price").alias("substitute_price")
    )
