"""Catalogue listings: the feed columns, exact de-duplication, listability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partfeed.functions import rules
from partfeed.functions.text import row_fingerprint
from partfeed.schema import CATALOGUE_COLUMNS

# Part types that are never advertised in the main feed (exact match).
EXCLUDED_PART_TYPES = ("Wheel",)


def distinct_catalogue(catalogue: DataFrame) -> DataFrame:
    """The 15 feed columns, exact copies collapsed (NULL equals NULL)."""
    return catalogue.select(*CATALOGUE_COLUMNS).distinct()


def listable(df: DataFrame, excluded_types: Sequence[str] = EXCLUDED_PART_TYPES) -> DataFrame:
    """Rows with an image and a part type that is not excluded.

    The type test is exact, so 'Wheel Cover' and 'wheel' stay; a NULL type is
    dropped. The filter is a plain predicate, so it reaches the parquet scan.
    """
    pt = F.col("ProductType")
    return df.where(F.col("ImageURL").isNotNull() & pt.isNotNull() & ~pt.isin(*excluded_types))


def wheels(df: DataFrame) -> DataFrame:
    """Bare wheels with an image: the listings that the main feed leaves out."""
    return df.where(F.col("ImageURL").isNotNull() & F.col("ProductType").isin(*EXCLUDED_PART_TYPES))


def listable_parts(catalogue: DataFrame) -> DataFrame:
    """Distinct catalogue listings that can be advertised."""
    return distinct_catalogue(listable(catalogue))


def listing_keys(listings: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Distinct listings as narrow rows: a fingerprint of the 15 feed columns
    plus the ``keep`` columns.

    Counting these rows counts distinct listings exactly, while the shuffle
    carries a 64-character key instead of descriptions and fitment lists.
    """
    key = F.coalesce(row_fingerprint(*CATALOGUE_COLUMNS), F.lit(""))
    return listings.select(key.alias("_listing"), *keep).distinct()


def normalize_condition(catalogue: DataFrame) -> DataFrame:
    """Each distinct condition and its feed value ('refurbished' recoding)."""
    c = catalogue.select(F.col("condition").alias("source_condition")).distinct()
    return c.select("source_condition", rules.condition_out("source_condition").alias("condition_out"))
