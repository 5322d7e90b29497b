"""Bounded, repeatable samples of labelled rows for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 1, F.lit(False))


def thinned(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows by a hash of their ``doc_id``, the same ones on each run; all if there are fewer."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.xxhash64("doc_id", F.lit("sample")) < F.lit(int(2**64 * (most / n)) - 2**63))


def distinct_texts(docs: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Texts of at most ``max_chars`` characters, equal ones once, so that copies don't weigh more.

    Of equal texts the row with the lowest ``doc_id`` stays, with its label.
    """
    short = docs if max_chars is None else docs.where(F.length("text") <= max_chars)
    first = F.min_by(F.struct(*docs.columns), F.struct("doc_id")).alias("_row")
    return short.groupBy(F.xxhash64("text").alias("_text")).agg(first).select("_row.*")
