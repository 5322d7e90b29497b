"""Load named tables from a folder and bind columns by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; parquet prunes columns and filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_text_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` as text, matching header names case-insensitively.

    Feed files spell headers inconsistently (``Brand``/``brand``), so columns
    are bound by name regardless of case and position, and every value is
    read as a string. The output uses the spelling given in ``names``.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    cols = []
    for n in names:
        actual = by_lower.get(n.lower())
        if actual is None:
            raise ValueError(f"column {n!r} not found among {df.columns}")
        cols.append(F.col(f"`{actual}`").cast("string").alias(n))
    return df.select(*cols)
