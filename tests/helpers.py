"""Builders for small tables made up inside the tests."""

from pyspark.sql import functions as F

from partfeed.schema import CATALOGUE_COLUMNS, CATALOGUE_EXTRA_COLUMNS, STAGED_COLUMNS


def frame(spark, columns, rows):
    """A string table with ``columns``; each row is a dict of some columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def catalogue(spark, rows):
    return frame(spark, CATALOGUE_COLUMNS + CATALOGUE_EXTRA_COLUMNS, rows)


def staged(spark, rows):
    return frame(spark, STAGED_COLUMNS, rows)


def categories(spark, pairs):
    return spark.createDataFrame(pairs, "category_id string, category_path string")


def collect_set(df, *cols):
    return sorted((tuple(r) for r in df.select(*[F.col(c) for c in cols]).collect()), key=repr)
