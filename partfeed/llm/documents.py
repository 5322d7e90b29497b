"""Helpers that the document operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from partfeed.session import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    Later steps start from the written rows: an executor that is lost costs
    only the tasks it was running, and costly columns are computed once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def located(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme and host, for tasks that open files in it by themselves.

    A path without a scheme lies on the cluster's default file system, which
    only Spark knows. A small table written there tells.
    """
    spark.range(1).write.parquet(f"{folder}/place")
    return spark.read.parquet(f"{folder}/place").inputFiles()[0].rsplit("/", 2)[0]


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], Iterator[dict[str, list]]], schema: str) -> DataFrame:
    """Pass Arrow batches of ``df`` through ``rows`` as columns of Python values.

    ``rows`` takes one batch as ``{column: values}`` and yields batches of the
    same form with the columns of ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for out in rows({n: batch.column(i).to_pylist() for i, n in enumerate(batch.schema.names)}):
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass the rows of each group through ``rows``, sorted by ``order``, as tuples of ``keys`` and the other columns.

    A task reads its groups one after the other and holds one at a time, so
    callers have to keep groups small; there may be any number of them.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = (row for _, group in groupby(read, lambda row: row[: len(keys)]) for row in rows(list(group)))
        while part := list(islice(out, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    dealt = df.select(*keys, *[c for c in df.columns if c not in keys]).repartition(*keys)
    return dealt.sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def raw_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the columns ``more`` and the text's UTF-8 bytes; a null text counts as empty."""
    return docs.select("doc_id", *more, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
