"""From crawled documents to a training mix, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and
the folder of the source tables. Its result is written before the next begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partfeed.llm import decontamination, jobs, line_dedup, mixing, simhash, toxicity
from partfeed.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    model = toxicity.train(docs, jobs.training_labels(spark, sf_dir))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return line_dedup.dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, one row for each place in a training shard."""
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")))
    own = mixed.columns[-1]  # "mix", with underscores added until no other column has the name
    shard, position = f"{own}_shard", f"{own}_position"
    while {shard, position} & set(docs.columns):
        shard, position = f"{shard}_", f"{position}_"
    return mixed.withColumn(own, F.explode(f"{own}.places")).select(
        *docs.columns, F.col(f"{own}.shard").alias(shard), F.col(f"{own}.position").alias(position)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages; each result is written to the shared folder."""
    folder = f"{shared_dir(spark)}/llm/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
