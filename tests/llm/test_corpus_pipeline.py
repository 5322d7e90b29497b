"""All stages in a row, on a small copy of the tables with planted cases made up for this test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_what_they_should_and_keep_the_rest(spark, data_root, scratch):
    draw = random.Random(6)
    prose = lambda n: " ".join(f"w{draw.randrange(9000)}" for _ in range(n))
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    item = next(r.text for r in spark.read.parquet(f"{scratch}/benchmark.parquet").collect() if len(r.text.split()) >= 12)
    clean, passage = prose(200), prose(70)
    planted = [clean, clean, f"{prose(80)} {item} {prose(80)}", f"{prose(90)}\n{passage}", f"{prose(95)}\n{passage}", None]
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    own = spark.createDataFrame([(10_000 + i, t, "own") for i, t in enumerate(planted)], "doc_id bigint, text string, source string")
    both = documents.unionByName(own, allowMissingColumns=True).withColumn("mix_shard", F.lit("taken"))
    both.write.parquet(f"{scratch}/documents.parquet")

    rows = corpus_pipeline.run(spark, scratch).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert set(rows[0].asDict()) == set(both.columns) | {"mix_shard_", "mix_position_"} and rows[0].mix_shard == "taken"
    assert texts[10_000] == clean and 10_001 not in texts and 10_002 not in texts
    assert passage in texts[10_003] and passage not in texts[10_004] and len(texts[10_004].split()) == 95
    for shard in {r.mix_shard_ for r in rows}:
        places = sorted(r.mix_position_ for r in rows if r.mix_shard_ == shard)
        assert places == list(range(len(places)))
