from partfeed.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "feed_refresh" in names and "year_ranges" in names
    assert not any(n.startswith("load_") for n in names)


def test_job_runs_and_writes_feed_text(spark, data_root, scratch, capsys):
    assert main(["rewrite_links", f"{data_root}/sf0.001", "--out", f"{scratch}/links"]) == 0
    assert "written to" in capsys.readouterr().out
    back = spark.read.option("header", "true").option("sep", "^").csv(f"{scratch}/links")
    assert back.count() == spark.read.parquet(f"{data_root}/sf0.001/listing_links.parquet").count()
