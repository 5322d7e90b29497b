from partfeed.session import RECOMMENDED_CONF, cluster_conf, ensure_checkpoint_dir, job_dir, run_dir, shared_dir


def test_cluster_conf_scales_with_input_within_bounds():
    small, mid, huge = (cluster_conf(n) for n in (10**6, 10 * 2**40, 100 * 2**40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(mid["spark.sql.shuffle.partitions"]) > 10_000
    assert huge["spark.sql.shuffle.partitions"] == "200000"
    assert all(huge[k] == v for k, v in RECOMMENDED_CONF.items())


def test_output_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert job_dir(spark, "j", "/in").startswith(root)
    first, second = run_dir(spark, "j", "/in"), run_dir(spark, "j", "/in")
    assert first != second and first.startswith(job_dir(spark, "j", "/in"))
    assert job_dir(spark, "j", "/in") != job_dir(spark, "j", "/other")
    assert ensure_checkpoint_dir(spark)
