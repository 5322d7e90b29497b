"""Plan shape: no Python evaluation, no cartesian products, pruned scans."""

from partfeed import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listable_filter_and_columns_reach_the_scan(spark, data_root):
    df = jobs.listable_parts(spark, f"{data_root}/sf0.001").select("PartNumber")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(ImageURL), IsNotNull(ProductType), Not(EqualTo(ProductType,Wheel))]" in plan
    assert "OENumber" not in plan and "popular" not in plan


def test_category_lookup_is_broadcast(spark, data_root):
    df = jobs.assign_category(spark, f"{data_root}/sf0.001")
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "SortMergeJoin" not in plan


def test_group_numbering_shuffles_wide_rows_twice(spark, data_root):
    plan = plan_of(jobs.number_group_items(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2  # to drop repeats, and to number within groups
    assert "SortMergeJoin" not in plan


def test_merging_years_takes_one_shuffle_by_fingerprint(spark, data_root):
    for job in (jobs.collect_years, jobs.year_ranges):
        plan = plan_of(job(spark, f"{data_root}/sf0.001"))
        assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(_group") == 1
