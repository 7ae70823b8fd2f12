import pytest

from catalogspark import jobs
from catalogspark.operators import quality as Q
from conftest import assert_same_rows, data_dir

NAMES = ['product_duplicate_asins', 'category_conflicting_ids', 'similar_duplicate_edges', 'category_link_duplicates', 'review_duplicate_ids', 'not_null_violations', 'review_orphans', 'similar_orphans', 'category_link_orphans', 'constraint_report', 'repeated_reviews']


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_check_matches_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, name + "_job")
    assert_same_rows(job(spark, root), getattr(Q, name.upper() + "_SQL"), root)


def plan_of(spark, job):
    """The physical plan of a job over tables too large to broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("name", ["review_orphans", "top_reviewers", "adhoc_catalog_sql", "constraint_report"])
def test_reviews_of_one_product_are_never_sorted_to_find_it(spark, name):
    plan = plan_of(spark, getattr(jobs, name + "_job"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_reviews_are_counted_where_equal_rows_meet(spark):
    # Counting before the shuffle would hold most rows of a file in memory.
    plan = plan_of(spark, jobs.repeated_reviews_job)
    assert plan.rindex("Aggregate") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["similar_duplicate_edges", "category_link_duplicates", "review_duplicate_ids"])
def test_keys_are_counted_where_equal_ones_meet(spark, name):
    plan = plan_of(spark, getattr(jobs, name + "_job"))
    assert plan.rindex("Aggregate") < plan.index("Exchange")
