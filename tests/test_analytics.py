import pytest

from catalogspark import jobs
from catalogspark.operators import analytics as A
from conftest import assert_same_rows, data_dir

NAMES = ['product_review_stats', 'customer_review_stats', 'group_monthly_ratings', 'rating_histogram', 'helpfulness_by_rating', 'category_coverage', 'products_without_reviews', 'rolling_product_rating', 'similar_in_degree', 'reciprocal_similars', 'similar_group_affinity', 'customer_cohort_retention', 'review_group_year_rollup', 'salesrank_bands', 'review_gaps']


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analytics_matches_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, name + "_job")
    assert_same_rows(job(spark, root), getattr(A, name.upper() + "_SQL"), root)
