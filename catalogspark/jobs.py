"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls.  Each reads the tables it needs,
picks any report subject from the data itself, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogspark.operators import analytics as A
from catalogspark.operators import approx as X
from catalogspark.operators import cooccurrence as C
from catalogspark.operators import dump as D
from catalogspark.operators import graph as G
from catalogspark.operators import learning as M
from catalogspark.operators import quality as Q
from catalogspark.operators import reports as R
from catalogspark.operators.adjusted import adjusted_product_ratings
from catalogspark.operators.baskets import frequent_product_sets
from catalogspark.operators.communities import similar_communities
from catalogspark.operators.correlation import salesrank_review_correlation
from catalogspark.operators.history import review_history_features
from catalogspark.operators.shifts import product_rating_shifts
from catalogspark.operators.titles import near_identical_titles
from catalogspark.plans import load as L
from catalogspark.plans import refresh as RF
from catalogspark.plans import repair as RP
from catalogspark.streaming import dump_files as SD
from catalogspark.streaming import reviews as SR
from catalogspark.streaming import sinks as ST
from catalogspark.session import scratch_dir
from catalogspark.sources.by_asin import write_by_asin
from catalogspark.sources.tables import read_dump_lines, read_table, read_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- the seven reports and their menu readings -------------------------------------------

def review_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root, "reviews")
    return R.review_extremes(reviews, R.busiest_product(reviews))


def review_extremes_helpful_first_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root, "reviews")
    return R.review_extremes_helpful_first(reviews, R.busiest_product(reviews))


def similar_by_salesrank_job(spark: SparkSession, root: str) -> DataFrame:
    product, similars = _t(spark, root, "product"), _t(spark, root, "similars")
    return R.similar_by_salesrank(product, similars, R.most_linked_product(product, similars))


def similar_best_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    product, similars = _t(spark, root, "product"), _t(spark, root, "similars")
    return R.similar_best_sellers(product, similars, R.most_linked_product(product, similars))


def daily_rating_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root, "reviews")
    return R.daily_rating(reviews, R.busiest_product(reviews))


def daily_rating_filled_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = _t(spark, root, "reviews")
    return R.daily_rating_filled(reviews, R.busiest_product(reviews))


def group_salesrank_top_job(spark: SparkSession, root: str) -> DataFrame:
    return R.group_salesrank_top(_t(spark, root, "product"))


def group_best_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return R.group_best_sellers(_t(spark, root, "product"))


def most_helpful_products_job(spark: SparkSession, root: str) -> DataFrame:
    return R.most_helpful_products(_t(spark, root, "reviews"), _t(spark, root, "product"))


def most_helpful_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return R.most_helpful_categories(_t(spark, root, "category"),
                                     _t(spark, root, "products_per_category"),
                                     _t(spark, root, "reviews"))


def category_helpful_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    return R.category_helpful_per_product(_t(spark, root, "category"),
                                          _t(spark, root, "products_per_category"),
                                          _t(spark, root, "reviews"))


def top_reviewers_job(spark: SparkSession, root: str) -> DataFrame:
    return R.top_reviewers(_t(spark, root, "reviews"), _t(spark, root, "product"))


# ---- integrity checks ---------------------------------------------------------------------

def _tables(spark: SparkSession, root: str):
    from catalogspark.sources.tables import read_tables
    return read_tables(spark, root)


def product_duplicate_asins_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.product_duplicate_asins(_t(spark, root, "product"))


def category_conflicting_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.category_conflicting_ids(_t(spark, root, "category"))


def similar_duplicate_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.similar_duplicate_edges(_t(spark, root, "similars"))


def category_link_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.category_link_duplicates(_t(spark, root, "products_per_category"))


def review_duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.review_duplicate_ids(_t(spark, root, "reviews"))


def not_null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.not_null_violations(_tables(spark, root))


def review_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.review_orphans(_t(spark, root, "reviews"), _t(spark, root, "product"))


def similar_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.similar_orphans(_t(spark, root, "similars"), _t(spark, root, "product"))


def category_link_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.category_link_orphans(_t(spark, root, "products_per_category"), _t(spark, root, "product"),
                                   _t(spark, root, "category"))


def constraint_report_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.constraint_report(_tables(spark, root))


def repeated_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return Q.repeated_reviews(_t(spark, root, "reviews"))


# ---- descriptive analytics ------------------------------------------------------------------

def product_review_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return A.product_review_stats(_t(spark, root, "reviews"))


def customer_review_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_review_stats(_t(spark, root, "reviews"))


def group_monthly_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return A.group_monthly_ratings(_t(spark, root, "reviews"), _t(spark, root, "product"))


def rating_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return A.rating_histogram(_t(spark, root, "reviews"), _t(spark, root, "product"))


def helpfulness_by_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return A.helpfulness_by_rating(_t(spark, root, "reviews"))


def category_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return A.category_coverage(_t(spark, root, "category"), _t(spark, root, "products_per_category"),
                               _t(spark, root, "reviews"))


def products_without_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return A.products_without_reviews(_t(spark, root, "product"), _t(spark, root, "reviews"))


def rolling_product_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_product_rating(_t(spark, root, "reviews"))


def similar_in_degree_job(spark: SparkSession, root: str) -> DataFrame:
    return A.similar_in_degree(_t(spark, root, "similars"), _t(spark, root, "product"))


def reciprocal_similars_job(spark: SparkSession, root: str) -> DataFrame:
    return A.reciprocal_similars(_t(spark, root, "similars"))


def similar_group_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return A.similar_group_affinity(_t(spark, root, "similars"), _t(spark, root, "product"))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_cohort_retention(_t(spark, root, "reviews"))


def review_group_year_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return A.review_group_year_rollup(_t(spark, root, "reviews"), _t(spark, root, "product"))


def salesrank_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return A.salesrank_bands(_t(spark, root, "product"), _t(spark, root, "reviews"))


def review_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return A.review_gaps(_t(spark, root, "reviews"))


# ---- the raw dump -----------------------------------------------------------------------------

def _parsed(spark: SparkSession, root: str):
    return D.parse_dump(read_dump_lines(spark, root))


def dump_records_job(spark: SparkSession, root: str) -> DataFrame:
    return D.dump_records(_parsed(spark, root))


def parse_dump_products_job(spark: SparkSession, root: str) -> DataFrame:
    return D.extract_products(_parsed(spark, root))


def parse_dump_similars_job(spark: SparkSession, root: str) -> DataFrame:
    return D.extract_similars(_parsed(spark, root))


def parse_dump_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return D.extract_reviews(_parsed(spark, root))


def parse_dump_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return D.extract_categories(_parsed(spark, root))


def parse_dump_product_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return D.extract_product_categories(_parsed(spark, root))


def dump_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return D.find_rejects(_parsed(spark, root))


def category_tree_from_dump_job(spark: SparkSession, root: str) -> DataFrame:
    return D.category_tree(_parsed(spark, root))


def category_ancestor_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return G.ancestor_closure(D.category_tree(_parsed(spark, root)))


def load_catalog_dump_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored dump into a fresh catalogue folder (non-strict) and report row counts."""
    return L.load_dump(spark, read_dump_lines(spark, root), scratch_dir(spark, "catalog-load"), strict=False)


def catalog_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return L.catalog_changes(read_dump_lines(spark, root), _t(spark, root, "product"))


def catalog_deletions_job(spark: SparkSession, root: str) -> DataFrame:
    return L.catalog_deletions(read_dump_lines(spark, root), _t(spark, root, "product"))


def dump_declared_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return D.declared_counts(read_dump_lines(spark, root))


def repair_catalog_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Write a repaired copy of the stored tables and say how many rows were removed and why."""
    return RP.repair_tables(spark, read_tables(spark, root), scratch_dir(spark, "catalog-repaired"))


def second_load_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """What the keys of the stored tables refuse of the dump; the refused rows are written beside."""
    return RP.second_load_conflicts(read_dump_lines(spark, root), read_tables(spark, root), scratch_dir(spark, "second-load"))


def refresh_catalog_from_later_dump_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored dump, then bring the tables to the state of the later one and say what changed."""
    out = scratch_dir(spark, "catalog-refreshed")
    L.load_dump(spark, read_dump_lines(spark, root), out, strict=False)
    return RF.refresh_tables(spark, _t(spark, root, "later_dump_lines"), out)


def catalog_tables_by_asin_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables in asin order for lookups and list their files."""
    return write_by_asin(spark, read_tables(spark, root), scratch_dir(spark, "by-asin"))


def near_identical_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return near_identical_titles(_t(spark, root, "product"))


# ---- the similar-product graph -----------------------------------------------------------------

def _subject(spark: SparkSession, root: str) -> str | None:
    return R.most_linked_product(_t(spark, root, "product"), _t(spark, root, "similars"))


def similar_two_hop_job(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop(_t(spark, root, "similars"), _subject(spark, root))


def similar_neighborhood_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return G.neighborhood_sizes(_t(spark, root, "similars"))


def similar_hops_from_job(spark: SparkSession, root: str) -> DataFrame:
    return G.hops_from(_t(spark, root, "similars"), _subject(spark, root))


def similar_components_job(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_t(spark, root, "similars"))


def similar_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_t(spark, root, "similars"))


def similar_triangles_job(spark: SparkSession, root: str) -> DataFrame:
    return G.triangles(_t(spark, root, "similars"))


def similar_communities_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_communities(_t(spark, root, "similars"))


# ---- approximate answers, samples and co-review ---------------------------------------------

def approx_distinct_reviewers_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return X.distinct_reviewers_by_group(_t(spark, root, "reviews"), _t(spark, root, "product"))


def approx_helpful_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return X.helpful_quantiles(_t(spark, root, "reviews"), _t(spark, root, "product"))


def approx_heavy_reviewers_job(spark: SparkSession, root: str) -> DataFrame:
    return X.heavy_reviewers(_t(spark, root, "reviews"))


def approx_similar_reviewer_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return X.similar_reviewer_sets(_t(spark, root, "reviews"))


def review_sample_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return X.sample_by_group(_t(spark, root, "reviews"), _t(spark, root, "product"))


def co_reviewed_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return C.co_reviewed_pairs(_t(spark, root, "reviews"))


def similar_item_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return C.similar_item_recommendations(_t(spark, root, "reviews"), _t(spark, root, "similars"))


# ---- learned models ------------------------------------------------------------------------

def rating_factorization_job(spark: SparkSession, root: str) -> DataFrame:
    return M.rating_factorization(_t(spark, root, "reviews"))


def helpful_review_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return M.helpful_review_classifier(_t(spark, root, "reviews"), _t(spark, root, "product"))


def product_rating_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return M.product_rating_forecast(_t(spark, root, "reviews"))


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_segments(_t(spark, root, "reviews"), _t(spark, root, "product"))


def adjusted_product_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return adjusted_product_ratings(_t(spark, root, "reviews"))


def review_history_features_job(spark: SparkSession, root: str) -> DataFrame:
    return review_history_features(_t(spark, root, "reviews"))


def product_rating_shifts_job(spark: SparkSession, root: str) -> DataFrame:
    return product_rating_shifts(_t(spark, root, "reviews"))


def frequent_product_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_product_sets(_t(spark, root, "reviews"))


def salesrank_review_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return salesrank_review_correlation(_t(spark, root, "product"), _t(spark, root, "reviews"))


# ---- streaming ------------------------------------------------------------------------------

def _stream_run(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def _review_stream(spark: SparkSession, root: str):
    from catalogspark.schema import SCHEMAS
    return ST.read_stream(spark, f"{root}/reviews.parquet", SCHEMAS["reviews"])


def stream_product_daily_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-product-daily")
    SR.product_daily_reviews(_review_stream(spark, root), out, ckpt)
    return ST.read_upserted(spark, out)


def stream_group_monthly_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-group-monthly")
    SR.group_monthly_reviews(_review_stream(spark, root), _t(spark, root, "product"), out, ckpt)
    return ST.read_upserted(spark, out)


def stream_review_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-dedup")
    SR.review_dedup(_review_stream(spark, root), out, ckpt)
    return ST.read_upserted(spark, out)


def stream_customer_activity_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-activity")
    SR.customer_activity(_review_stream(spark, root), out, ckpt)
    return ST.read_upserted(spark, out)


def stream_review_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-bursts")
    SR.review_bursts(_review_stream(spark, root), out, ckpt)
    return SR.bursts_over(spark, out)



def stream_category_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-category-coverage")
    category = _t(spark, root, "category")
    links = SR.category_links(category, _t(spark, root, "products_per_category"))
    SR.category_coverage_deltas(_review_stream(spark, root), links, out, ckpt)
    return SR.category_coverage_over(spark, category, links, out)

def stream_dump_files_load_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_run(spark, "stream-dump")
    return SD.dump_files_load(spark, f"{root}/dump_lines.parquet", out, ckpt)


# ---- report runner and ad hoc SQL -------------------------------------------------------------

def run_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all seven reports."""
    from catalogspark.plans import reports as P
    from catalogspark.sources.tables import read_tables
    tables = read_tables(spark, root)
    results = P.run_reports(tables, "all", asin=R.busiest_product(tables.reviews))
    return P.report_rows(results)


GROUP_ACTIVITY_SQL = """
SELECT /*+ SHUFFLE_HASH(p) */ p.product_group, count(*) AS reviews, count(DISTINCT r.id_client) AS clients,
       avg(r.rating) AS avg_rating, count_if(r.rating >= :good) AS good_reviews
FROM reviews r JOIN product p ON p.asin = r.product_asin
GROUP BY p.product_group
"""


def adhoc_catalog_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """An analyst query over the registered tables, with the lowest good rating passed as a parameter."""
    from catalogspark.plans import reports as P
    from catalogspark.sources.tables import read_tables
    return P.catalog_sql(spark, read_tables(spark, root), GROUP_ACTIVITY_SQL,
                         {"good": 4})
