"""Run a chosen list of the seven reports over one shared set of inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogspark.operators import reports as R
from catalogspark.schema import CatalogTables
from catalogspark.sources.tables import register_views

REPORTS = ("review_extremes", "similar_by_salesrank", "daily_rating", "group_salesrank_top",
           "most_helpful_products", "most_helpful_categories", "top_reviewers")
NEEDS_ASIN = {"review_extremes", "similar_by_salesrank", "daily_rating"}


def run_reports(tables: CatalogTables, names="all", asin: str | None = None) -> dict[str, DataFrame]:
    """The chosen reports (a list of names, or 'all') as DataFrames over the same inputs.

    The three single-product reports need ``asin``; unknown names are rejected.
    """
    chosen = list(REPORTS) if names == "all" else list(names)
    unknown = [n for n in chosen if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    if asin is None and NEEDS_ASIN & set(chosen):
        raise ValueError("review_extremes, similar_by_salesrank and daily_rating need an asin")
    t = tables
    builders = {
        "review_extremes": lambda: R.review_extremes(t.reviews, asin),
        "similar_by_salesrank": lambda: R.similar_by_salesrank(t.product, t.similars, asin),
        "daily_rating": lambda: R.daily_rating(t.reviews, asin),
        "group_salesrank_top": lambda: R.group_salesrank_top(t.product),
        "most_helpful_products": lambda: R.most_helpful_products(t.reviews, t.product),
        "most_helpful_categories": lambda: R.most_helpful_categories(t.category, t.products_per_category, t.reviews),
        "top_reviewers": lambda: R.top_reviewers(t.reviews, t.product),
    }
    return {name: builders[name]() for name in chosen}


def report_rows(results: dict[str, DataFrame]) -> DataFrame:
    """The rows of all reports in one table: report, row number in the report's order, and the row as JSON."""
    parts = []
    for name, df in results.items():
        rows = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"), F.monotonically_increasing_id().alias("pos"))
        # A report is a top list or has a row for each day, so ordering it in one task is bounded.
        parts.append(rows.select(F.lit(name).alias("report"), F.row_number().over(Window.orderBy("pos")).alias("row_no"), "row"))
    return reduce(DataFrame.unionByName, parts)


def catalog_sql(spark: SparkSession, tables: CatalogTables, query: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL over the five tables registered under their own names.

    Values are passed as named parameters (``:name`` in the text), never pasted into it.
    """
    register_views(tables)
    return spark.sql(query, args=args or {})
