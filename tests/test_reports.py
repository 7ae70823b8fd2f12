import json

import pytest
from pyspark.sql import functions as F

from catalogspark import jobs
from catalogspark.plans import reports as P
from catalogspark.schema import SCHEMAS, CatalogTables


# Made-up catalogue with NULLs, ties and repeated rows; the expected rows are worked out by hand.
PRODUCTS = [("A", "Ay", "Book", 10), ("B", "Bee", "Book", 30), ("C", None, "Book", 20), ("D", "Dee", "DVD", None), ("E", "Ee", None, None), ("B", "Bee", "Book", 30)]
SIMILARS = [("A", "B"), ("A", "C"), ("A", "D"), ("A", "X"), ("B", "A")]
REVIEWS = [(1, "A", "2001-01-01", "k", 5, 9, 3), (2, "A", "2001-01-01", "l", 1, 9, 3), (3, "A", "2001-01-02", "k", None, 9, 8), (4, "A", "2001-01-03", "m", 5, 9, 7),
           (5, "B", "2001-01-03", "k", 0, 9, 99), (6, "B", "2001-01-04", "l", 4, 9, 2), (7, "C", "2001-01-04", "k", 3, 9, None), (8, "D", "2001-01-05", "m", 2, 9, 4)]
CATEGORIES = [(1, "All"), (2, "Some"), (3, "Few"), (4, "None")]
LINKS = [("A", 1), ("B", 1), ("C", 1), ("D", 2), ("A", 3), ("A", 3), ("C", 4), ("B", 9)]


@pytest.fixture(scope="module")
def made_up(spark):
    reviews = spark.createDataFrame(REVIEWS, "id long, product_asin string, date string, id_client string, rating int, votes int, helpful int")
    return CatalogTables(
        product=spark.createDataFrame(PRODUCTS, SCHEMAS["product"]), similars=spark.createDataFrame(SIMILARS, SCHEMAS["similars"]),
        reviews=reviews.withColumn("date", F.col("date").cast("date")), category=spark.createDataFrame(CATEGORIES, SCHEMAS["category"]),
        products_per_category=spark.createDataFrame(LINKS, SCHEMAS["products_per_category"]))


def test_report_runner_returns_the_rows(made_up):
    got = P.report_rows(P.run_reports(made_up, ["daily_rating", "top_reviewers"], asin="A")).collect()
    daily = [json.loads(r.row) for r in sorted(got, key=lambda r: r.row_no) if r.report == "daily_rating"]
    assert daily == [{"date": "2001-01-01", "avg_rating": 3.0}, {"date": "2001-01-02", "avg_rating": None}, {"date": "2001-01-03", "avg_rating": 5.0}]
    assert sum(r.report == "top_reviewers" for r in got) == 4
    with pytest.raises(ValueError):
        P.run_reports(made_up, ["daily_rating"])


def test_ad_hoc_sql_reads_every_review(spark, made_up):
    got = {r.product_group: (r.reviews, r.clients, r.good_reviews) for r in P.catalog_sql(spark, made_up, jobs.GROUP_ACTIVITY_SQL, {"good": 4}).collect()}
    assert got == {"Book": (9, 3, 4), "DVD": (1, 1, 0)}
