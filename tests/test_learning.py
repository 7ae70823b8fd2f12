import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogspark import jobs
from catalogspark.session import cut_lineage
from conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_rating_factorization_beats_the_mean(spark, root):
    got = jobs.rating_factorization_job(spark, root).toPandas()
    con = duck(root)
    test = con.execute("""
        WITH tr AS (SELECT * FROM reviews WHERE date < DATE '2005-01-01' AND rating IS NOT NULL)
        SELECT id, rating FROM reviews r WHERE date >= DATE '2005-01-01' AND rating IS NOT NULL
          AND id_client IN (SELECT id_client FROM tr) AND product_asin IN (SELECT product_asin FROM tr)
    """).df()
    mean = con.execute("SELECT avg(rating) FROM reviews WHERE date < DATE '2005-01-01' AND rating IS NOT NULL").fetchall()[0][0]
    assert sorted(got["id"]) == sorted(test["id"])
    merged = test.merge(got, on="id")
    assert merged["prediction"].between(0, 5).all()
    rmse = np.sqrt(((merged["prediction"] - merged["rating"]) ** 2).mean())
    base = np.sqrt(((mean - merged["rating"]) ** 2).mean())
    assert rmse <= 0.97 * base, (rmse, base)


def auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_helpful_classifier_auc(spark, root):
    got = jobs.helpful_review_classifier_job(spark, root).toPandas()
    truth = duck(root).execute("""
        SELECT id, CAST(helpful * 2 > votes * 1.5 AS INTEGER) AS label FROM reviews
        WHERE votes >= 5 AND helpful IS NOT NULL AND id % 5 = 0""").df()
    merged = truth.merge(got, on="id")
    assert len(merged) == len(truth) == len(got)
    assert merged["probability"].between(0, 1).all()
    assert auc(merged["label"].to_numpy(), merged["probability"].to_numpy()) >= 0.6


def test_forecast_beats_history_mean(spark, root):
    got = jobs.product_rating_forecast_job(spark, root).toPandas()
    split = duck(root).execute("""
        WITH r AS (SELECT product_asin, rating,
                          row_number() OVER (PARTITION BY product_asin ORDER BY date, id) AS k,
                          count(*) OVER (PARTITION BY product_asin) AS n
                   FROM reviews WHERE rating IS NOT NULL)
        SELECT product_asin, avg(rating) FILTER (WHERE k <= n // 2) AS hist,
               avg(rating) FILTER (WHERE k > n // 2) AS target
        FROM r WHERE n >= 10 GROUP BY product_asin""").df()
    merged = split.merge(got, on="product_asin")
    assert len(merged) == len(split) == len(got)
    assert (merged["forecast"] - merged["target"]).abs().mean() <= (merged["hist"] - merged["target"]).abs().mean()


def test_segments_cover_every_customer(spark, root):
    got = jobs.customer_segments_job(spark, root).toPandas()
    clients = duck(root).execute("SELECT count(DISTINCT id_client) FROM reviews").fetchall()[0][0]
    assert len(got) == clients == got["id_client"].nunique()
    assert got["segment"].nunique() > 1


@pytest.mark.parametrize("job", [jobs.customer_segments_job, jobs.helpful_review_classifier_job])
def test_models_are_fitted_on_stored_features(spark, root, job):
    # Each pass of the fit would otherwise join and sum all reviews again.
    files = job(spark, root).inputFiles()
    assert files and not [f for f in files if "reviews.parquet" in f]


def test_checkpointed_rounds_keep_no_shuffle_files(spark):
    def stored():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}
    before = stored()
    counts = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    assert not stored() - before
    assert counts.count() == 7
