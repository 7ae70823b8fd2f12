"""One job for each operator: read the tables under a folder, run it over all rows and return its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.llm.articles import extract_articles
from catalogspark.llm.languages import predict_languages
from catalogspark.llm.leaks import with_leaks
from catalogspark.llm.mixing import mix_sources
from catalogspark.llm.near_dedup import near_duplicate_classes
from catalogspark.llm.neighbours import nearest_neighbours
from catalogspark.llm.quality import keep_by_quality
from catalogspark.llm.repeated_bytes import remove_repeated_bytes
from catalogspark.llm.toxicity import score_toxicity
from catalogspark.llm.unit_dedup import remove_repeated_units
from catalogspark.llm.whitening import whiten

MIX_WEIGHTS, MIX_SHARE = [3.0, 1.0, 2.0], 1.5
FOLDS = 5


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(read(spark, root, "documents"), MIX_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_units_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the sentences and lines that an earlier one holds."""
    return remove_repeated_units(read(spark, root, "documents").select("doc_id", "text"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labelled ones."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, docs, read(spark, root, "labels"), ~held_out())
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(read(spark, root, "documents"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the number of edited words."""
    found = with_leaks(spark, read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20).select("query_id", "rank", "vec_id", "score")


def article_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(read(spark, root, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "row.url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = read(spark, root, "documents")
    found = predict_languages(docs.select("doc_id", "text"), docs.select("doc_id", "text", "lang"), ~held_out())
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that stand elsewhere too."""
    cut = remove_repeated_bytes(read(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", F.col("size").alias("n_bytes"), (F.col("size") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the eight directions of largest variance, each scaled to variance 1."""
    rows, fitted, error = whiten(read(spark, root, "embeddings").select("vec_id", "embedding"), 8)
    explained = [] if fitted is None else (fitted.deviations ** 2 / fitted.total_variance).tolist() if fitted.total_variance else []
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fitted.count if fitted else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def text_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to learn from; the labels of four fifths of them teach the trees."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    judged = keep_by_quality(docs, docs, read(spark, root, "labels"), ~held_out())
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "score", held_out("row.doc_id").alias("held_out"))
