"""A per-product summary kept current as raw text dump files land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import dump as D
from catalogspark.sources.dump_text import numbered_lines
from catalogspark.streaming.sinks import read_before, read_upserted, run_available, stream_path, upsert


def summarise_batch(parsed: D.ParsedDump) -> DataFrame:
    """Per asin of a parsed dump: its last record, and how many reviews it has and what they sum to."""
    record = F.struct("file", "first_line", "title", "product_group", F.col("salesrank_text").try_cast("int").alias("salesrank"))
    products = parsed.records.filter(F.col("asin").isNotNull()).groupBy("asin").agg(F.max(record).alias("last"))
    ratings = D.review_rows(parsed).groupBy("asin").agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    return products.join(ratings, "asin", "left").select(
        "asin", "last", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reviews", "stars")])


def merge_summaries(parts: DataFrame) -> DataFrame:
    """Summaries of different files put together; the order in which they come does not matter."""
    return parts.groupBy("asin").agg(F.max("last").alias("last"), F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"))


def text_catalog_summary(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the text files that lie in ``folder`` by now as a stream, and return the summary of all files so far.

    Each file is complete when it lands and holds whole records.  A product's title,
    group and sales rank come from its last record by file name and line, its
    reviews from all its records.  A micro-batch writes new values for its own
    asins only, made from its files and from what earlier batches stored, so a
    batch that runs again after a stop counts nothing twice.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else spark.readStream
    lines = reader.text(stream_path(spark, folder)).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_dump(numbered_lines(batch)).persist()
        try:
            fresh = summarise_batch(parsed)
            earlier = read_before(spark, out, batch_id)
            if earlier is not None:
                fresh = merge_summaries(fresh.unionByName(earlier.join(fresh.select("asin"), "asin", "left_semi")))
            upsert(fresh, batch_id, out, ["asin"])
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(write), checkpoint)
    return read_upserted(spark, out).select("asin", "last.title", "last.product_group", "last.salesrank", "reviews",
                                            F.try_divide("stars", "reviews").alias("avg_rating"))
