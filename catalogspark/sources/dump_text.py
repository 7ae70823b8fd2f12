"""Read raw dump text files (plain or gzip, LF or CRLF) as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump(spark: SparkSession, path: str, file_column: str = "file_path") -> DataFrame:
    """Scan dump text files into ``(file, line_no, text)`` rows, numbered 1.. in each file.

    ``file_column`` is ``file_path``, or ``file_name`` if no two folders hold files of the same name.
    """
    return numbered_lines(spark.read.text(path).select(
        F.col(f"_metadata.{file_column}").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text")))


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """Number the lines of text files just scanned as ``file``, ``block``, ``text``.

    Spark splits a plain file into blocks read in parallel (a gzip file is one
    block).  Lines keep their order inside a block, so a line's number is its
    position less the first one of its block, plus the lines of earlier blocks;
    only the small table of blocks is ordered.
    """
    raw = scanned.withColumn("pos", F.monotonically_increasing_id())
    blocks = raw.groupBy("file", "block").agg(F.count("*").alias("n"), F.min("pos").alias("first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return raw.join(offsets, ["file", "block"]).select(
        "file", (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("bigint").alias("line_no"), "text")
