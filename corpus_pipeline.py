"""Turn raw documents into a training mix: drop toxic documents, near copies, repeated passages and benchmark leaks, then mix sources.

``run`` applies the stages in order.  Each one's result is written as Parquet and
read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.llm import jobs
from catalogspark.llm.leaks import with_leaks
from catalogspark.llm.mixing import mix_sources
from catalogspark.llm.near_dedup import near_duplicate_classes
from catalogspark.llm.toxicity import score_toxicity
from catalogspark.llm.unit_dedup import remove_repeated_units
from catalogspark.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    scored = score_toxicity(docs, docs, jobs.read(spark, sf_dir, "labels"), ~jobs.held_out())
    return scored.filter("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies; documents without an id stay."""
    classes = near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut sentences and lines that an earlier document holds; documents left empty by that go."""
    cut = remove_repeated_units(docs)
    left = (F.size("removed_spans") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    return cut.filter(left).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return with_leaks(spark, docs, jobs.read(spark, sf_dir, "benchmark")).filter("size(leaks) = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often each remaining document enters the training mix."""
    return mix_sources(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; the result says how often each one is taken."""
    docs, out = jobs.read(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
