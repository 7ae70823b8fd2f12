"""Stream sources and sinks: table folders as unbounded sources, keyed upserts per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogspark.sources.tables import _fs, path_exists

WHOLE_EVERY = 20
BATCH_BYTES = 1 << 27
STATE_STORE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    STATE_STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE_STORE + "rocksdb.boundedMemoryUsage": "true",
    STATE_STORE + "rocksdb.trackTotalNumberOfRows": "false",
}


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as an exact glob."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read a Parquet table folder as an unbounded stream of its files.

    However much has landed, a micro-batch takes ``files_per_batch`` files or about
    ``BATCH_BYTES`` of them.  The number of tasks that keep state is fixed, so their
    length is that of a batch, and a stop costs no more than one batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_path(spark, path))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """Rows from the last whole copy on."""
    rows = spark.read.parquet(path)
    whole = rows.filter("whole = 1").agg(F.max("batch")).first()[0]
    return rows if whole is None else rows.filter(F.col("batch") >= whole)


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.max_by("row", "batch").alias("row"))


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Insert or replace rows by key (NULL equal to NULL): a micro-batch writes only its own rows.

    Each batch has a folder of its own, and readers take the latest row of a key.
    Every ``WHOLE_EVERY`` batches the folder holds all keys, so that readers can
    pass over what came before.  Rows carry complete values, and a batch that is
    replayed after a restart replaces its own folder.
    """
    fresh = batch.select(F.struct(*keys).alias("key"), F.struct("*").alias("row"))
    whole = int(batch_id % WHOLE_EVERY == WHOLE_EVERY - 1)
    if whole:
        earlier = _stored(batch.sparkSession, path).filter(F.col("batch") < batch_id).select("key", "row", "batch")
        fresh = _latest(earlier.unionByName(fresh.withColumn("batch", F.lit(batch_id))))
    fresh.write.mode("overwrite").parquet(f"{path}/whole={whole}/batch={batch_id}")


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of each key."""
    return _latest(_stored(spark, path)).select("row.*")


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The latest row of each key as it was before a micro-batch; None if nothing was written."""
    if batch_id == 0 or not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path).filter(F.col("batch") < batch_id)
    whole = rows.filter("whole = 1").agg(F.max("batch")).first()[0]
    return _latest(rows if whole is None else rows.filter(F.col("batch") >= whole)).select("row.*")


def run_available(writer, checkpoint: str):
    """Process everything available now in micro-batches, then stop; progress is kept in
    ``checkpoint`` so a restart resumes after the last committed batch.

    State grows with the keys seen so far, so it is kept in RocksDB on disk and not in
    the executors' heap, unless the session names a state store of its own.
    """
    spark = SparkSession.active()
    added = {} if spark.conf.get(STATE_STORE + "providerClass", None) else STATE_ON_DISK
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key in added:
            spark.conf.unset(key)
    query.awaitTermination()
    return query
