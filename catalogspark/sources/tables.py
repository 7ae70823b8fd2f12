"""Stored catalogue tables: create, write, read and register for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogspark.schema import SCHEMAS, TABLE_NAMES, CatalogTables, conform


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(current_path(spark, root, name))


def read_tables(spark: SparkSession, root: str) -> CatalogTables:
    """Scan the five stored catalogue tables under ``root``."""
    return CatalogTables(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Scan the stored raw dump, one row per text line."""
    return read_table(spark, root, "dump_lines")


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the five tables empty where they do not exist yet."""
    for name in TABLE_NAMES:
        if not path_exists(spark, current_path(spark, root, name)):
            write_table(spark.createDataFrame([], SCHEMAS[name]), root, name)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> None:
    """Store one table in its fixed schema: ``overwrite`` replaces its rows, ``append`` adds to them.

    What is written is what readers see next, whichever version they read before.
    """
    if not path_exists(df.sparkSession, current_path(df.sparkSession, root, name)):
        conform(df, name).write.parquet(table_path(root, name))
    elif mode == "append":
        append_table(df, root, name)
    elif mode == "overwrite":
        replace_table(df, root, name)
    else:
        raise ValueError(f"unknown mode {mode}")


def write_tables(tables: CatalogTables, root: str, mode: str = "overwrite") -> None:
    """Store all five tables in their fixed schemas."""
    for name, df in tables.items():
        write_table(df, root, name, mode)


def register_views(tables: CatalogTables) -> None:
    """Register the five tables as temporary views under their own names for ad hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, root: str, name: str) -> dict[int, bool]:
    """The numbered folders of a table, and whether each was written completely."""
    fs, pattern = _fs(spark, f"{table_path(root, name)}.v*")
    found = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        found[int(folder.getName().rpartition(".v")[2])] = bool(fs.exists(done))
    return found


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table's rows lie now: its newest complete version, or its plain folder if it has none."""
    done = [number for number, complete in _versions(spark, root, name).items() if complete]
    return f"{table_path(root, name)}.v{max(done):06d}" if done else table_path(root, name)


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a stored table so that readers never see a partial one or none.

    The rows go to a folder with the next number (``df`` may read the table
    itself).  Spark marks it as complete in its last step, and from then on
    ``read_table`` takes it.  A stop at any time before leaves the old table as it
    is.  Earlier versions stay until the operator removes them.
    """
    number = max(_versions(df.sparkSession, root, name), default=0) + 1
    conform(df, name).write.mode("errorifexists").parquet(f"{table_path(root, name)}.v{number:06d}")


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Add rows to a stored table; they appear together when the write is committed."""
    conform(df, name).write.mode("append").parquet(current_path(df.sparkSession, root, name))


def row_counts(spark: SparkSession, root: str, names=TABLE_NAMES) -> DataFrame:
    """One row per stored table: its name and row count."""
    from functools import reduce

    from pyspark.sql import functions as F
    parts = [read_table(spark, root, n).agg(F.count("*").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)
