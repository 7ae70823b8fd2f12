"""Copy the catalogue tables to and from a relational database through JDBC."""

from __future__ import annotations

from pyspark.sql import SparkSession

from catalogspark.schema import TABLE_NAMES, CatalogTables, conform


def write_jdbc(tables: CatalogTables, url: str, properties: dict[str, str], mode: str = "overwrite",
               batch_size: int = 10000, partitions: int | None = None) -> None:
    """Write the five tables in their fixed schemas; each task inserts its rows in batches."""
    for name, df in tables.items():
        out = conform(df, name)
        if partitions:
            out = out.repartition(partitions)
        out.write.option("batchsize", batch_size).jdbc(url, name, mode=mode, properties=properties)


def read_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
              partition_column: dict[str, tuple[str, int, int, int]] | None = None) -> CatalogTables:
    """Read the five tables back.  ``partition_column`` maps a table to (column, lower, upper,
    partitions) so large tables are read by parallel range queries."""
    frames = {}
    for name in TABLE_NAMES:
        spec = (partition_column or {}).get(name)
        if spec:
            column, lower, upper, parts = spec
            frames[name] = spark.read.jdbc(url, name, column=column, lowerBound=lower, upperBound=upper,
                                           numPartitions=parts, properties=properties)
        else:
            frames[name] = spark.read.jdbc(url, name, properties=properties)
    return CatalogTables(**frames)
