"""The five catalogue tables: schemas, keys and the bundle passed between jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_NAMES = ("product", "similars", "reviews", "category", "products_per_category")

SCHEMAS = {
    "product": T.StructType([
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("salesrank", T.IntegerType()),
    ]),
    "similars": T.StructType([
        T.StructField("product_asin", T.StringType()),
        T.StructField("similar_asin", T.StringType()),
    ]),
    "reviews": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product_asin", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("id_client", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("helpful", T.IntegerType()),
    ]),
    "category": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "products_per_category": T.StructType([
        T.StructField("product_asin", T.StringType()),
        T.StructField("category_id", T.LongType()),
    ]),
}

# The raw dump as rows: one row per text line of a dump file.
DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

PRIMARY_KEYS = {
    "product": ("asin",),
    "similars": ("product_asin", "similar_asin"),
    "reviews": ("id",),
    "category": ("id",),
    "products_per_category": ("product_asin", "category_id"),
}

NOT_NULL = (
    ("product", "asin"),
    ("similars", "product_asin"),
    ("similars", "similar_asin"),
    ("reviews", "id"),
    ("reviews", "product_asin"),
    ("reviews", "date"),
    ("reviews", "id_client"),
    ("category", "id"),
    ("products_per_category", "product_asin"),
    ("products_per_category", "category_id"),
)

# (child table, child column, parent table, parent column); similars.similar_asin has none.
FOREIGN_KEYS = (
    ("reviews", "product_asin", "product", "asin"),
    ("similars", "product_asin", "product", "asin"),
    ("products_per_category", "product_asin", "product", "asin"),
    ("products_per_category", "category_id", "category", "id"),
)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of table ``name`` in their fixed order and types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


@dataclass(frozen=True)
class CatalogTables:
    """The five catalogue tables as lazy DataFrames."""

    product: DataFrame
    similars: DataFrame
    reviews: DataFrame
    category: DataFrame
    products_per_category: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def conformed(self) -> "CatalogTables":
        return CatalogTables(**{name: conform(df, name) for name, df in self.items()})
