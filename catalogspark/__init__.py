"""Spark jobs for a product catalogue with customer reviews.

The library turns a multi-line product metadata dump into five catalogue
tables (products, similar-product links, reviews, categories and
product-category links), checks their keys and references, stores them, and
answers reports and analytics over them.  Every job is a DataFrame plan that
Spark distributes; nothing is collected to the driver beyond scalars.
"""

from catalogspark.schema import TABLE_NAMES, CatalogTables

__all__ = ["TABLE_NAMES", "CatalogTables"]
