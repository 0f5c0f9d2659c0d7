"""Category and product dimensions.

Both are built from partially aggregated counts, so the shuffle carries one
row per (product, brand, category) or per category rather than per event,
and a product that holds a large share of all events costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ["raw_category_id", "category_code", "category_lvl_1", "category_lvl_2",
                    "category_lvl_3", "category_lvl_4"]
PRODUCT_COLUMNS = ["product_id", "brand", "category_code", "category_lvl_1", "category_lvl_2",
                   "category_lvl_3", "category_lvl_4"]


def category_levels(df: DataFrame, code: str = "category_code", depth: int = 4) -> DataFrame:
    """Add ``category_lvl_1..depth``: pieces of the code split on literal dots.

    Missing pieces are NULL, deeper ones are ignored, empty pieces stay ''.
    """
    parts = F.split(F.col(code), "[.]", -1)
    return df.withColumns({f"category_lvl_{i + 1}": F.get(parts, i) for i in range(depth)})


def category_codes(facts: DataFrame) -> DataFrame:
    """One code per non-NULL category id: the smallest non-NULL one seen."""
    pairs = (facts.where(F.col("category_id").isNotNull())
                  .select(F.col("category_id").alias("raw_category_id"), "category_code")
                  .distinct())
    return pairs.groupBy("raw_category_id").agg(F.min("category_code").alias("category_code"))


def category_dimension(facts: DataFrame) -> DataFrame:
    """One row per category id with its code and first four levels."""
    return category_levels(category_codes(facts)).select(*CATEGORY_COLUMNS)


def product_attribute_counts(facts: DataFrame) -> DataFrame:
    """Events per (product, brand, category id); NULL is its own value."""
    return (facts.groupBy("product_id", "brand", "category_id")
                 .agg(F.count(F.lit(1)).alias("events")))


def modal_product_attributes(counts: DataFrame) -> DataFrame:
    """Each product's most frequent (brand, category id) pair.

    Ties go to the smaller brand, then the smaller category id, as text
    with NULLs last; a NULL brand can win.
    """
    w = Window.partitionBy("product_id").orderBy(
        F.col("events").desc(), F.col("brand").asc_nulls_last(),
        F.col("category_id").asc_nulls_last())
    return (counts.withColumn("_rank", F.row_number().over(w))
                  .where(F.col("_rank") == 1)
                  .select("product_id", "brand", "category_id"))


def attach_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join each product's winning category id to the category rows."""
    cats = categories.select(F.col("raw_category_id").alias("category_id"),
                             *CATEGORY_COLUMNS[1:])
    return products.join(cats, "category_id", "left").select(*PRODUCT_COLUMNS)


def product_dimension(facts: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """One row per product with its modal brand and that category's levels."""
    if categories is None:
        categories = category_dimension(facts)
    modal = modal_product_attributes(product_attribute_counts(facts))
    return attach_categories(modal, categories)
