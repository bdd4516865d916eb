"""Product catalog: English category names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.ordering import keep_last


def with_category(products: DataFrame, translations: DataFrame | None = None) -> DataFrame:
    """All product columns plus ``category``: the English name, else the raw name.

    Names match exactly; of repeated translation rows the greatest line_no wins.
    """
    if translations is None:
        return products.withColumn("category", F.col("product_category_name"))
    latest = (keep_last(translations, ["product_category_name"], "line_no")
              .select("product_category_name", F.col("product_category_name_english").alias("_english")))
    return (products.join(latest, "product_category_name", "left")
            .withColumn("category", F.coalesce("_english", "product_category_name"))
            .drop("_english"))


def translate_categories(products: DataFrame, translations: DataFrame | None = None) -> DataFrame:
    """Each product with its category: product_id, product_category_name, category."""
    return with_category(products, translations).select("product_id", "product_category_name", "category")
