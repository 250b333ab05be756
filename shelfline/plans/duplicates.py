"""Group catalogue products that are entered more than once under nearly the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.graph import connected_components
from shelfline.operators.names import name_form, similar_forms
from shelfline.session import checkpoint_root, table_path


def duplicate_products(products: DataFrame) -> DataFrame:
    """``product_id, group_id`` of every product whose name is like that of another one.

    Products are linked directly or through others; a group is named by its
    least id.  An id may have several names, and all of them count.
    """
    checkpoint_root(products.sparkSession)
    named = (products.where("product_id IS NOT NULL AND product_name IS NOT NULL")
                     .select("product_id", name_form(F.col("product_name")).alias("form")).where("form != ''").distinct())
    # All products of one form are linked to the first of them, which stands for the form.
    first = named.groupBy("form").agg(F.min("product_id").alias("first")).checkpoint()
    equal = named.join(first, "form").select(F.col("product_id").alias("src"), F.col("first").alias("dst"))
    alike = (similar_forms(first).join(first.toDF("a", "src"), "a").join(first.toDF("b", "dst"), "b").select("src", "dst"))
    links = equal.unionByName(alike).where("src != dst").distinct()
    return connected_components(links, "src", "dst", "product_id").withColumnRenamed("component", "group_id")


def duplicate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to merge, by group."""
    return duplicate_products(spark.read.parquet(table_path(tables_dir, "products")))
