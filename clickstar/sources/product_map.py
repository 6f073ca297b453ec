"""The product-name map: one JSON object from product id text to product name.

The object arrives either as a table of its entries in file order
(entry_no, product_key, product_name) or as a JSON file.  As when a JSON
object is loaded, a key that occurs twice keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def entries_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a JSON object file as (entry_no, product_key, product_name).

    The object is one document, parsed as ``map<string,string>``; entry
    numbers follow the map's order.
    """
    text = spark.read.text(path, wholetext=True)
    m = F.from_json(F.col("value"), "map<string,string>")
    return text.select(F.posexplode(m)).select(
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        F.col("key").alias("product_key"),
        F.col("value").alias("product_name"),
    )


def read_json_map(entries: DataFrame) -> DataFrame:
    """One row per distinct key text with the name of its last entry.

    Keys compare exactly as text (' 123', '0123' and '123' differ); null and
    empty names are kept as given.
    """
    return entries.groupBy("product_key").agg(
        F.max_by("product_name", "entry_no").alias("product_name")
    )
