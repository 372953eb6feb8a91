"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.dedup import current_lines

#: Products of one basket that are paired in one task.
TOGETHER = 64


def basket_affinity(sales: DataFrame, shared: int = 5, together: int = TOGETHER) -> DataFrame:
    """Every pair of SKUs with at least ``shared`` common baskets, with confidence both ways and lift.

    A basket is the lines of one transaction with a quantity above 0, and a SKU counts once in it. SKUs in
    fewer baskets than ``shared`` cannot be in a pair and leave before pairs are made. A very large basket is cut
    into stretches, and each two of them are paired on their own.
    """
    items = current_lines(sales, ["transaction_id", "sku", "qty"]).where("qty > 0").select("transaction_id", "sku").distinct()
    baskets = items.agg(F.count_distinct("transaction_id").alias("baskets"))
    often = items.groupBy("sku").agg(F.count("*").alias("n")).where(F.col("n") >= shared)
    kept = items.join(often.select("sku"), "sku", "left_semi")
    parts = kept.groupBy("transaction_id").agg(F.ceil(F.count("*") / together).cast("int").alias("parts"))
    cut = kept.join(parts, "transaction_id").withColumn("own", F.pmod(F.xxhash64("sku"), F.col("parts")).cast("int"))
    one = cut.select("transaction_id", F.col("sku").alias("x"), F.col("own").alias("i"), F.explode(F.sequence("own", F.col("parts") - 1)).alias("j"))
    two = cut.select("transaction_id", F.col("sku").alias("y"), F.explode(F.sequence(F.lit(0), F.col("own"))).alias("i"), F.col("own").alias("j"))
    pairs = (one.join(two, ["transaction_id", "i", "j"]).where("i < j OR x < y")
             .groupBy(F.least("x", "y").alias("sku_a"), F.greatest("x", "y").alias("sku_b")).agg(F.count("*").alias("baskets_both"))
             .where(F.col("baskets_both") >= shared))
    both = F.col("baskets_both").cast("double")
    return (pairs.join(often.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
            .join(often.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
            .select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b", (both / F.col("baskets_a")).alias("confidence_ab"),
                    (both / F.col("baskets_b")).alias("confidence_ba"),
                    (both * baskets.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
