"""Serving open orders from stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.operators.running import sum_before
from tablekit.plans.common import open_tables

OPEN_STATUSES = ["pending", "processing"]


def allocate_stock_to_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give each product's stock to its open order lines, oldest orders first.

    A line gets what is left of its product once all earlier lines are served,
    which follows from a running sum of quantities: no product's lines need to
    pass through one task. Writes products with the stock that is left. Run
    again into the same folder, lines keep what they got, and only what they
    still lack is taken from new stock."""
    ws, pr, so, ol = open_tables(spark, "allocate_stock_to_orders", data_dir, out_dir, "products", "shop_orders", "order_lines")
    orders = so.where(F.col("status").isin(*OPEN_STATUSES)).select("order_id", "order_date")
    stock = pr.select("product_id", F.greatest(F.coalesce("stock_quantity", F.lit(0)), F.lit(0)).alias("_stock"))
    lines = ol.where("quantity > 0").select("line_id", "order_id", "product_id", "quantity").join(orders, "order_id")
    if ws.has("stock_allocations"):
        served = ws.table("stock_allocations").select("line_id", F.col("allocated").alias("_had"))
        lines = lines.join(served, "line_id", "left").fillna(0, "_had")
    else:
        lines = lines.withColumn("_had", F.lit(0))
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id"), F.col("line_id")]
    wanted = sum_before(lines.withColumn("_lacks", F.col("quantity") - F.col("_had")), "product_id", order, "_lacks", "_before")
    left = F.greatest(F.col("_stock") - F.col("_before"), F.lit(0))
    given = (wanted.join(stock, "product_id").withColumn("_given", F.least("_lacks", left).cast("int"))
             .withColumn("allocated", F.col("_had") + F.col("_given")))
    given = ws.publish("newly_allocated", given.select(
        "line_id", "order_id", "product_id", "quantity", "allocated",
        (F.col("quantity") - F.col("allocated")).alias("backordered"), F.col("_given").alias("given")))
    taken = given.groupBy("product_id").agg(F.sum("given").alias("_taken"))
    rest = (F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))).cast("int")
    written = ws.publish_all({
        "products": pr.join(taken, "product_id", "left").withColumn("stock_quantity", rest).select(pr.columns),
        "stock_allocations": given.drop("given")})
    return written["stock_allocations"]


ALLOCATE_STOCK_TO_ORDERS_SQL = """
WITH l AS (SELECT l.line_id, l.order_id, l.product_id, l.quantity, greatest(p.stock_quantity, 0) AS stock,
                  COALESCE(sum(l.quantity) OVER (PARTITION BY l.product_id ORDER BY o.order_date NULLS LAST, l.order_id, l.line_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
           WHERE o.status IN ('pending', 'processing') AND l.quantity > 0)
SELECT line_id, order_id, product_id, quantity, CAST(least(quantity, greatest(stock - before, 0)) AS INTEGER) AS allocated,
       CAST(quantity - least(quantity, greatest(stock - before, 0)) AS INTEGER) AS backordered
FROM l"""
