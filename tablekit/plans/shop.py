"""Reports over the shop tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablekit.operators.ranking import rank_desc
from tablekit.plans.common import load

DEC38 = T.DecimalType(38, 2)


def _line_value() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def order_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines.
    Lines are summed per order first (partial aggregation), then joined."""
    so, ol = load(spark, data_dir, "shop_orders", "order_lines")
    lines = (ol.groupBy("order_id")
             .agg(F.coalesce(F.sum(_line_value()), F.lit(Decimal(0))).cast(DEC38).alias("line_total")))
    return (so.select("order_id", "total_amount").join(lines, "order_id")
            .where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("line_total")))
            .select("order_id", "total_amount", "line_total",
                    (F.col("total_amount") - F.col("line_total")).cast(DEC38).alias("difference")))


ORDER_TOTAL_RECONCILE_SQL = """
WITH l AS (SELECT order_id, CAST(COALESCE(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS line_total
           FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.total_amount, l.line_total, CAST(o.total_amount - l.line_total AS DECIMAL(38,2)) AS difference
FROM shop_orders o JOIN l ON l.order_id = o.order_id
WHERE o.total_amount IS NULL OR o.total_amount <> l.line_total"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order count, lifetime value, first and last order date.
    Orders are aggregated per customer_id before the join; the busiest
    customers collapse to one row per map task."""
    cu, so = load(spark, data_dir, "shop_customers", "shop_orders")
    per = (so.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_v"),
                F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))
    return (cu.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_v", F.lit(Decimal(0))).cast(DEC38).alias("lifetime_value"),
                    "first_order_date", "last_order_date"))


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, count(o.order_id) AS orders,
       CAST(COALESCE(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS lifetime_value,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id"""


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product from its lines, ranked within its category
    (ties share a rank). Lines are summed per product map-side; the rank
    comes from revenue counts per category (see rank_desc)."""
    pr, ol = load(spark, data_dir, "products", "order_lines")
    rev = (ol.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum(_line_value()).alias("_r")))
    with_revenue = (pr.select("product_id", "category").join(rev, "product_id", "left")
                    .select("product_id", "category",
                            F.coalesce("_r", F.lit(Decimal(0))).cast(DEC38).alias("revenue")))
    return (rank_desc(with_revenue, "category", "revenue", "revenue_rank")
            .select("product_id", "category", "revenue", "revenue_rank"))


PRODUCT_REVENUE_RANK_SQL = """
WITH r AS (SELECT p.product_id, p.category,
                  CAST(COALESCE(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue
           FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id GROUP BY p.product_id, p.category)
SELECT product_id, category, revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM r"""


# The order statuses the shop accepts, as stored.
ALLOWED_ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status after trimming and lower-casing ('unknown' for
    NULL): how many orders, how many carry that exact allowed spelling, the
    sum of their non-NULL totals, and whether the normalized status is an
    allowed one. Shows how much cleaning a status rule would need."""
    so = load(spark, data_dir, "shop_orders")
    norm = F.coalesce(F.lower(F.trim(F.col("status"))), F.lit("unknown"))
    return (so.groupBy(norm.alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("status").isin(*ALLOWED_ORDER_STATUSES), 1)).alias("exact_spelling"),
                 F.coalesce(F.sum("total_amount"), F.lit(Decimal(0))).cast(DEC38).alias("total_amount"))
            .withColumn("allowed", F.col("status").isin(*ALLOWED_ORDER_STATUSES)))


ORDER_STATUS_SUMMARY_SQL = """
SELECT COALESCE(lower(trim(status)), 'unknown') AS status, count(*) AS orders,
       count(*) FILTER (WHERE status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')) AS exact_spelling,
       CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_amount,
       COALESCE(lower(trim(status)), 'unknown') IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS allowed
FROM shop_orders GROUP BY 1"""


def customer_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that differ only in case or surrounding spaces: per normalized
    email held in two or more spellings, the number of spellings and of
    customers. An exact UNIQUE rule lets these through."""
    cu = load(spark, data_dir, "shop_customers")
    spelled = (cu.where(F.col("email").isNotNull())
               .groupBy(F.lower(F.trim(F.col("email"))).alias("normalized_email"), F.col("email"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (spelled.groupBy("normalized_email")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("customers"))
            .where(F.col("spellings") > 1))


CUSTOMER_EMAIL_COLLISIONS_SQL = """
SELECT lower(trim(email)) AS normalized_email, count(DISTINCT email) AS spellings, count(*) AS customers
FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) > 1"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that orders hold together, with the orders that hold both and each.

    Repeated lines collapse before the self join on the order, so an order
    pairs only its distinct products."""
    held = (load(spark, data_dir, "order_lines").where("product_id IS NOT NULL AND order_id IS NOT NULL")
            .select("order_id", "product_id").distinct())
    each = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(each.toDF("product_a", "orders_a"), "product_a").join(each.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2"""
