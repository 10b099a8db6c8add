"""Loads that hold incoming rows to the rules of the tables they enter.

What breaks a rule is written apart with the reason, never dropped. Rows that
belong together, such as an order and its lines, are accepted or rejected as one
batch. Each job can run again into the folder it wrote and loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tablekit.operators.changes import hit
from tablekit.operators.constraints import batch_verdicts, first_broken
from tablekit.operators.dedupe import drop_copies
from tablekit.plans.changes import apply_changes, archive_inactive, merge_change_feed
from tablekit.plans.common import job_workspace, load, open_tables
from tablekit.plans.shop import ALLOWED_ORDER_STATUSES
from tablekit.sources.storage import Workspace


def _not_yet(ws: Workspace, name: str, rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key the workspace's table does not hold."""
    return rows.join(ws.table(name).select(key), key, "left_anti").select(rows.columns) if ws.has(name) else rows


def acceptable_customers(ws: Workspace, customers: DataFrame) -> DataFrame:
    """Complete customers not loaded before whose email no loaded customer and no smaller customer_id holds."""
    complete = _not_yet(ws, "shop_customers", customers.dropna(subset=["name", "email", "registration_date"]), "customer_id")
    holders = complete.select("email", F.lit(1).alias("order"), "customer_id")
    if ws.has("shop_customers"):
        holders = holders.unionByName(ws.table("shop_customers").select("email", F.lit(0).alias("order"), "customer_id"))
    first = holders.groupBy("email").agg(F.min(F.struct("order", "customer_id"))["customer_id"].alias("customer_id"))
    return complete.join(first, ["email", "customer_id"], "left_semi")


def _known(rows: DataFrame, reference: str, table: DataFrame, key: str, name: str) -> DataFrame:
    """rows with a column saying whether their reference is NULL or names a row of table."""
    keys = table.select(F.col(key).alias("_key")).distinct()
    return (rows.join(keys, F.col(reference) == F.col("_key"), "left")
            .withColumn(name, F.col(reference).isNull() | F.col("_key").isNotNull()).drop("_key"))


def load_shop_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load customers and products row by row, then each order together with
    its lines: one bad row rejects its whole batch and no other. Returns one
    verdict per order. Rejected rows go to tables of their own."""
    cu, pr, so, ol = load(spark, data_dir, "shop_customers", "products", "shop_orders", "order_lines")
    ws = job_workspace(spark, "load_shop_orders", out_dir)
    sound = ~hit((F.col("price") < 0) | (F.col("stock_quantity") < 0))
    ws.publish_all({"products_rejected": pr.where(~sound)}, append={
        "shop_customers": acceptable_customers(ws, cu),
        "products": _not_yet(ws, "products", pr.where(sound), "product_id")})

    orders = _known(so, "customer_id", ws.table("shop_customers"), "customer_id", "_known")
    bad_order = (~F.col("_known") | F.col("order_date").isNull() | hit(F.col("total_amount") < 0)
                 | ~hit(F.col("status").isin(*ALLOWED_ORDER_STATUSES)))
    lines = _known(ol, "product_id", ws.table("products"), "product_id", "_known")
    bad_line = ~F.col("_known") | hit(F.col("quantity") <= 0) | ~hit(F.col("unit_price") > 0)
    # An order is the head of its batch; lines of unknown orders form batches without one.
    rows = (orders.select("order_id", F.lit(True).alias("head"), bad_order.alias("bad"))
            .unionByName(lines.select("order_id", F.lit(False).alias("head"), bad_line.alias("bad"))))
    verdicts = ws.publish("order_batches", batch_verdicts(rows, "order_id"))

    accepted = verdicts.where("accepted").select("order_id")
    ws.publish_all({
        "shop_customers_rejected": _not_yet(ws, "shop_customers", cu, "customer_id"),
        "shop_orders_rejected": so.join(accepted, "order_id", "left_anti").select(so.columns),
        "order_lines_rejected": ol.join(accepted, "order_id", "left_anti").select(ol.columns)}, append={
        "shop_orders": _not_yet(ws, "shop_orders", so.join(accepted, "order_id", "left_semi"), "order_id").select(so.columns),
        "order_lines": _not_yet(ws, "order_lines", ol.join(accepted, "order_id", "left_semi"), "line_id").select(ol.columns)})
    return verdicts.where("has_head").select("order_id", (F.col("rows") - 1).alias("lines"), "bad_rows",
                                             F.col("accepted").alias("loaded"))


LOAD_SHOP_ORDERS_SQL = """
WITH c AS (SELECT min(customer_id) AS customer_id FROM shop_customers
           WHERE name IS NOT NULL AND email IS NOT NULL AND registration_date IS NOT NULL GROUP BY email),
p AS (SELECT product_id FROM products WHERE NOT COALESCE(price < 0 OR stock_quantity < 0, false)),
o AS (SELECT order_id, CAST((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c))
             OR order_date IS NULL OR COALESCE(total_amount < 0, false)
             OR COALESCE(status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'), true) AS INT) AS bad
      FROM shop_orders),
l AS (SELECT order_id, count(*) AS n,
             count(*) FILTER ((product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p))
                              OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0) AS bad
      FROM order_lines GROUP BY order_id)
SELECT o.order_id, COALESCE(l.n, 0) AS lines, o.bad + COALESCE(l.bad, 0) AS bad_rows, o.bad + COALESCE(l.bad, 0) = 0 AS loaded
FROM o LEFT JOIN l ON l.order_id = o.order_id"""


def judge_changes(employees: DataFrame, changes: DataFrame, departments: DataFrame) -> DataFrame:
    """changes with outcome and rule, each judged on the employees that the earlier ones left.

    Whether an employee is present before a change follows from the last change
    that settled it: a delete, or an insert that breaks no row rule. So one
    window over each employee's own changes replaces a replay in order."""
    known = departments.select(F.col("dept_id").alias("_dept")).distinct()
    present = employees.select(F.col("emp_id").alias("_emp")).distinct()
    rows = (drop_copies(changes, "change_seq").join(known, F.col("dept_id") == F.col("_dept"), "left")
            .join(present, F.col("emp_id") == F.col("_emp"), "left"))
    nameless, underpaid = F.col("last_name").isNull(), hit(F.col("salary") <= 0)
    unplaced = F.col("dept_id").isNotNull() & F.col("_dept").isNull()
    settles = F.when(F.col("op") == "D", False).when((F.col("op") == "I") & ~(nameless | underpaid | unplaced), True)
    earlier = Window.partitionBy("emp_id").orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    there = F.coalesce(F.last(settles, ignorenulls=True).over(earlier), F.col("_emp").isNotNull())
    judged = rows.withColumn("_there", there)
    missing = (F.col("op") != "I") & ~F.col("_there")
    rule = F.when(~missing & (F.col("op") != "D"), first_broken({
        "name_required": nameless, "salary_positive": underpaid,
        "primary_key": (F.col("op") == "I") & F.col("_there"), "dept_fk": unplaced}))
    return (judged.withColumn("rule", rule)
            .withColumn("outcome", F.when(missing, "no_row").when(F.col("rule").isNotNull(), "rejected").otherwise("applied"))
            .drop("_dept", "_emp", "_there"))


def load_staff_changes_checked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the staff change feed under the employee table's rules; a change
    that breaks one is written apart and changes nothing."""
    ws, e, c, d = open_tables(spark, "load_staff_changes_checked", data_dir, out_dir, "employees", "staff_changes", "departments")
    if ws.has("judged_changes"):  # changes judged by an earlier run are not applied again
        c = c.join(ws.table("judged_changes").select("change_seq"), "change_seq", "left_anti").select(c.columns)
    new = ws.publish("newly_judged_changes", judge_changes(e, c, d))
    applied = new.where("outcome = 'applied'").select(c.columns)
    # An employee deleted and hired again starts anew, without the old row's other columns.
    kept = e.join(applied.where("op = 'D'").select("emp_id").distinct(), "emp_id", "left_anti").select(e.columns)
    written = ws.publish_all({"employees": apply_changes(kept, applied)}, append={
        "judged_changes": new, "rejected_changes": new.where("outcome = 'rejected'")})
    return written["judged_changes"].select("change_seq", "emp_id", "op", "outcome", "rule")


def _joined_key(email: Column) -> Column:
    """What duplicate customers share: the email in lower case without outer spaces, NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the oldest customer of each email address and hand it the orders of
    the others. Returns the removed customers with their number of orders."""
    ws, cu, so = open_tables(spark, "merge_duplicate_customers", data_dir, out_dir, "shop_customers", "shop_orders")
    keyed = cu.select("customer_id", _joined_key(F.col("email")).alias("_email")).where("_email IS NOT NULL")
    kept = keyed.groupBy("_email").agg(F.min("customer_id").alias("kept_customer_id"))
    removed = ws.publish("merged_customers", keyed.join(kept, "_email").where("customer_id != kept_customer_id")
                         .select("customer_id", "kept_customer_id"))
    moved = so.join(removed, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
    counts = so.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    report = (removed.join(counts, "customer_id", "left")
              .select("customer_id", "kept_customer_id", F.coalesce("orders_moved", F.lit(0)).cast("bigint").alias("orders_moved")))
    ws.publish_all({"shop_customers": cu.join(removed, "customer_id", "left_anti").select(cu.columns),
                    "shop_orders": moved.select(so.columns)})
    return report


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(trim(email, ' '))) AS kept_customer_id
           FROM shop_customers WHERE trim(email, ' ') <> '')
SELECT customer_id, kept_customer_id,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = k.customer_id) AS orders_moved
FROM k WHERE customer_id <> kept_customer_id"""


def _per_dept(rows: DataFrame, count: str) -> DataFrame:
    return rows.groupBy("dept_id").agg(F.count(F.lit(1)).alias(count))


def staff_month_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Close a staffing period: apply the change feed, delete terminated staff,
    archive inactive staff and refresh the department summary. Each step reads
    what the one before it wrote, and a run without new changes moves nothing."""
    ws, e, c, d = open_tables(spark, "staff_month_end", data_dir, out_dir, "employees", "staff_changes", "departments")
    earlier = [ws.table(n) if ws.has(n) else None for n in ("applied_batches", "change_marks")]
    state = merge_change_feed(e, c, *earlier)
    e = ws.publish_all({"employees": state.table, "applied_batches": state.applied_batches,
                        "change_marks": state.marks})["employees"]
    gone = hit(F.col("status") == "Terminated")
    remaining, _, moved = archive_inactive(e.where(~gone))
    left = ws.publish_all({"employees": remaining}, append={"employee_archive": moved})["employees"]
    staff = left.groupBy("dept_id").agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("salaries"))
    summary = d.select("dept_id")
    for part in (staff, _per_dept(moved, "archived"), _per_dept(e.where(gone), "deleted")):
        summary = summary.join(part, "dept_id", "left")
    zero = lambda name, kind: F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)
    return ws.publish("department_summary", summary.select(
        "dept_id", zero("employees", "bigint"), zero("salaries", T.DecimalType(38, 2)), zero("archived", "bigint"),
        zero("deleted", "bigint")))


STAFF_MONTH_END_SQL = """
WITH c AS (SELECT emp_id, arg_max(op, change_seq) AS op, max(change_seq) AS change_seq FROM staff_changes GROUP BY emp_id),
e AS (SELECT emp_id, dept_id, salary, status FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM c)
      UNION ALL
      SELECT DISTINCT s.emp_id, s.dept_id, s.salary, s.status FROM staff_changes s JOIN c USING (change_seq) WHERE c.op <> 'D')
SELECT d.dept_id, count(e.emp_id) FILTER (COALESCE(e.status NOT IN ('Terminated', 'Inactive'), true)) AS employees,
       CAST(COALESCE(sum(e.salary) FILTER (COALESCE(e.status NOT IN ('Terminated', 'Inactive'), true)), 0) AS DECIMAL(38,2)) AS salaries,
       count(*) FILTER (e.status = 'Inactive') AS archived, count(*) FILTER (e.status = 'Terminated') AS deleted
FROM departments d LEFT JOIN e ON e.dept_id = d.dept_id GROUP BY d.dept_id"""
