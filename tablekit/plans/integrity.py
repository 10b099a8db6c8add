"""Integrity jobs: key, reference and row-rule checks, restricted and
cascading deletes, and quarantining loads.

Checks return violation rows rather than failing, so one bad row can be
quarantined instead of rejecting a whole load. Every check is a scan, an
aggregation on the key or an anti join; none pairs rows with each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.operators.changes import hit
from tablekit.operators.constraints import (cascade, composite_key_violations, duplicate_values, key_violations,
                                            reference_counts, row_rule_violations)
from tablekit.operators.dedupe import drop_copies
from tablekit.plans.common import job_workspace, load, open_tables
from tablekit.plans.shop import ALLOWED_ORDER_STATUSES
from tablekit.sources.schemas import SPECS


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee emails held by more than one employee (exact comparison, NULL exempt)."""
    e = load(spark, data_dir, "employees")
    return duplicate_values(e, ["email"], "holders")


CHECK_UNIQUE_EMAILS_SQL = """
SELECT email, count(*) AS holders FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

DECLARED_KEYS = [("employees", "emp_id"), ("projects", "project_id"), ("assignments", "assignment_id"),
                 ("staff_changes", "change_seq"), ("shop_customers", "customer_id"),
                 ("shop_orders", "order_id"), ("order_lines", "line_id")]


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated key values, one aggregation per table."""
    parts = [key_violations(load(spark, data_dir, t).select(k), t, k) for t, k in DECLARED_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1" for t, k in DECLARED_KEYS)

def check_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that repeat a product of their order, and assignments that
    repeat an employee, project and day; repeated loads of one assignment count once."""
    ol, a = load(spark, data_dir, "order_lines", "assignments")
    return (composite_key_violations(ol, "order_lines", "line_id", ["order_id", "product_id"], primary=True)
            .unionByName(composite_key_violations(drop_copies(a, "assignment_id"), "assignments", "assignment_id",
                                                  ["employee_id", "project_id", "assignment_date"], primary=False)))


CHECK_COMPOSITE_KEYS_SQL = """
SELECT 'order_lines' AS table_name, line_id AS row_id, 'key_null' AS rule FROM order_lines
  WHERE order_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'order_lines', line_id, 'key_repeated' FROM order_lines l WHERE EXISTS (
  SELECT 1 FROM order_lines x WHERE x.order_id = l.order_id AND x.product_id = l.product_id AND x.line_id <> l.line_id)
UNION ALL SELECT DISTINCT 'assignments', assignment_id, 'key_repeated' FROM assignments a WHERE EXISTS (
  SELECT 1 FROM assignments x WHERE x.employee_id = a.employee_id AND x.project_id = a.project_id
    AND x.assignment_date = a.assignment_date AND x.assignment_id <> a.assignment_id)"""

# (child table, child column, child row id, parent table, parent key)
REFERENCES = [("employees", "dept_id", "emp_id", "departments", "dept_id"),
              ("projects", "dept_id", "project_id", "departments", "dept_id"),
              ("employees", "manager_id", "emp_id", "employees", "emp_id"),
              ("assignments", "employee_id", "assignment_id", "employees", "emp_id"),
              ("assignments", "project_id", "assignment_id", "projects", "project_id"),
              ("shop_orders", "customer_id", "order_id", "shop_customers", "customer_id"),
              ("order_lines", "order_id", "line_id", "shop_orders", "order_id"),
              ("order_lines", "product_id", "line_id", "products", "product_id")]


def reference_violations(child: DataFrame, child_name: str, row_id: str,
                         refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """(reference, row_id, missing_value) for every non-NULL reference of a
    child table that names no parent row, checking all of the table's
    references in one scan: each parent's distinct keys are left-joined
    (broadcast when small), then the broken references are exploded."""
    flagged = child
    broken = []
    for i, (col, parent, pk) in enumerate(refs):
        keys = parent.select(F.col(pk).alias(f"_k{i}")).distinct()
        flagged = flagged.join(keys, F.col(col) == F.col(f"_k{i}"), "left")
        broken.append(F.when(F.col(col).isNotNull() & F.col(f"_k{i}").isNull(),
                             F.struct(F.lit(f"{child_name}.{col}").alias("reference"),
                                      F.col(col).cast("bigint").alias("missing_value"))))
    return (flagged.select(F.col(row_id).cast("bigint").alias("row_id"),
                           F.explode(F.array_compact(F.array(*broken))).alias("_b"))
            .select("_b.reference", "row_id", "_b.missing_value"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references naming no parent, one scan per child table."""
    by_child: dict[str, list[tuple[str, str, str, str]]] = {}
    for child, col, rid, parent, pk in REFERENCES:
        by_child.setdefault(child, []).append((col, rid, parent, pk))
    parts = []
    for child, refs in by_child.items():
        rid = refs[0][1]
        cols = sorted({rid} | {col for col, _, _, _ in refs})
        parts.append(reference_violations(load(spark, data_dir, child).select(*cols), child, rid,
                                          [(col, load(spark, data_dir, parent), pk) for col, _, parent, pk in refs]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{child}.{col}' AS reference, CAST(c.{rid} AS BIGINT) AS row_id, CAST(c.{col} AS BIGINT) AS missing_value "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})"
    for child, col, rid, parent, pk in REFERENCES)


def row_rules(products: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Single-row rule violations of products, projects and employees."""
    return (row_rule_violations(products, "products", "product_id",
                                {"price_nonnegative": F.col("price") < 0,
                                 "stock_nonnegative": F.col("stock_quantity") < 0})
            .unionByName(row_rule_violations(projects, "projects", "project_id",
                                             {"end_after_start": F.col("end_date") < F.col("start_date")}))
            .unionByName(row_rule_violations(employees, "employees", "emp_id",
                                             {"salary_positive": F.col("salary") <= 0})))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the single-row check rules of products, projects and employees."""
    pr, pj, e = load(spark, data_dir, "products", "projects", "employees")
    return row_rules(pr, pj, e)


CHECK_ROW_RULES_SQL = """
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_id, 'price_nonnegative' AS rule FROM products WHERE price < 0
UNION ALL SELECT 'products', product_id, 'stock_nonnegative' FROM products WHERE stock_quantity < 0
UNION ALL SELECT 'projects', project_id, 'end_after_start' FROM projects WHERE end_date < start_date
UNION ALL SELECT 'employees', emp_id, 'salary_positive' FROM employees WHERE salary <= 0"""


def products_delete_restrict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """DELETE products priced <= 0 under ON DELETE RESTRICT: a product that
    order lines refer to is blocked; the rest are removed."""
    ws, pr, ol = open_tables(spark, "products_delete_restrict", data_dir, out_dir, "products", "order_lines")
    doomed = pr.where(hit(F.col("price") <= 0)).select("product_id")
    verdict = (reference_counts(doomed, "product_id", ol.select("product_id"), "product_id", "referencing_lines")
               .withColumn("deletable", F.col("referencing_lines") == 0))
    deletable = verdict.where("deletable").select("product_id")
    ws.publish("products", pr.join(deletable, "product_id", "left_anti"))
    return verdict


PRODUCTS_DELETE_RESTRICT_SQL = """
SELECT p.product_id, count(l.line_id) AS referencing_lines, count(l.line_id) = 0 AS deletable
FROM products p LEFT JOIN order_lines l ON l.product_id = p.product_id
WHERE p.price <= 0 GROUP BY p.product_id"""


def delete_customers_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete customers registered before 2019-07-01, cascading to their
    orders and those orders' lines. Doomed rows are found parent first
    with semi joins on the keys; the kept tables are the anti joins."""
    ws, cu, so, ol = open_tables(spark, "delete_customers_cascade", data_dir, out_dir, "shop_customers", "shop_orders",
                                 "order_lines")
    doomed_c = cu.where(hit(F.col("registration_date") < F.lit(date(2019, 7, 1))))
    kept_c = cu.where(~hit(F.col("registration_date") < F.lit(date(2019, 7, 1))))
    doomed_o, kept_o = cascade(doomed_c, "customer_id", so, "customer_id")
    doomed_o = ws.publish("doomed_orders", doomed_o.select("order_id"))
    doomed_l, kept_l = cascade(doomed_o, "order_id", ol, "order_id")
    ws.publish_all({"shop_customers": kept_c, "shop_orders": kept_o, "order_lines": kept_l})
    return (doomed_c.select(F.lit("shop_customers").alias("table_name"), F.col("customer_id").alias("row_id"))
            .unionByName(doomed_o.select(F.lit("shop_orders").alias("table_name"), F.col("order_id").alias("row_id")))
            .unionByName(doomed_l.select(F.lit("order_lines").alias("table_name"), F.col("line_id").alias("row_id"))))


DELETE_CUSTOMERS_CASCADE_SQL = """
WITH c AS (SELECT customer_id FROM shop_customers WHERE registration_date < DATE '2019-07-01'),
o AS (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM c))
SELECT 'shop_customers' AS table_name, customer_id AS row_id FROM c
UNION ALL SELECT 'shop_orders', order_id FROM o
UNION ALL SELECT 'order_lines', line_id FROM order_lines WHERE order_id IN (SELECT order_id FROM o)"""


def add_unique_email_constraint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ADD CONSTRAINT shop_customers_email_key UNIQUE (email): validate the
    existing rows; the rule is recorded only if nothing breaks it. Every job
    that later writes shop_customers into the same folder is held to it."""
    ws, cu = open_tables(spark, "add_unique_email_constraint", data_dir, out_dir, "shop_customers")
    dups = duplicate_values(cu.select("email"), ["email"], "n")
    report = (dups.agg(F.count(F.lit(1)).alias("violating_values"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"))
              .select(F.lit("shop_customers_email_key").alias("constraint_name"), "violating_values",
                      "violating_rows", (F.col("violating_values") == 0).alias("adopted")))
    stored = ws.publish("constraint_checks", report)
    ws.publish("adopted_constraints", stored.where("adopted")
               .select("constraint_name", F.lit("shop_customers").alias("table_name"),
                       F.array(F.lit("email")).alias("columns")))
    if stored.first()["adopted"]:
        rules = ws.facts("shop_customers").get("unique", {})
        ws.record("shop_customers", unique={**rules, "shop_customers_email_key": ["email"]})
    return stored


ADD_UNIQUE_EMAIL_CONSTRAINT_SQL = """
WITH d AS (SELECT email, count(*) AS n FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
SELECT 'shop_customers_email_key' AS constraint_name, count(*) AS violating_values,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS violating_rows, count(*) = 0 AS adopted FROM d"""


def _split_quarantine(name: str, table: DataFrame, id_col: str, violations: DataFrame) -> dict[str, DataFrame]:
    """The accepted rows of a table and its quarantined rows with their rules."""
    bad = violations.where(F.col("table_name") == name)
    ids = bad.select(F.col("row_id").alias("_rid")).distinct()
    accepted = table.join(ids, F.col(id_col) == F.col("_rid"), "left_anti")
    rules = bad.groupBy(F.col("row_id").alias("_rid")).agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    quarantined = table.join(rules, F.col(id_col) == F.col("_rid"), "inner").drop("_rid")
    return {name: accepted, f"{name}_quarantine": quarantined}


def shop_violations(cu: DataFrame, so: DataFrame, ol: DataFrame, pr: DataFrame) -> DataFrame:
    """Every rule a shop customer, order or order line breaks."""
    allowed = ALLOWED_ORDER_STATUSES
    dup_email = duplicate_values(cu.select("email"), ["email"], "_n").select(F.col("email").alias("_dup"))
    cu_flagged = cu.join(dup_email, F.col("email") == F.col("_dup"), "left")
    c_rules = row_rule_violations(cu_flagged, "shop_customers", "customer_id", {
        "name_required": F.col("name").isNull(),
        "email_required": F.col("email").isNull(),
        "registration_date_required": F.col("registration_date").isNull(),
        "email_unique": F.col("_dup").isNotNull()})
    cust_ids = cu.select(F.col("customer_id").alias("_cid")).distinct()
    so_flagged = so.join(cust_ids, F.col("customer_id") == F.col("_cid"), "left")
    o_rules = row_rule_violations(so_flagged, "shop_orders", "order_id", {
        "customer_fk": F.col("customer_id").isNotNull() & F.col("_cid").isNull(),
        "order_date_required": F.col("order_date").isNull(),
        "total_nonnegative": F.col("total_amount") < 0,
        "status_allowed": F.col("status").isNull() | ~F.col("status").isin(*allowed)})
    order_ids = so.select(F.col("order_id").alias("_oid")).distinct()
    product_ids = pr.select(F.col("product_id").alias("_pid")).distinct()
    ol_flagged = (ol.join(order_ids, F.col("order_id") == F.col("_oid"), "left")
                  .join(product_ids, F.col("product_id") == F.col("_pid"), "left"))
    l_rules = row_rule_violations(ol_flagged, "order_lines", "line_id", {
        "order_fk": F.col("_oid").isNull(),
        "product_fk": F.col("product_id").isNotNull() & F.col("_pid").isNull(),
        "quantity_positive": F.col("quantity") <= 0,
        "unit_price_positive": F.col("unit_price").isNull() | (F.col("unit_price") <= 0)})
    return c_rules.unionByName(o_rules).unionByName(l_rules)


def validate_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the shop tables against their rules, then write accepted rows
    and quarantined rows (with the rules each broke) per table."""
    cu, so, ol, pr = load(spark, data_dir, "shop_customers", "shop_orders", "order_lines", "products")
    ws = job_workspace(spark, "validate_shop_tables", out_dir)
    violations = ws.publish("violations", shop_violations(cu, so, ol, pr))
    ws.publish_all({**_split_quarantine("shop_customers", cu, "customer_id", violations),
                    **_split_quarantine("shop_orders", so, "order_id", violations),
                    **_split_quarantine("order_lines", ol, "line_id", violations)})
    return violations


VALIDATE_SHOP_TABLES_SQL = """
WITH dup AS (SELECT email FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
SELECT 'shop_customers' AS table_name, customer_id AS row_id, 'name_required' AS rule FROM shop_customers WHERE name IS NULL
UNION ALL SELECT 'shop_customers', customer_id, 'email_required' FROM shop_customers WHERE email IS NULL
UNION ALL SELECT 'shop_customers', customer_id, 'registration_date_required' FROM shop_customers WHERE registration_date IS NULL
UNION ALL SELECT 'shop_customers', customer_id, 'email_unique' FROM shop_customers WHERE email IN (SELECT email FROM dup)
UNION ALL SELECT 'shop_orders', order_id, 'customer_fk' FROM shop_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'shop_orders', order_id, 'order_date_required' FROM shop_orders WHERE order_date IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'total_nonnegative' FROM shop_orders WHERE total_amount < 0
UNION ALL SELECT 'shop_orders', order_id, 'status_allowed' FROM shop_orders
  WHERE status IS NULL OR status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
UNION ALL SELECT 'order_lines', line_id, 'order_fk' FROM order_lines l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'order_lines', line_id, 'product_fk' FROM order_lines l
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'order_lines', line_id, 'quantity_positive' FROM order_lines WHERE quantity <= 0
UNION ALL SELECT 'order_lines', line_id, 'unit_price_positive' FROM order_lines WHERE unit_price IS NULL OR unit_price <= 0"""


def staff_violations(e: DataFrame, p: DataFrame, a: DataFrame, d: DataFrame) -> DataFrame:
    """Reference-rule violations of employees and de-duplicated assignments."""
    dept_ids = d.select(F.col("dept_id").alias("_did")).distinct()
    e_rules = row_rule_violations(e.join(dept_ids, F.col("dept_id") == F.col("_did"), "left"), "employees",
                                  "emp_id", {"dept_fk": F.col("dept_id").isNotNull() & F.col("_did").isNull()})
    emp_ids = e.select(F.col("emp_id").alias("_eid")).distinct()
    proj_ids = p.select(F.col("project_id").alias("_pid")).distinct()
    flagged = (a.join(emp_ids, F.col("employee_id") == F.col("_eid"), "left")
               .join(proj_ids, F.col("project_id") == F.col("_pid"), "left"))
    a_rules = row_rule_violations(flagged, "assignments", "assignment_id", {
        "employee_fk": F.col("employee_id").isNotNull() & F.col("_eid").isNull(),
        "project_fk": F.col("project_id").isNotNull() & F.col("_pid").isNull()})
    return e_rules.unionByName(a_rules)


def ingest_staff_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load employees, projects and assignments under their declared schemas,
    keep each repeated assignment load once, quarantine rows that break a
    reference rule, and write the clean tables and the quarantine."""
    e, p, a, d = load(spark, data_dir, "employees", "projects", "assignments", "departments")
    ws = job_workspace(spark, "ingest_staff_tables", out_dir)
    a1 = ws.publish("assignments_deduplicated", drop_copies(a, "assignment_id"))
    violations = ws.publish("quarantine_rules", staff_violations(e, p, a1, d))
    ws.publish_all({**_split_quarantine("employees", e, "emp_id", violations),
                    **_split_quarantine("assignments", a1, "assignment_id", violations),
                    "projects": p})
    return violations


INGEST_STAFF_TABLES_SQL = """
WITH a AS (SELECT DISTINCT * FROM assignments)
SELECT 'employees' AS table_name, emp_id AS row_id, 'dept_fk' AS rule FROM employees e
  WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
UNION ALL SELECT 'assignments', assignment_id, 'employee_fk' FROM a
  WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = a.employee_id)
UNION ALL SELECT 'assignments', assignment_id, 'project_fk' FROM a
  WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = a.project_id)"""


NOT_NULL_TABLES = ["departments", "employees", "projects", "assignments", "shop_customers", "products",
                   "shop_orders", "order_lines"]


def not_null_violations(df: DataFrame, table: str, id_col: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, row_id) for every NULL in a NOT NULL column, in one scan."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"),
                      F.explode(F.array_compact(F.array(*flags))).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_id"))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding NULL in a column their table declares NOT NULL."""
    parts = []
    for t in NOT_NULL_TABLES:
        spec = SPECS[t]
        parts.append(not_null_violations(load(spark, data_dir, t), t, spec.key[0], spec.not_null))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({SPECS[t].key[0]} AS BIGINT) AS row_id "
        f"FROM {t} WHERE {c} IS NULL" for t in NOT_NULL_TABLES for c in SPECS[t].not_null)


CHECK_NOT_NULL_COLUMNS_SQL = _not_null_sql()


def staff_change_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch of the staff change feed: distinct changes by
    operation, repeated deliveries, and the ranges of change_seq and
    changed_at. Copies are counted from rows versus distinct change_seq,
    with the distinct count taken per (batch, change_seq) first."""
    c = load(spark, data_dir, "staff_changes")
    per_change = (c.groupBy("batch_id", "change_seq")
                  .agg(F.count(F.lit(1)).alias("_copies"), F.first("op").alias("op"),
                       F.first("changed_at").alias("changed_at")))
    return (per_change.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(F.col("op") == "I", 1)).alias("inserts"),
                 F.count(F.when(F.col("op") == "U", 1)).alias("updates"),
                 F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
                 (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_deliveries"),
                 F.min("change_seq").alias("first_change_seq"), F.max("change_seq").alias("last_change_seq"),
                 F.min("changed_at").alias("first_changed_at"), F.max("changed_at").alias("last_changed_at")))


STAFF_CHANGE_BATCH_AUDIT_SQL = """
WITH c AS (SELECT batch_id, change_seq, count(*) AS copies, any_value(op) AS op, any_value(changed_at) AS changed_at
           FROM staff_changes GROUP BY batch_id, change_seq)
SELECT batch_id, count(*) AS changes, count(*) FILTER (WHERE op = 'I') AS inserts,
       count(*) FILTER (WHERE op = 'U') AS updates, count(*) FILTER (WHERE op = 'D') AS deletes,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_deliveries,
       min(change_seq) AS first_change_seq, max(change_seq) AS last_change_seq,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM c GROUP BY batch_id"""
