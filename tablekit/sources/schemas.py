"""Declared schemas of the staffing, shop and access tables.

Files are always read under these schemas, never inferred: a file whose
columns drift fails the read instead of silently changing types downstream.
A TableSpec adds what Parquet cannot hold: the key, column defaults and
the NOT NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STR, INT, LONG, DATE, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()
BOOL = T.BooleanType()


def DEC(p: int, s: int) -> T.DecimalType:
    """decimal(p, s)."""
    return T.DecimalType(p, s)


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("dept_id", INT), ("dept_name", STR), ("location", STR),
                           ("budget", DEC(15, 2)), ("manager_id", LONG), ("created_at", TS)),
    "employees": _schema(("emp_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
                         ("phone", STR), ("dept_id", INT), ("salary", DEC(10, 2)), ("hire_date", DATE),
                         ("manager_id", LONG), ("status", STR), ("notes", STR), ("updated_at", TS)),
    "projects": _schema(("project_id", LONG), ("project_name", STR), ("dept_id", INT),
                        ("budget", DEC(12, 2)), ("start_date", DATE), ("end_date", DATE), ("status", STR)),
    "assignments": _schema(("assignment_id", LONG), ("employee_id", LONG), ("project_id", LONG),
                           ("hours_worked", DEC(5, 1)), ("assignment_date", DATE), ("loaded_at", TS)),
    "staff_changes": _schema(("change_seq", LONG), ("emp_id", LONG), ("op", STR), ("first_name", STR),
                             ("last_name", STR), ("email", STR), ("dept_id", INT), ("salary", DEC(10, 2)),
                             ("status", STR), ("changed_at", TS), ("batch_id", INT)),
    "shop_customers": _schema(("customer_id", LONG), ("name", STR), ("email", STR), ("phone", STR),
                              ("registration_date", DATE)),
    "products": _schema(("product_id", INT), ("name", STR), ("description", STR), ("category", STR),
                        ("price", DEC(10, 2)), ("stock_quantity", INT)),
    "shop_orders": _schema(("order_id", LONG), ("customer_id", LONG), ("order_date", DATE),
                           ("total_amount", DEC(10, 2)), ("status", STR)),
    "order_lines": _schema(("line_id", LONG), ("order_id", LONG), ("product_id", INT), ("quantity", INT),
                           ("unit_price", DEC(10, 2))),
    "db_roles": _schema(("role_name", STR), ("is_superuser", BOOL), ("can_login", BOOL), ("created_seq", LONG)),
    "db_objects": _schema(("object_id", LONG), ("schema_name", STR), ("object_name", STR), ("kind", STR),
                          ("owner", STR), ("created_seq", LONG)),
    "access_log": _schema(("seq", LONG), ("action", STR), ("kind", STR), ("grantee", STR),
                          ("granted_role", STR), ("privileges", T.ArrayType(STR, True)),
                          ("schema_name", STR), ("object_name", STR), ("logged_at", TS)),
}


@dataclass(frozen=True)
class TableSpec:
    """What a table declares beyond its column types."""

    name: str
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return SCHEMAS[self.name]


# Column defaults of the staffing tables: new hires start on 40000.00 and
# status 'Active'; every other omitted column is NULL.
EMPLOYEE_DEFAULTS = {"salary": Decimal("40000.00"), "status": "Active"}

# NOT NULL columns are the ones the business rules require, so a load can
# break them; keys are the declared primary keys.
SPECS: dict[str, TableSpec] = {
    "departments": TableSpec("departments", ("dept_id",), ("dept_id", "dept_name")),
    "employees": TableSpec("employees", ("emp_id",), ("emp_id", "first_name", "last_name", "hire_date"),
                           EMPLOYEE_DEFAULTS),
    "projects": TableSpec("projects", ("project_id",), ("project_id", "project_name")),
    "assignments": TableSpec("assignments", ("assignment_id",),
                             ("assignment_id", "employee_id", "project_id", "assignment_date")),
    "staff_changes": TableSpec("staff_changes", ("change_seq",), ("change_seq", "emp_id", "op")),
    "shop_customers": TableSpec("shop_customers", ("customer_id",), ("customer_id", "name", "email")),
    "products": TableSpec("products", ("product_id",), ("product_id", "name", "price")),
    "shop_orders": TableSpec("shop_orders", ("order_id",), ("order_id", "customer_id", "order_date")),
    "order_lines": TableSpec("order_lines", ("line_id",),
                             ("line_id", "order_id", "product_id", "quantity", "unit_price")),
    "db_roles": TableSpec("db_roles", ("role_name",), ("role_name",)),
    "db_objects": TableSpec("db_objects", ("object_id",), ("object_id", "schema_name", "object_name", "owner")),
    "access_log": TableSpec("access_log", ("seq",), ("seq", "action", "kind", "grantee")),
}
