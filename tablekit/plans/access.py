"""Access audits over the exported role, object and access-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.operators.access import (ALL_PRIVILEGES, effective_privileges, expand_privileges,
                                       memberships_in_force, privilege_periods as periods_of, privileges_in_force,
                                       role_closure as closure_of)
from tablekit.plans.common import load, open_tables

_ALL_SQL = ", ".join(f"'{p}'" for p in ALL_PRIVILEGES)

EXPANDED_GRANTS_CTE = f"""
ev AS (SELECT seq, action, grantee, schema_name, object_name,
              list_distinct(flatten(list_transform(privileges,
                 lambda p: CASE WHEN p = 'ALL' THEN [{_ALL_SQL}] ELSE [p] END))) AS privs
       FROM access_log WHERE kind = 'privilege'),
obj AS (SELECT ev.seq, ev.action, ev.grantee, o.object_id, ev.privs FROM ev JOIN db_objects o
        ON o.schema_name = ev.schema_name
       AND ((ev.object_name IS NOT NULL AND o.object_name = ev.object_name)
            OR (ev.object_name IS NULL AND o.created_seq < ev.seq))),
x AS (SELECT seq, action, grantee, object_id, unnest(privs) AS privilege FROM obj)"""


def expand_privilege_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every privilege event as one row per object and single privilege."""
    log, objects = load(spark, data_dir, "access_log", "db_objects")
    return expand_privileges(log, objects)


EXPAND_PRIVILEGE_GRANTS_SQL = f"WITH {EXPANDED_GRANTS_CTE}\nSELECT seq, action, grantee, object_id, privilege FROM x"


def current_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct privileges whose last event is a GRANT; no inheritance, owners or superusers."""
    log, objects = load(spark, data_dir, "access_log", "db_objects")
    return privileges_in_force(log, objects)


CURRENT_PRIVILEGES_SQL = f"""WITH {EXPANDED_GRANTS_CTE},
last AS (SELECT grantee, object_id, privilege, arg_max(action, seq) AS a FROM x GROUP BY ALL)
SELECT grantee, object_id, privilege FROM last WHERE a = 'GRANT'"""


def privilege_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each role directly held each privilege on each object."""
    log, objects = load(spark, data_dir, "access_log", "db_objects")
    return periods_of(log, objects)


PRIVILEGE_PERIODS_SQL = f"""WITH {EXPANDED_GRANTS_CTE},
turns AS (SELECT x.*, l.logged_at FROM x JOIN access_log l ON l.seq = x.seq
          QUALIFY x.action <> COALESCE(lag(x.action) OVER (PARTITION BY x.grantee, object_id, privilege ORDER BY x.seq), 'REVOKE')),
ends AS (SELECT *, lead(seq) OVER w AS to_seq, lead(logged_at) OVER w AS revoked_at FROM turns
         WINDOW w AS (PARTITION BY grantee, object_id, privilege ORDER BY seq))
SELECT grantee, object_id, privilege, seq AS from_seq, to_seq, logged_at AS granted_at, revoked_at
FROM ends WHERE action = 'GRANT'"""


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every role each role holds through one or more current memberships, with the fewest steps."""
    log = load(spark, data_dir, "access_log")
    return closure_of(memberships_in_force(log))


ROLE_CLOSURE_SQL = """
WITH RECURSIVE m AS (
  SELECT grantee AS member, granted_role AS role FROM access_log WHERE kind = 'role'
  GROUP BY grantee, granted_role HAVING arg_max(action, seq) = 'GRANT' AND granted_role IS NOT NULL),
r(member, role_name, depth) USING KEY (member, role_name) AS (
  SELECT member, role, 1 FROM m
  UNION
  SELECT r.member, m.role, r.depth + 1 FROM r JOIN m ON m.member = r.role_name
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r rr WHERE rr.member = r.member AND rr.role_name = m.role))
SELECT member, role_name, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY member, role_name"""


def effective_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can do what on each object: grants and ownership, both inherited, and superusers."""
    log, roles, objects = load(spark, data_dir, "access_log", "db_roles", "db_objects")
    direct = privileges_in_force(log, objects)
    closure = closure_of(memberships_in_force(log))
    return effective_privileges(roles, objects, direct, closure)


def reassign_owner(spark: SparkSession, data_dir: str, departing: str = "auditors",
                   successor: str = "db_owners", out_dir: str | None = None) -> DataFrame:
    """REASSIGN OWNED BY departing TO successor, then DROP OWNED BY departing:
    objects change owner (none is dropped), and what was granted to the
    departing role (its privileges in force and its memberships in other
    roles) is removed from the written access state."""
    ws, objects, log = open_tables(spark, "reassign_owner", data_dir, out_dir, "db_objects", "access_log")
    new_objects = objects.withColumn(
        "owner", F.when(F.col("owner") == departing, F.lit(successor)).otherwise(F.col("owner")))
    ws.publish_all({
        "db_objects": new_objects,
        "privileges_in_force": privileges_in_force(log, objects)
        .where(F.col("grantee") != departing),
        "memberships_in_force": memberships_in_force(log).where(F.col("member") != departing)})
    return new_objects.select("object_id", "schema_name", "object_name", "owner")


REASSIGN_OWNER_SQL = """
SELECT object_id, schema_name, object_name, CASE WHEN owner = 'auditors' THEN 'db_owners' ELSE owner END AS owner
FROM db_objects"""
