"""Access analysis over an exported log of grants and revokes.

The log is replayed, not enforced: the state of a membership or a single
privilege is the action of its last event by seq. Memberships form a
directed graph from member to role whose transitive closure says which
roles a role inherits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablekit.operators.graph import transitive_closure

# The privileges that 'ALL' stands for on a table-like object.
ALL_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"]


def privilege_events(log: DataFrame) -> DataFrame:
    """The log's privilege events, one row per single privilege: 'ALL' stands for seven, repeated entries count once."""
    every = F.array(*[F.lit(p) for p in ALL_PRIVILEGES])
    single = F.array_distinct(F.flatten(F.transform(
        F.coalesce(F.col("privileges"), F.array().cast("array<string>")),
        lambda p: F.when(p == "ALL", every).otherwise(F.array(p)))))
    return (log.where(F.col("kind") == "privilege")
            .select("seq", "action", "grantee", "schema_name", "object_name", "logged_at", F.explode(single).alias("privilege")))


def on_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """events with the object_id of every object they concern.

    A named object is the db_objects row with that schema and name (none: no
    row); a NULL object means every object of the schema that existed before
    the event. Objects join on schema_name, so one event fans out only to its
    own schema."""
    known = objects.select("object_id", F.col("schema_name").alias("_s"), F.col("object_name").alias("_o"),
                           F.col("created_seq").alias("_c"))
    named = events.where(F.col("object_name").isNotNull()).join(
        known, (F.col("schema_name") == F.col("_s")) & (F.col("object_name") == F.col("_o")))
    whole_schema = events.where(F.col("object_name").isNull()).join(
        known, (F.col("schema_name") == F.col("_s")) & (F.col("_c") < F.col("seq")))
    return named.unionByName(whole_schema).drop("_s", "_o", "_c")


def expand_privileges(log: DataFrame, objects: DataFrame) -> DataFrame:
    """(seq, action, grantee, object_id, privilege) for every privilege event."""
    return on_objects(privilege_events(log), objects).select("seq", "action", "grantee", "object_id", "privilege")


def privileges_in_force(log: DataFrame, objects: DataFrame) -> DataFrame:
    """(grantee, object_id, privilege) whose last event is a GRANT.

    Only the last event on an object by name and the last one on its whole
    schema can decide. If that schema event came before the object, so did all
    others. So the log shrinks to those two before it meets any object, however
    often privileges were granted and revoked."""
    target = ["grantee", "schema_name", "object_name", "privilege"]
    last = (privilege_events(log).groupBy(*target)
            .agg(F.max("seq").alias("seq"), F.max_by("action", "seq").alias("action")))
    return (on_objects(last, objects).groupBy("grantee", "object_id", "privilege")
            .agg(F.max_by("action", "seq").alias("_last"))
            .where(F.col("_last") == "GRANT").drop("_last"))


def privilege_periods(log: DataFrame, objects: DataFrame) -> DataFrame:
    """(grantee, object_id, privilege, from_seq, to_seq, granted_at, revoked_at): when each privilege was held.

    Events that repeat the state before them are dropped, so grants and revokes
    alternate and each period ends at the next row. Windows hold the events of
    one role, object and privilege."""
    in_order = Window.partitionBy("grantee", "object_id", "privilege").orderBy("seq")
    before = F.coalesce(F.lag("action").over(in_order), F.lit("REVOKE"))
    turns = (on_objects(privilege_events(log), objects).withColumn("_before", before)
             .where(F.col("action") != F.col("_before")))
    return (turns.withColumn("to_seq", F.lead("seq").over(in_order))
            .withColumn("revoked_at", F.lead("logged_at").over(in_order)).where(F.col("action") == "GRANT")
            .select("grantee", "object_id", "privilege", F.col("seq").alias("from_seq"), "to_seq",
                    F.col("logged_at").alias("granted_at"), "revoked_at"))


def memberships_in_force(log: DataFrame) -> DataFrame:
    """(member, role) memberships whose last event is a GRANT."""
    return (log.where(F.col("kind") == "role")
            .groupBy(F.col("grantee").alias("member"), F.col("granted_role").alias("role"))
            .agg(F.max_by("action", "seq").alias("_last"))
            .where((F.col("_last") == "GRANT") & F.col("role").isNotNull()).drop("_last"))


def role_closure(memberships: DataFrame) -> DataFrame:
    """(member, role_name, depth): roles reachable through one or more memberships."""
    return (transitive_closure(memberships, "member", "role")
            .select("member", F.col("role").alias("role_name"), "depth"))


def _mask(privilege: F.Column) -> F.Column:
    """The bit of a privilege in a 7-bit mask, in ALL_PRIVILEGES order (0 if unknown)."""
    bits = F.array(*[F.lit(1 << i) for i in range(len(ALL_PRIVILEGES))])
    pos = F.array_position(F.array(*[F.lit(p) for p in ALL_PRIVILEGES]), privilege)
    return F.when(pos > 0, F.element_at(bits, pos.cast("int"))).otherwise(F.lit(0))


def _unmask(mask: F.Column) -> F.Column:
    """The privileges whose bits are set in mask, as an array."""
    names = F.array(*[F.lit(p) for p in ALL_PRIVILEGES])
    bits = F.array(*[F.lit(1 << i) for i in range(len(ALL_PRIVILEGES))])
    return F.filter(names, lambda p, i: mask.bitwiseAND(F.element_at(bits, i + 1)) != 0)


def effective_privileges(roles: DataFrame, objects: DataFrame, direct: DataFrame,
                         closure: DataFrame) -> DataFrame:
    """(role_name, object_id, privilege) each db_roles role can exercise.

    A role holds what is granted to it, all seven privileges on the objects
    it owns, and the same of every role it reaches through memberships. A
    superuser holds all seven on every object; its members don't inherit that.

    Privileges travel as a 7-bit mask per (holder, object), so the join of
    reachable roles with grants moves one row per object instead of one
    per privilege, and bit_or merges paths map-side before the shuffle."""
    full = (1 << len(ALL_PRIVILEGES)) - 1
    held = (direct.select("grantee", "object_id", _mask(F.col("privilege")).alias("mask"))
            .unionByName(objects.select(F.col("owner").alias("grantee"), "object_id", F.lit(full).alias("mask")))
            .groupBy("grantee", "object_id").agg(F.bit_or("mask").alias("mask")))
    names = roles.select("role_name")
    reach = (names.select(F.col("role_name"), F.col("role_name").alias("via"))
             .unionByName(closure.join(names, closure["member"] == names["role_name"], "left_semi")
                          .select(F.col("member").alias("role_name"), F.col("role_name").alias("via"))))
    inherited = (reach.join(held, F.col("via") == F.col("grantee"))
                 .select("role_name", "object_id", "mask"))
    # Every object for every superuser is the answer itself; Spark
    # broadcasts the superuser list when its measured size allows.
    supers = (objects.select("object_id")
              .crossJoin(roles.where("is_superuser").select("role_name"))
              .select("role_name", "object_id", F.lit(full).alias("mask")))
    return (inherited.unionByName(supers)
            .groupBy("role_name", "object_id").agg(F.bit_or("mask").alias("mask"))
            .select("role_name", "object_id", F.explode(_unmask(F.col("mask"))).alias("privilege")))
