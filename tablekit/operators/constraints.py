"""Integrity rules evaluated as distributed checks.

Each check returns violation rows instead of failing a write, so a batch
can be quarantined rather than lost. Violations of one table are found in
one scan; key checks are one aggregation or one anti join each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def row_rule_violations(df: DataFrame, table: str, row_id: str, rules: dict[str, Column]) -> DataFrame:
    """(table_name, row_id, rule) for every rule a row breaks.

    rules maps a rule name to a 'broken' predicate; a NULL predicate means
    the rule passes, as CHECK treats unknown. All rules run in one pass.
    """
    flags = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules.items()]
    return (df.select(F.col(row_id).cast("bigint").alias("row_id"),
                      F.explode(F.array_compact(F.array(*flags))).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_id", "rule"))


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_value, occurrences) for NULL or repeated key values."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table).alias("table_name"), F.col("key_value").cast("bigint"), "occurrences"))


def duplicate_values(df: DataFrame, cols: list[str], count_name: str = "holders") -> DataFrame:
    """Values of cols held by two or more rows; a NULL in any column is exempt."""
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every row whose non-NULL value of cols is held by two or more rows."""
    dups = duplicate_values(df, cols, "_n").select(*cols)
    return df.join(dups, cols, "left_semi")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    return (child.where(F.col(fk).isNotNull())
            .join(keys, F.col(fk) == F.col("_pk"), "left_anti"))


def reference_counts(doomed: DataFrame, pk: str, child: DataFrame, fk: str, name: str) -> DataFrame:
    """doomed rows with the number of child rows referring to each."""
    counts = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k"))
              .agg(F.count(F.lit(1)).alias(name)))
    return (doomed.join(counts, doomed[pk] == counts["_k"], "left")
            .drop("_k").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def cascade(doomed_parent: DataFrame, pk: str, child: DataFrame, fk: str) -> tuple[DataFrame, DataFrame]:
    """ON DELETE CASCADE one level down: (doomed child rows, kept child rows)."""
    keys = doomed_parent.select(F.col(pk).alias("_pk"))
    cond = F.col(fk) == F.col("_pk")
    return child.join(keys, cond, "left_semi"), child.join(keys, cond, "left_anti")


def batch_violations(batch: DataFrame, table: DataFrame, table_name: str, key: str,
                     rules: dict[str, Column] | None = None, not_null: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, row_id, rule) for every way a batch would break its
    table: row rules, NOT NULL columns, keys repeated inside the batch and
    keys the table already holds. Evaluated before anything is written."""
    all_rules = dict(rules or {})
    for c in not_null:
        all_rules[f"{c}_not_null"] = F.col(c).isNull()
    checks = row_rule_violations(batch, table_name, key, all_rules) if all_rules else None
    repeated = (duplicate_values(batch.select(key), [key], "_n")
                .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
                        F.lit("key_repeated").alias("rule")))
    taken = (batch.select(key).join(table.select(key).distinct(), key, "left_semi").distinct()
             .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"),
                     F.lit("key_exists").alias("rule")))
    out = repeated.unionByName(taken)
    return out if checks is None else checks.unionByName(out)


def insert_checked(table: DataFrame, batch: DataFrame, table_name: str, key: str,
                   rules: dict[str, Column] | None = None, not_null: tuple[str, ...] = ()) -> DataFrame:
    """The table with the batch appended, or ValueError if any batch row
    breaks a rule: like a constrained INSERT, one bad row rejects it all.
    The check runs as its own job before the caller writes anything."""
    bad = batch_violations(batch, table, table_name, key, rules, not_null)
    if not bad.isEmpty():
        counts = {r["rule"]: r["n"] for r in bad.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
        raise ValueError(f"batch rejected for {table_name}: {counts}")
    return table.unionByName(batch.select(*table.columns))


def batch_verdicts(rows: DataFrame, batch: str) -> DataFrame:
    """(batch, has_head, rows, bad_rows, accepted) for rows with the boolean columns head and bad.

    A batch is accepted whole, if it has a head row and no bad row, or rejected
    whole. One aggregation; however large a batch is, each task sends one row of it."""
    return (rows.groupBy(batch).agg(F.max("head").alias("has_head"), F.count(F.lit(1)).alias("rows"),
                                    F.count(F.when(F.col("bad"), 1)).alias("bad_rows"))
            .withColumn("accepted", F.col("has_head") & (F.col("bad_rows") == 0)))


def first_broken(rules: dict[str, Column]) -> Column:
    """The name of the first rule whose 'broken' predicate is true, or NULL."""
    return F.coalesce(*(F.when(broken, F.lit(name)) for name, broken in rules.items()))


def composite_key_violations(df: DataFrame, table: str, row_id: str, key: list[str], primary: bool) -> DataFrame:
    """(table_name, row_id, rule) for every row that breaks a key of several columns.

    key_repeated: another row has the same values in all columns. key_null: a
    primary key has a NULL; a unique rule allows it. A key with a NULL equals no other."""
    repeated = duplicate_rows(df.select(row_id, *key), key).select(row_id, F.lit("key_repeated").alias("rule"))
    if primary:
        gaps = df.where(F.greatest(*(F.col(c).isNull() for c in key)))
        repeated = repeated.unionByName(gaps.select(row_id, F.lit("key_null").alias("rule")))
    return repeated.select(F.lit(table).alias("table_name"), F.col(row_id).cast("bigint").alias("row_id"), "rule")
