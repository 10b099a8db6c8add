"""Schema evolution as one rewrite: ADD, ALTER TYPE, DROP and defaults.

Parquet files cannot be altered in place, so a schema change is a single
select over the old rows (every change folded into it) whose output is
written as the table's next version. Before writing, misfits lists the
rows a narrowing would break (a value that does not fit the new type, or
text longer than a VARCHAR length), since a cast alone would fail the job
halfway or, with try_cast, silently null the value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SchemaChange:
    """ALTER TABLE ... in one statement.

    add: new columns (NULL in existing rows); add_defaults: values that
    fill the new columns in existing rows, as ADD COLUMN ... DEFAULT does;
    alter: new types of existing columns; max_lengths: VARCHAR(n) lengths
    enforced after the change; drop: columns removed; defaults: values for
    rows inserted later (SET DEFAULT), which do not touch existing rows."""

    add: dict[str, T.DataType] = field(default_factory=dict)
    add_defaults: dict[str, object] = field(default_factory=dict)
    alter: dict[str, T.DataType] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    drop: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


def evolved_schema(schema: T.StructType, change: SchemaChange, order: list[str] | None = None) -> T.StructType:
    """The schema after the change; new columns go last unless order says where."""
    fields = [T.StructField(f.name, change.alter.get(f.name, f.dataType), True)
              for f in schema.fields if f.name not in change.drop]
    fields += [T.StructField(name, dtype, True) for name, dtype in change.add.items()]
    if order:
        by_name = {f.name: f for f in fields}
        fields = [by_name[n] for n in order]
    return T.StructType(fields)


def evolve(df: DataFrame, change: SchemaChange, order: list[str] | None = None) -> DataFrame:
    """Every row of df under the new schema, in one projection."""
    target = evolved_schema(df.schema, change, order)
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(change.add_defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def misfits(df: DataFrame, change: SchemaChange) -> DataFrame:
    """Rows holding a value the changed columns cannot keep."""
    bad = F.lit(False)
    for name, dtype in change.alter.items():
        if name in df.columns:
            bad = bad | (F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull())
    for name, limit in change.max_lengths.items():
        if name in df.columns:
            bad = bad | F.coalesce(F.length(F.col(name)) > limit, F.lit(False))
    return df.where(bad)
