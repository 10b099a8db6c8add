"""Literal rows as a batch for a table: INSERT ... VALUES."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.sources.schemas import SCHEMAS, SPECS


def values(spark: SparkSession, table: str, columns: Sequence[str], rows: Sequence[Sequence[object]]) -> DataFrame:
    """rows for the named columns of a table, typed by the table's schema.

    Columns left out are not added here; inserting the batch fills them
    with the table's defaults (see operators.changes.insert_rows)."""
    fields = {f.name: f for f in SCHEMAS[table].fields}
    schema = T.StructType([T.StructField(c, fields[c].dataType, True) for c in columns])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def defaults_of(table: str) -> dict[str, object]:
    """The column defaults a table declares."""
    return dict(SPECS[table].defaults)
