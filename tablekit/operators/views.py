"""Views, checked views and stored (materialized) summaries.

A view is SQL text over the tables' files, so each read sees the tables as
they are then. A stored summary is the output of a query written to the shared
folder; it stays as written until it is refreshed, which writes a new version
and switches readers to it whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.operators.changes import Change, conform, hit, update_where
from tablekit.sources.storage import Workspace


class ViewRegistry:
    """Named views, also open to the session's own SQL.

    A view is defined by SQL text or by a function that returns a DataFrame.
    Of text, Spark keeps the words, not the files found when the view was
    defined, so every read sees the tables as they are then; {name} in it
    stands for the folder or file of a table."""

    def __init__(self, spark: SparkSession, **paths: str):
        self.spark = spark
        self._files = {name: f"parquet.`{path.replace('`', '``')}`" for name, path in paths.items()}
        self._defs: dict[str, str | Callable[[], DataFrame]] = {}

    def _rows(self, query: str | Callable[[], DataFrame]) -> DataFrame:
        return self.spark.sql(query.format(**self._files)) if isinstance(query, str) else query()

    def define(self, name: str, query: str | Callable[[], DataFrame]) -> None:
        if name in self._defs:
            raise ValueError(f"view {name} already exists")
        self._create(name, query)

    def replace(self, name: str, query: str | Callable[[], DataFrame]) -> None:
        """CREATE OR REPLACE VIEW: the new columns must start with the old
        ones, same names and types in the same order; new ones may follow."""
        if name in self._defs:
            old = [(f.name, f.dataType) for f in self._rows(self._defs[name]).schema.fields]
            new = [(f.name, f.dataType) for f in self._rows(query).schema.fields]
            if new[:len(old)] != old:
                raise ValueError(f"view {name}: replacement must keep columns {old} first")
        self._create(name, query)

    def _create(self, name: str, query: str | Callable[[], DataFrame]) -> None:
        if isinstance(query, str):
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query.format(**self._files)}")
        self._defs[name] = query

    def read(self, name: str) -> DataFrame:
        if isinstance(self._defs[name], str):
            return self.spark.table(f"`{name}`")
        df = self._rows(self._defs[name])
        df.createOrReplaceTempView(name)
        return df

    def drop(self, name: str) -> None:
        self._defs.pop(name)
        self.spark.catalog.dropTempView(name)


class CheckedView:
    """A one-table view: rows of base where predicate holds, optionally
    WITH CHECK OPTION (rows written through it must stay visible)."""

    def __init__(self, predicate: Column, check_option: bool = True):
        self.predicate = predicate
        self.check_option = check_option

    def rows(self, base: DataFrame) -> DataFrame:
        return base.where(hit(self.predicate))

    def update(self, base: DataFrame, where: Column, assignments: dict[str, Column],
               returning: list[Column]) -> Change:
        """UPDATE view SET ... WHERE where: only rows the view shows change.

        With the check option, a changed row that would leave the view
        fails the whole statement; nothing is written."""
        change = update_where(base, self.predicate & where, assignments, returning)
        if self.check_option:
            touched = base.where(hit(self.predicate & where))
            escaped = update_where(touched, None, assignments).table.where(~hit(self.predicate))
            if not escaped.isEmpty():
                raise ValueError("update through view would move rows out of the view")
        return change

    def split_insert(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(accepted, rejected) rows of an INSERT through the view."""
        if not self.check_option:
            return rows, rows.limit(0)
        ok = hit(self.predicate)
        return rows.where(ok), rows.where(~ok)


class StoredSummary:
    """A materialized view over the shared folder.

    Defined WITH NO DATA it cannot be read until its first refresh. Each
    refresh runs the query in full and commits a new version, so a reader
    sees one whole version or the other, never a mix, and a summary opened
    again later, from any process, finds the version last committed. What a
    stopped refresh has written is passed over by the next one.
    """

    def __init__(self, spark: SparkSession, root: str, query: Callable[[], DataFrame], with_data: bool = True):
        self.spark = spark
        self.root = root
        self.query = query
        self._stored = Workspace(spark, root)
        if with_data and not self.populated:
            self.refresh()

    @property
    def version(self) -> int:
        """Number of the version that read() returns; 0 before the first refresh."""
        return self._stored.version("summary")

    @property
    def populated(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        if not self.populated:
            raise RuntimeError("stored summary has not been populated; refresh it first")
        return self._stored.table("summary")

    def refresh(self) -> DataFrame:
        df = self.query()
        self._stored = Workspace(self.spark, self.root)  # another process may have refreshed it meanwhile
        return self._stored.publish("summary", df)


def keyed_diff(old: DataFrame, new: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Rows inserted, updated or deleted between two versions of a table
    with a unique key: one full outer join on the key, values compared
    NULL-safely. Columns: key, change, old_<v> and new_<v> for each value."""
    o = old.select(*key, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(v).alias(f"new_{v}") for v in values], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    change = (F.when(F.col("_in_old").isNull(), "insert").when(F.col("_in_new").isNull(), "delete")
              .when(~same, "update"))
    cols = [*key, change.alias("change")]
    for v in values:
        cols += [f"old_{v}", f"new_{v}"]
    return j.select(*cols).where(F.col("change").isNotNull())


__all__ = ["ViewRegistry", "CheckedView", "StoredSummary", "keyed_diff", "conform"]
