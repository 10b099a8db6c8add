"""Writing tables as new versions and reading them back.

Parquet files are immutable and Spark refuses to overwrite a table it is
reading, so every change is published as a new version folder. A Workspace
tracks the current version of each table in one folder, which also cuts the
plan's lineage: later steps read files, not an ever longer plan.

A version counts once a record of it is in the folder's commit log. Tables
that belong together share one record, so a stopped job leaves either all of
them changed or none, and the next run starts from what was last committed.
Folders that a stopped job left behind are passed over. One job at a time
writes to a workspace.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.operators.constraints import duplicate_values

LOG_SCHEMA = "commit long, table_name string, version long, folders array<string>, schema string, facts string"


def write_table(df: DataFrame, path: str) -> None:
    """Write df as Parquet at a path that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


@dataclass
class Version:
    """A table as it stands: the folders that hold its rows, and what later writers need to know.

    facts may hold defaults (values of omitted columns), highest_key (the largest generated key ever
    given out) and unique (rule name to columns)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    facts: dict[str, object] = field(default_factory=dict)


class Workspace:
    """Current versions of the named tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._versions: dict[str, Version] = {}
        self._commits = 0
        for row in self._log():
            self._commits = row["commit"]
            self._versions[row["table_name"]] = Version(row["version"], list(row["folders"]), json.loads(row["facts"]))
            if row["folders"]:  # else only facts were recorded
                schema = T.StructType.fromJson(json.loads(row["schema"]))
                self._tables[row["table_name"]] = spark.read.schema(schema).parquet(*row["folders"])

    def _log(self) -> list:
        """The records in order: one small row per table and commit."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_commits").orderBy("commit").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def attach(self, name: str, df: DataFrame) -> DataFrame:
        """Use df (a read of the input, or a change not yet written) as the current state of name."""
        self._tables[name] = df
        self._versions.setdefault(name, Version())
        return df

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    def has(self, name: str) -> bool:
        return name in self._tables

    def facts(self, name: str) -> dict[str, object]:
        """What earlier writers recorded about a table."""
        return dict(self._versions[name].facts) if name in self._versions else {}

    def version(self, name: str) -> int:
        """The number of versions of name committed here; 0 for a table that is only attached."""
        return self._versions[name].number if name in self._versions else 0

    def record(self, name: str, **facts: object) -> None:
        """Commit facts about a table whose rows stay as they are."""
        old = self._versions.get(name, Version())
        new = Version(old.number, old.folders, {**old.facts, **facts})
        self._commit([(name, new, self._tables[name].schema if name in self._tables else T.StructType())])
        self._versions[name] = new

    def publish(self, name: str, df: DataFrame, **facts: object) -> DataFrame:
        """Write df as the next version of name and make it current."""
        return self.publish_all({name: df}, facts={name: facts})[name]

    def publish_all(self, tables: dict[str, DataFrame], parallel: int = 4, append: dict[str, DataFrame] | None = None,
                    facts: dict[str, dict[str, object]] | None = None) -> dict[str, DataFrame]:
        """Publish several tables as one commit, submitting their write jobs from a few threads so Spark runs
        their tasks side by side. append holds rows to add to tables written here before (or new ones), whose
        earlier folders stay as they are. Tables that would break one of their unique rules fail the commit."""
        facts, append = facts or {}, append or {}
        planned = [(name, df, False) for name, df in tables.items()] + [(name, df, True) for name, df in append.items()]

        def write(item: tuple[str, DataFrame, bool]) -> tuple[str, Version, DataFrame]:
            name, df, more = item
            old = self._versions.get(name, Version())
            folder = self._write(df, f"{self.root}/{name}/v{old.number + 1}")
            new = Version(old.number + 1, [*(old.folders if more else []), folder], {**old.facts, **facts.get(name, {})})
            current = self.spark.read.schema(df.schema).parquet(*new.folders)
            for rule, columns in new.facts.get("unique", {}).items():
                if not duplicate_values(current.select(*columns), columns).isEmpty():
                    raise ValueError(f"{name} breaks {rule}: {', '.join(columns)} must be unique; nothing committed")
            return name, new, current

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(planned)))) as pool:
            written = list(pool.map(write, planned))
        self._commit([(name, version, current.schema) for name, version, current in written])
        for name, version, current in written:
            self._versions[name], self._tables[name] = version, current
        return {name: current for name, _, current in written}

    def _write(self, df: DataFrame, path: str) -> str:
        """Write df at path, or beside it where a stopped job has left a folder; returns the folder."""
        attempt, folder = 0, path
        while True:
            try:
                write_table(df, folder)
                return folder
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                attempt += 1
                folder = f"{path}-{attempt}"

    def _commit(self, written: list[tuple[str, Version, T.StructType]]) -> None:
        """Append one file to the log: from then on the versions count."""
        rows = [(self._commits + 1, name, v.number, v.folders, schema.json(), json.dumps(v.facts, default=str))
                for name, v, schema in written]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self._commits += 1
