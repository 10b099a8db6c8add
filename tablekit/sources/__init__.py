"""Table schemas, reads and versioned writes."""

from tablekit.sources.schemas import SCHEMAS, TableSpec, SPECS
from tablekit.sources.tables import read_table, read_tables
from tablekit.sources.storage import Workspace, write_table
from tablekit.sources.values import defaults_of, values

__all__ = ["SCHEMAS", "SPECS", "TableSpec", "read_table", "read_tables", "Workspace", "write_table", "values",
           "defaults_of"]
