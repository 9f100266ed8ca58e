"""Table schemas, schema-checked readers, snapshots and the run work area."""

from caseflow.sources.schemas import MASTER_TABLES, SCHEMAS, SOURCE_TABLES
from caseflow.sources.tables import (
    Tables,
    append_rows,
    conform,
    empty_table,
    load_master,
    load_source,
    read_table,
    snapshot,
)
from caseflow.sources.workspace import new_run_dir, work_root

__all__ = [
    "MASTER_TABLES",
    "SCHEMAS",
    "SOURCE_TABLES",
    "Tables",
    "append_rows",
    "conform",
    "empty_table",
    "load_master",
    "load_source",
    "new_run_dir",
    "read_table",
    "snapshot",
    "work_root",
]
