"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from taskweave.functions.temporal import (
    due_date_of,
    due_date_form,
    instant_of,
    is_iso_instant,
    utc_date_of,
    utc_midnight,
    whole_seconds,
)
from taskweave.functions.tasks import (
    is_closed,
    is_open,
    is_overdue,
    not_closed,
    project_key,
    project_label,
    row_digest,
    snapshot_project_id,
    snapshot_project_name,
)

__all__ = [
    "due_date_of",
    "due_date_form",
    "instant_of",
    "is_iso_instant",
    "utc_date_of",
    "utc_midnight",
    "whole_seconds",
    "is_closed",
    "is_open",
    "is_overdue",
    "not_closed",
    "project_key",
    "project_label",
    "row_digest",
    "snapshot_project_id",
    "snapshot_project_name",
]
