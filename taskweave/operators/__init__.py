"""Operators: DataFrame -> DataFrame transformations, aggregations and reports.

Nothing here runs an action except where a report needs a bounded list of
values to shape its columns (the status axis of the project-status grid);
such lists are size-checked before use.
"""
