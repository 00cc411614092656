"""Domain conventions shared by every operator.

These are the values the tracker and its reports agree on; they are kept in
one place so that a deployment with other conventions can change them once.
"""

# The only status that closes a task; comparison is exact (case and blanks count).
CLOSED_STATUS = "done"

# Sentinel stored in the snapshot table for a task without a project.
NO_PROJECT_ID = 0
NO_PROJECT_LABEL = "(no project)"

# The report filter's "everything" choice.
ALL_PROJECTS_LABEL = "All projects"
ALL_PROJECTS_VALUE = "__all__"
