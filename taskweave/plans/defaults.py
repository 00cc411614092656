"""Default parameters of the example deployment's jobs.

Reports over the current tasks look at the latest landed extract; the page
sync runs for the first day whose pages are recorded; reloads and drops
target days that are already stored.
"""

import datetime as dt

# Day whose landed extract the current-task reports read.
REPORT_DAY = dt.date(2026, 7, 14)
# Run day of the page-driven sync and landing jobs.
SYNC_DAY = dt.date(2026, 7, 15)
# Day reloaded into the stored snapshot table (stored and landed).
RELOAD_DAY = dt.date(2026, 6, 2)
# Day removed from the stored snapshot table.
DROP_DAY = dt.date(2026, 6, 1)
# Project label selected by the project filter report.
FILTER_LABEL = "Support Inbox"
# Owners whose email and name are erased.
ERASED_OWNERS = (2, 3)
