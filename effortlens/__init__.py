"""Effort and KPI analytics over issue-tracker exports, built on Spark DataFrames.

Issues are projects; notes are comments and system messages on them. The package
extracts time entries, KPI and metadata commands and label dimensions from the raw
exports, then builds a reset-aware time ledger, a flat activity log, a wide project
table, reports on time spent and saved, and monthly timesheets by funding source.
Every job is a lazy DataFrame plan of Spark built-ins.
"""

__version__ = "0.1.0"
