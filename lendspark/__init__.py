"""lendspark: circulation analytics for lending libraries on Spark DataFrames.

The package loads the circulation tables of a library (branches, staff, members,
catalogue copies, loans and returns), audits their keys, applies set-based edits,
processes whole batches and streams of desk checkout and return calls, and
produces the reports a library runs: overdue loans and fines, member activity,
rental income, branch and staff performance, catalogue quality and more.

Every job is a plan of built-in DataFrame operations so that Catalyst can push
filters into the Parquet scans, prune columns and pick join strategies, and the
same code runs on a laptop or a large cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
